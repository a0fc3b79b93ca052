"""Edge-case tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from noonhouse.plans.jobs.runs import (
    failure_streaks,
    incremental_slices,
    step_reliability,
)
from noonhouse.plans.jobs.schedules import next_due_runs
from noonhouse.plans.members.history import product_price_periods
from noonhouse.plans.quality.loads import late_sales, load_history, load_volume_alerts
from noonhouse.plans.quality.orders import check_order_payments, number_repeated_lines
from noonhouse.plans.quality.profiles import profile_sources
from noonhouse.plans.refresh.snapshots import load_star_from_snapshots
from noonhouse.plans.reports.clients import (
    client_value_snapshot,
    cohort_retention,
    lapsed_clients,
)
from noonhouse.plans.reports.geography import top_products_by_region
from noonhouse.plans.reports.products import product_abc_classes
from noonhouse.plans.reports.segments import sales_subtotals
from noonhouse.plans.reports.stores import monthly_sales_growth, order_backlog_by_day
from tests.builders import (
    at,
    make_noon_schedule,
    header,
    job,
    line,
    outcome,
    make_record,
)
from tests.compare import collect_sorted_rows

DAY = "2016-02-01"


def noon_on_day(day: int):
    return at("2016-06-01 12:00") + timedelta(day - 1)


def test_failure_streaks_span_days_without_runs_and_include_open_streaks(spark, feeds):
    errors = {1: 5, 4: -1, 5: 0, 6: None, 7: 1}
    log = [
        outcome(day, 1, noon_on_day(day), 1, error_number=error)
        for day, error in errors.items()
    ]
    assert collect_sorted_rows(
        failure_streaks(spark, feeds(step_outcomes=log + log[:1]))
    ) == [
        (1, noon_on_day(1), noon_on_day(4), 2, noon_on_day(5)),
        (1, noon_on_day(7), noon_on_day(7), 1, None),
    ]


def test_median_duration_averages_middle_values_for_even_success_count(spark, feeds):
    log = [
        outcome(
            day,
            1,
            noon_on_day(day),
            1,
            ended_at=noon_on_day(day) + timedelta(seconds=seconds),
        )
        for day, seconds in {1: 1, 2: 2, 3: 4.5, 4: 100}.items()
    ]
    log += [
        log[0],
        outcome(5, 1, noon_on_day(5), 1, return_code=1),
        outcome(6, 1, noon_on_day(5), 2),
    ]
    assert collect_sorted_rows(step_reliability(spark, feeds(step_outcomes=log))) == [
        (1, 1, 5, 1, 0, noon_on_day(4), 3.25),
        (1, 2, 0, 0, 1, None, None),
    ]


def test_incremental_slice_includes_lower_bound_and_catches_up_after_failed_run(
    spark, feeds
):
    payments = {
        "2016-06-01 11:59:59": 1,
        "2016-06-01 12:00": 2,
        "2016-06-02 13:00": None,
    }
    source = feeds(
        job_definitions=[job(1)],
        step_outcomes=[
            outcome(n, 1, noon_on_day(n), 3, return_code=int(n == 2))
            for n in (1, 2, 3, 4)
        ],
        order_headers=[
            header(n, ts, amount_paid=payments[ts]) for n, ts in enumerate(payments)
        ]
        + [header(8, noon_on_day(4)), header(9, DAY, store_code="s1")],
    )
    assert collect_sorted_rows(incremental_slices(spark, source)) == [
        (1, noon_on_day(1), None, 1, 1),
        (1, noon_on_day(3), noon_on_day(1), 2, 2),
        (1, noon_on_day(4), noon_on_day(3), 0, 0),
    ]


def test_next_due_runs_handles_due_future_expired_and_missing_schedules(spark, feeds):
    source = feeds(
        job_definitions=[job(1), job(2), job(3), job(4), job(5, enabled=0)],
        job_schedules=[
            make_noon_schedule(1),
            make_noon_schedule(2, active_start_date=20160601, freq_interval=7),
            make_noon_schedule(3, active_end_date=20160601),
            make_noon_schedule(5),
        ],
    )
    expected = [(1, noon_on_day(2)), (2, noon_on_day(8)), (3, None), (4, None)]
    assert (
        collect_sorted_rows(next_due_runs(spark, source, since=noon_on_day(2)))
        == expected
    )


def test_sale_at_noon_cutoff_is_due_next_day(spark, feeds):
    timestamps = ["2016-06-01 11:59:59", "2016-06-01 12:00", "2016-06-05"]
    lines = [
        line(0, 0, DAY),
        line(1, 1, DAY, discount_rate="0.25"),
        line(2, 2, DAY, quantity=None),
    ]
    source = feeds(
        order_headers=list(map(header, range(3), timestamps)), order_lines=lines * 2
    )
    assert collect_sorted_rows(load_history(spark, source)) == [
        (noon_on_day(1), 1, 10, 10, None),
        (noon_on_day(2), 1, 7.5, 17.5, 1),
        (noon_on_day(5), 1, 0, 17.5, 3),
    ]


def test_sale_received_exactly_at_run_cutoff_is_late(spark, feeds):
    ordered_at = "2016-06-01 09:00"
    source = feeds(
        order_headers=[
            header(1, ordered_at),
            header(2, ordered_at, received_at=noon_on_day(1)),
            header(3, "2014-01-01", received_at="2015-03-12"),
        ],
        order_lines=[
            line(1, 1, "2016-06-01 11:59:59"),
            line(2, 1, noon_on_day(1)),
            line(3, 2, ordered_at),
            line(4, 2, noon_on_day(3), unit_price=None),
            line(5, 3, "2015-03-12"),
        ],
    )
    assert collect_sorted_rows(late_sales(spark, source)) == [
        (2, noon_on_day(1), noon_on_day(2), 1, "line", 10),
        (3, noon_on_day(1), noon_on_day(2), 1, "header", 10),
        (4, noon_on_day(1), noon_on_day(4), 3, "both", None),
    ]


def test_no_volume_alert_at_exactly_one_third_or_three_times_baseline(spark, feeds):
    latest_counts = {"silent": 0, "third": 1, "triple": 9, "more": 10}
    orders = [
        (store, noon_on_day(7 * week))
        for store in latest_counts
        for week, count in enumerate([3, 2, 4, 3, latest_counts[store]])
        for _ in range(count)
    ]
    headers = [header(n, ts, store_code=store) for n, (store, ts) in enumerate(orders)]
    assert collect_sorted_rows(
        load_volume_alerts(spark, feeds(order_headers=headers))
    ) == [
        ("more", noon_on_day(29), 10, 3.0, "high"),
        ("silent", noon_on_day(29), 0, 3.0, "low"),
    ]


def test_payment_check_allows_one_cent_tolerance(spark, feeds):
    payments = {1: "10.01", 2: "9.98", 3: None, 4: None, 5: "3"}
    source = feeds(
        order_headers=[
            header(n, DAY, amount_paid=amount) for n, amount in payments.items()
        ],
        order_lines=[line(n, n, DAY) for n in (1, 1, 2, 3)]
        + [line(4, 4, DAY, unit_price=None)],
    )
    assert collect_sorted_rows(check_order_payments(spark, source)) == [
        (2, "mismatch", 1, 10, Decimal("-0.02")),
        (3, "no_payment", 1, 10, None),
        (4, "unpriced", 1, 0, None),
        (5, "no_lines", 0, 0, 3),
    ]


def test_duplicate_line_numbers_are_ranked_by_entry_time_then_id(spark, feeds):
    lines = [
        line(1, 7, "2016-02-02"),
        line(2, 7, DAY),
        line(3, 7, DAY),
        line(3, 7, DAY),
    ]
    source = feeds(order_lines=[*lines, line(4, 7, DAY, line_number=2)])
    expected = [(1, 7, 1, 3, 3), (2, 7, 1, 1, 3), (3, 7, 1, 2, 3), (4, 7, 2, 1, 1)]
    assert collect_sorted_rows(number_repeated_lines(spark, source)) == expected


def test_profile_distinguishes_blanks_from_tabs_and_counts_code_points(spark, feeds):
    remarks = [None, "", "  ", "\t", "a", "A", "a", "😀😀😀"]
    source = feeds(
        order_headers=[header(n, DAY, remark=text) for n, text in enumerate(remarks)]
    )
    profile = {
        row[:2]: row[2:] for row in collect_sorted_rows(profile_sources(spark, source))
    }
    assert profile["order_headers", "remark"] == (8, 1, 6, 2, 3)
    assert profile["order_headers", "order_uid"] == (8, 8, 0, 0, None)
    assert profile["order_headers", "ordered_at"] == (8, 0, 1, None, None)
    assert profile["order_lines", "line_id"] == (0, 0, 0, None, None)


def test_tied_clients_share_lower_quintile(spark, feeds):
    orders = [(1, 1, None), (2, 2, 5), (3, 2, 5), (4, 2, 5), (5, 1, 4), (5, 3, 4)]
    headers = [
        header(n, noon_on_day(day), client_id=client_id, amount_paid=amount)
        for n, (client_id, day, amount) in enumerate(orders)
    ]
    assert collect_sorted_rows(
        client_value_snapshot(spark, feeds(order_headers=headers))
    ) == [
        (1, noon_on_day(1), 1, 0, 1, 1, 1),
        *((client_id, noon_on_day(2), 1, 5, 2, 1, 2) for client_id in (2, 3, 4)),
        (5, noon_on_day(3), 2, 8, 5, 5, 5),
    ]


def test_cohort_retention_uses_calendar_months_and_omits_inactive_months(spark, feeds):
    orders = [
        (1, "2015-12-31 23:59"),
        (1, "2016-01-01"),
        (1, "2016-01-31"),
        (None, "2015-12-05"),
    ]
    orders += [(2, "2015-12-01"), (2, "2016-03-01"), (3, "2016-01-15")]
    headers = [
        header(n, ts, client_id=client_id) for n, (client_id, ts) in enumerate(orders)
    ]
    assert collect_sorted_rows(
        cohort_retention(spark, feeds(order_headers=headers))
    ) == [
        (date(2015, 12, 1), 0, 2, 2, 1.0),
        (date(2015, 12, 1), 1, 1, 2, 0.5),
        (date(2015, 12, 1), 3, 1, 2, 0.5),
        (date(2016, 1, 1), 0, 1, 1, 1.0),
    ]


def test_client_with_order_at_cutoff_is_not_lapsed(spark, feeds):
    orders = [
        (1, "2015-12-31 23:59:59"),
        (1, "2015-01-01"),
        (2, "2015-01-01"),
        (2, "2016-01-01"),
    ]
    orders += [(None, "2016-06-01"), (404, "2015-01-01")]
    source = feeds(
        order_headers=[
            header(n, ts, client_id=client_id)
            for n, (client_id, ts) in enumerate(orders)
        ],
        client_records=[
            make_record(n, DAY, client_id=n, client_name="first") for n in (1, 2, 3)
        ]
        + [make_record(4, DAY, client_id=1, client_name=" latest", removed=True)],
    )
    assert collect_sorted_rows(lapsed_clients(spark, source)) == [(1, " latest")]


def test_top_products_breaks_tenth_place_tie_by_lowest_id(spark, feeds):
    source = feeds(
        territories=[
            {"territory_id": 1, "territory_name": "Nation", "parent_id": 2},
            {"territory_id": 2, "territory_name": "North"},
        ],
        client_records=[make_record(1, DAY, client_id=1, nation_id=1)],
        order_headers=[header(1, DAY, client_id=1), header(2, DAY)],
        order_lines=[
            line(n, 1, DAY, product_id=n, quantity=1 + (n == 11)) for n in range(1, 12)
        ]
        + [line(20, 2, DAY, product_id=5), line(21, 2, DAY)],
    )
    assert collect_sorted_rows(top_products_by_region(spark, source)) == [
        ("North", 2016, 1, 11, 20),
        *(
            ("North", 2016, product_id + 1, product_id, 10)
            for product_id in range(1, 10)
        ),
        ("UNKNOWN", 2016, 1, 5, 10),
    ]


def test_abc_class_boundaries_at_80_and_95_percent(spark, feeds):
    prices = {1: 80, 2: 15, 3: 5, 4: -7}
    source = feeds(
        product_records=[make_record(1, DAY, product_id=9)],
        order_headers=[header(1, DAY)],
        order_lines=[
            line(n, 1, DAY, product_id=n, unit_price=prices[n]) for n in prices
        ],
    )
    assert collect_sorted_rows(product_abc_classes(spark, source)) == [
        (1, 80, 1, 80, "A"),
        (2, 15, 2, 95, "B"),
        (3, 5, 3, 100, "C"),
        (4, -7, None, None, "N"),
        (9, 0, None, None, "N"),
    ]


def test_price_periods_handle_repeated_prices_timestamp_ties_and_nulls(spark, feeds):
    prices = [(1, 5), (2, 9), (2, 5), (3, None), (4, None), (5, 5)]
    records = [
        make_record(n, noon_on_day(day), product_id=1, retail_price=price)
        for n, (day, price) in enumerate(prices)
    ]
    assert collect_sorted_rows(
        product_price_periods(spark, feeds(product_records=records))
    ) == [
        (1, 1, 5, noon_on_day(1), noon_on_day(3)),
        (1, 2, None, noon_on_day(3), noon_on_day(5)),
        (1, 3, 5, noon_on_day(5), at("9999-12-31")),
    ]


def test_months_without_sales_are_zero_filled_with_null_growth_ratio(spark, feeds):
    quantities = {"2014-12-31": 2, "2015-11-01": 1, "2015-12-01": 3, "2016-01-01": 4}
    source = feeds(
        order_headers=[header(n, order_date) for order_date, n in quantities.items()],
        order_lines=[line(n, n, DAY, quantity=n) for n in quantities.values()],
    )
    assert collect_sorted_rows(
        monthly_sales_growth(spark, source).drop("store_code")
    ) == [
        (date(2014, 12, 1), 20, 20, None, None),
        *((date(2015, month, 1), 0, 0, None, None) for month in range(1, 11)),
        (date(2015, 11, 1), 10, 10, None, None),
        (date(2015, 12, 1), 30, 40, 20, 1.5),
        (date(2016, 1, 1), 40, 40, 0, None),
    ]


def test_backlog_includes_order_date_and_excludes_ship_date(spark, feeds):
    shipments = [(1, 20160203), (1, 20160201), (1, 20160230), (1, None), (2, 99991231)]
    source = feeds(
        order_headers=[
            header(1, "2016-02-01 23:00"),
            header(2, "2016-02-04"),
            header(3, "2016-02-05"),
        ],
        order_lines=[
            line(n, order_id, DAY, ship_date=day)
            for n, (order_id, day) in enumerate(shipments)
        ],
    )
    expected = [("S1", date(2016, 2, day), 1, 10) for day in (1, 2, 4, 5)]
    assert collect_sorted_rows(order_backlog_by_day(spark, source)) == expected


def test_subtotals_count_distinct_clients_at_each_rollup_level(spark, feeds):
    source = feeds(
        client_records=[make_record(1, DAY, client_id=1, segment=" shop")],
        product_records=[make_record(1, DAY, product_id=1, product_type="tea")],
        order_headers=[
            header(1, "2015-12-31", client_id=1),
            header(2, DAY, client_id=1),
            header(3, DAY),
        ],
        order_lines=[
            line(1, 1, DAY, product_id=1),
            line(2, 2, DAY, product_id=1),
            line(3, 3, DAY),
        ],
    )
    assert collect_sorted_rows(sales_subtotals(spark, source)) == [
        (0, "SHOP", "TEA", 2015, 1, 1, 10),
        (0, "SHOP", "TEA", 2016, 1, 1, 10),
        (0, "UNKNOWN", "UNKNOWN", 2016, 1, 0, 10),
        (1, "SHOP", "TEA", None, 2, 1, 20),
        (1, "UNKNOWN", "UNKNOWN", None, 1, 0, 10),
        (2, "SHOP", None, None, 2, 1, 20),
        (2, "UNKNOWN", None, None, 1, 0, 10),
        (3, None, None, None, 3, 1, 30),
    ]


def test_snapshot_load_counts_duplicates_and_ignores_nan_amounts(spark, feeds):
    line_item = {
        "l_orderkey": 1,
        "l_partkey": 1,
        "l_extendedprice": 8.0,
        "l_discount": 0.25,
    }
    source = feeds(
        customer=[{"c_custkey": 1, "c_mktsegment": "shop "}],
        part=[{"p_partkey": 1, "p_type": "tea"}],
        orders=[
            {"o_orderkey": 1, "o_custkey": 1, "o_orderdate": DAY},
            {"o_orderkey": 2},
        ],
        lineitem=[
            *(
                line_item,
                line_item,
                line_item | {"l_discount": None},
                line_item | {"l_orderkey": 404},
            ),
            {"l_orderkey": 2, "l_partkey": 404, "l_extendedprice": float("nan")},
        ],
    )
    assert collect_sorted_rows(load_star_from_snapshots(spark, source)) == [
        ("SHOP", "TEA", 2016, 3, 20.0),
        ("UNKNOWN", "UNKNOWN", None, 1, 0.0),
    ]
