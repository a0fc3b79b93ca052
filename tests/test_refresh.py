"""Test daily refresh ordering, failures, idempotency and late data. All names are fictional."""

from datetime import UTC, date
from decimal import Decimal
from functools import partial

import pytest

from noonhouse.operators.gates import DataQualityError
from noonhouse.operators.increments import LoadWindow, advance_window
from noonhouse.operators.sales import build_distinct_keyed_sales, find_orphan_lines
from noonhouse.plans.members.history import CLIENT_HISTORY, refresh_client_history
from noonhouse.plans.refresh.attempts import audit_attempts
from noonhouse.plans.refresh.daily import (
    BACKFILL_STEPS,
    CLIENTS,
    SALES,
    RefreshFailed,
    run_refresh,
)
from noonhouse.plans.refresh.drills import with_injected_failure
from noonhouse.plans.refresh.sales import read_new_lines
from noonhouse.plans.refresh.star import (
    CLIENT_QUARANTINE,
    DIM_CLIENT,
    DIM_PRODUCT,
    FACT_SALES,
    HELD_LINES,
    STEP_LOG,
)
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.warehouse import Warehouse
from tests.awkward import BOUNDARY_TIMESTAMPS
from tests.builders import (
    at,
    write_feed_file,
    header,
    line,
    make_record,
    corrupt_data_pages,
)
from tests.compare import collect_sorted_rows
from tests.costs import collect_task_metrics

MONDAY, TUESDAY, WEDNESDAY = (at(f"2016-02-0{day} 12:00") for day in (1, 2, 3))


@pytest.fixture
def refresh(spark, warehouse, feeds):
    def run(run_ts, *steps, **options):
        return run_refresh(spark, feeds(), warehouse.root, run_ts, *steps, **options)

    return run


def test_load_window_starts_at_previous_run():
    progress = {}
    assert advance_window(progress, "load", MONDAY) == LoadWindow(None, MONDAY)
    assert advance_window(progress, "load", WEDNESDAY) == LoadWindow(MONDAY, WEDNESDAY)
    assert advance_window(progress, "load", WEDNESDAY) == LoadWindow(MONDAY, WEDNESDAY)
    assert advance_window(progress, "load", WEDNESDAY, rescan=True) == LoadWindow(
        None, WEDNESDAY
    )
    with pytest.raises(ValueError, match="cannot go back"):
        advance_window(progress, "load", TUESDAY)
    with pytest.raises(ValueError, match="without a zone"):
        advance_window(progress, "load", WEDNESDAY.replace(tzinfo=UTC))


def test_refresh_resolves_surrogate_keys_in_same_run_and_is_idempotent(
    warehouse, feeds, refresh
):
    feeds(
        client_records=[
            make_record(1, "2016-02-01", client_id=7),
            *[make_record(2, "2016-02-01")] * 2,
        ],
        product_records=[make_record(1, "2016-02-01", product_id=8)],
        order_headers=[header(1, "2016-02-01", client_id=7)],
        order_lines=[
            *[line(1, 1, "2016-02-01", product_id=8)] * 2,
            line(2, 1, "2016-02-01", product_id=9),
            line(3, 404, "2016-02-01"),
        ],
    )
    log_columns = ("step_name", "rows_added", "rows_total", "rows_held", "unknown_refs")
    assert collect_sorted_rows(refresh(MONDAY), *log_columns) == [
        ("clients", 2, 2, 1, 0),
        ("products", 2, 2, 0, 0),
        ("sales", 2, 2, 1, 1),
    ]
    keys = collect_sorted_rows(
        warehouse.read(FACT_SALES), "line_id", "client_key", "product_key"
    )
    assert keys == [(1, 1, 1), (2, 1, -1)]

    first_release = warehouse.release()
    assert collect_sorted_rows(refresh(MONDAY), "rows_added") == [(0,)] * 3
    for table in (DIM_CLIENT, DIM_PRODUCT, FACT_SALES, CLIENT_QUARANTINE, HELD_LINES):
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            first_release.read(table)
        )


def test_incremental_loads_match_single_full_load(spark, awkward_dir):
    incremental_warehouse = Warehouse(spark)
    full_warehouse = Warehouse(spark)
    run_timestamps = [BOUNDARY_TIMESTAMPS[index] for index in (1, 4, 5, 11)]
    for run_ts in run_timestamps:
        run_refresh(spark, awkward_dir, incremental_warehouse.root, run_ts)
    run_refresh(spark, awkward_dir, full_warehouse.root, run_timestamps[-1])
    run_dependent_columns = ("client_key", "product_key", "load_run", "load_date")
    for table in (DIM_CLIENT, DIM_PRODUCT, FACT_SALES, CLIENT_QUARANTINE, HELD_LINES):
        incremental_df, full_df = (
            warehouse.read(table).drop(*run_dependent_columns)
            for warehouse in (incremental_warehouse, full_warehouse)
        )
        assert collect_sorted_rows(incremental_df) == collect_sorted_rows(full_df) != []


def test_failed_step_keeps_earlier_steps_and_skips_later_steps(
    warehouse, feeds, refresh, tmp_path
):
    feeds(client_records=[make_record(1, "2016-02-01", client_id=7)])
    # Write a corrupt file to make the products step fail.
    (tmp_path / "source/product_records.parquet/broken.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(RefreshFailed, match=r"step 2 \(products\)"):
        refresh(MONDAY)
    step_statuses = collect_sorted_rows(warehouse.read(STEP_LOG), "step_id", "status")
    assert step_statuses == [(1, "succeeded"), (2, "failed"), (3, "skipped")]
    release = warehouse.release()
    assert release.has(DIM_CLIENT) and not release.has(DIM_PRODUCT)
    assert "products" not in release.progress


def test_dimension_upsert_preserves_keys_and_applies_only_newer_records(
    warehouse, feeds, refresh
):
    feeds(
        client_records=[
            *(
                make_record(n, "2016-02-01", client_id=n, segment="a", acct_balance=5)
                for n in (5, 6, 7)
            ),
            make_record(
                8, "2016-01-01", client_id=5, segment="stale", received_at="2016-02-02"
            ),
            make_record(
                9,
                "2016-02-02",
                client_id=6,
                segment=" A ",
                acct_balance=5,
                removed=True,
            ),
            make_record(10, "2016-02-02", client_id=7, segment="a"),
            make_record(11, "2016-02-02", client_id=1),
            make_record(12, "2016-02-02 12:00", client_id=2),
        ]
    )
    refresh(MONDAY, [CLIENTS])
    refresh(TUESDAY, [CLIENTS])
    columns = ("client_key", "client_id", "segment", "acct_balance", "load_run")
    assert collect_sorted_rows(warehouse.read(DIM_CLIENT), *columns) == [
        (-1, None, "UNKNOWN", None, MONDAY),
        (1, 5, "A", Decimal(5), MONDAY),
        (2, 6, "A", Decimal(5), MONDAY),
        (3, 7, "A", None, TUESDAY),
        (4, 1, "UNKNOWN", None, TUESDAY),
    ]


def test_new_territory_propagates_to_unchanged_clients(warehouse, feeds, refresh):
    feeds(
        client_records=[make_record(1, "2016-02-01", client_id=7, nation_id=1)],
        territories=[{"territory_id": 1, "territory_name": "Nation", "parent_id": 2}],
    )
    refresh(MONDAY, [CLIENTS])
    feeds(territories=[{"territory_id": 2, "territory_name": "Region"}])
    refresh(TUESDAY, [CLIENTS])
    client_df = warehouse.read(DIM_CLIENT).where("client_id = 7")
    assert collect_sorted_rows(client_df, "region_name", "load_run") == [
        ("Region", TUESDAY)
    ]


def test_dimension_with_duplicate_id_is_not_published(warehouse, feeds, refresh):
    territory = {"territory_id": 1, "territory_name": "Twice"}
    feeds(
        client_records=[make_record(1, "2016-02-01", client_id=7, nation_id=1)],
        territories=[territory, territory],
    )
    with pytest.raises(RefreshFailed, match="repeated_client_id"):
        refresh(MONDAY)
    assert not warehouse.release().has(DIM_CLIENT)


def test_late_sales_load_once_line_and_header_are_available(warehouse, feeds, refresh):
    feeds(
        order_headers=[
            header(5, "2016-02-01"),
            header(2, "2016-02-01", received_at="2016-02-02"),
            header(9, "2016-02-01 12:00", received_at="2016-02-01"),
        ],
        order_lines=[
            line(1, 5, "2016-02-01"),
            line(2, 5, "2016-02-01", received_at="2016-02-01 12:00"),
            line(3, 2, "2016-02-01"),
            line(4, 9, "2016-02-01"),
        ],
    )
    refresh(MONDAY, [SALES])
    assert collect_sorted_rows(warehouse.read(HELD_LINES), "line_id") == [(3,), (4,)]
    initial_files = set(warehouse.read(FACT_SALES).inputFiles())
    refresh(WEDNESDAY, [SALES])
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "line_id", "due_run", "load_date"
    ) == [
        (1, MONDAY, date(2016, 2, 1)),
        (2, MONDAY, date(2016, 2, 3)),
        (3, MONDAY, date(2016, 2, 3)),
        (4, TUESDAY, date(2016, 2, 3)),
    ]
    assert warehouse.read(HELD_LINES).isEmpty()
    assert initial_files < set(warehouse.read(FACT_SALES).inputFiles())


def test_backfill_loads_history_by_day_and_daily_runs_resume_from_it(
    warehouse, feeds, refresh
):
    timestamps = [
        "2016-01-01",
        "2016-01-05 12:00",
        "2016-02-01 13:00",
        "2016-02-01 15:00",
    ]
    feeds(
        order_headers=[header(n, ts) for n, ts in enumerate(timestamps)],
        order_lines=[line(n, n, ts) for n, ts in enumerate(timestamps)],
    )
    refresh(at("2016-02-01 14:00"), BACKFILL_STEPS)
    refresh(TUESDAY, [SALES])
    expected_runs = [
        at("2016-01-01 12:00"),
        at("2016-01-06 12:00"),
        at("2016-02-01 14:00"),
        TUESDAY,
    ]
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "line_id", "load_run"
    ) == list(enumerate(expected_runs))


def test_rescan_loads_backdated_lines_without_duplicates(warehouse, feeds, refresh):
    feeds(
        order_headers=[header(1, "2016-02-01")], order_lines=[line(1, 1, "2016-02-01")]
    )
    refresh(MONDAY, [SALES])
    feeds(order_lines=[line(2, 1, "2016-02-01")])
    refresh(TUESDAY, [SALES], rescan=True)
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "line_id", "load_run") == [
        (1, MONDAY),
        (2, TUESDAY),
    ]


def test_duplicate_line_id_across_runs_fails_step(warehouse, feeds, refresh):
    feeds(
        order_headers=[header(1, "2016-02-01")],
        order_lines=[line(1, 1, "2016-02-01"), line(1, 1, "2016-02-02")],
    )
    refresh(MONDAY, [SALES])
    with pytest.raises(RefreshFailed) as exc_info:
        refresh(TUESDAY, [SALES])
    assert isinstance(exc_info.value.__cause__, DataQualityError)
    assert warehouse.read(FACT_SALES).count() == 1


def test_load_window_prunes_feed_partitions(spark, tmp_path):
    feed_dir = tmp_path / "order_lines.parquet"
    write_feed_file(
        feed_dir / "received_date=2016-02-01",
        ORDER_LINES,
        [line(1, 1, "2016-02-01 11:00")],
    )
    write_feed_file(
        feed_dir / "received_date=2016-02-01",
        ORDER_LINES,
        [line(2, 1, "2016-02-01 12:00")],
    )
    (feed_dir / "received_date=2016-01-31").mkdir()
    # Write a corrupt file so the read fails unless this partition is pruned.
    (feed_dir / "received_date=2016-01-31/broken.parquet").write_text("not Parquet")
    lines_df = LoadWindow(MONDAY, TUESDAY).received(
        ORDER_LINES.read(spark, str(tmp_path))
    )
    assert lines_df.columns == list(ORDER_LINES.columns)
    assert collect_sorted_rows(lines_df, "line_id") == [(2,)]


def test_history_ignores_stale_records_and_never_rewrites_closed_versions(
    warehouse, feeds
):
    source_dir = feeds(
        client_records=[
            make_record(1, "2016-02-01", client_id=1, segment="a"),
            make_record(2, "2016-02-02", client_id=1, segment="b"),
            make_record(3, "2016-01-01", client_id=2, segment="a"),
            make_record(4, "2016-02-02", client_id=2, segment="A"),
            make_record(
                5, "2016-01-15", client_id=2, segment="stale", received_at="2016-02-03"
            ),
        ]
    )
    for run_ts in (MONDAY, TUESDAY):
        refresh_client_history(warehouse, source_dir, run_ts)
    closed_partitions = [
        name
        for name in warehouse.release().folders["client_history"]
        if "=false" in name
    ]
    for run_ts in (TUESDAY, WEDNESDAY):
        refresh_client_history(warehouse, source_dir, run_ts)
    columns = (
        "version_key",
        "client_id",
        "version_no",
        "segment",
        "valid_from",
        "is_current",
    )
    assert collect_sorted_rows(warehouse.read(CLIENT_HISTORY), *columns) == [
        (1, 1, 1, "A", MONDAY, False),
        (2, 2, 1, "A", MONDAY, True),
        (3, 1, 2, "B", TUESDAY, True),
    ]
    assert closed_partitions and set(closed_partitions) < set(
        warehouse.release().folders["client_history"]
    )


@pytest.mark.parametrize("history", [30, 300])
def test_daily_load_reads_no_historical_rows_despite_outlier_id(
    spark, warehouse, tmp_path, history
):
    source_dir = tmp_path / "source"

    def write_orders(day: str, ids: list[int]) -> None:
        for feed, rows in (
            (ORDER_HEADERS, [header(n, day) for n in ids]),
            (ORDER_LINES, [line(n, n, day) for n in ids]),
        ):
            write_feed_file(
                source_dir / f"{feed.name}.parquet/received_date={day}", feed, rows
            )

    write_orders("2016-01-15", list(range(100, 100 + history)))
    run_refresh(spark, str(source_dir), warehouse.root, MONDAY, [SALES])
    corrupt_data_pages(source_dir)
    corrupt_data_pages(tmp_path / "warehouse/fact_sales")
    write_orders("2016-02-02", [1, 1000, 1001])
    log_df = run_refresh(spark, str(source_dir), warehouse.root, TUESDAY, [SALES])
    assert collect_sorted_rows(log_df, "rows_added", "rows_total") == [(3, history + 3)]


def test_early_arriving_header_stays_pending_across_reruns(warehouse, feeds, refresh):
    feeds(
        order_headers=[header(1, "2016-02-03", received_at="2016-02-01")],
        order_lines=[line(1, 1, "2016-02-01"), line(2, 1, "2016-02-02")],
    )
    rows_added = [
        collect_sorted_rows(refresh(run_ts, [SALES]), "rows_added")
        for run_ts in (MONDAY, TUESDAY, TUESDAY, WEDNESDAY)
    ]
    assert rows_added == [[(0,)], [(0,)], [(0,)], [(2,)]]


def test_unchanged_dimension_is_not_rewritten(warehouse, feeds, refresh):
    stale_record = make_record(2, "2016-01-01", client_id=7, received_at="2016-02-02")
    feeds(client_records=[make_record(1, "2016-02-01", client_id=7), stale_record])
    refresh(MONDAY, [CLIENTS])
    folders = warehouse.release().folders_of(DIM_CLIENT)
    assert collect_sorted_rows(
        refresh(TUESDAY, [CLIENTS]), "rows_added", "rows_total"
    ) == [(0, 2)]
    assert warehouse.release().folders_of(DIM_CLIENT) == folders


def test_audit_distinguishes_failed_attempt_from_retry(warehouse, feeds, refresh):
    feeds(
        order_headers=[header(1, "2016-02-01")], order_lines=[line(1, 1, "2016-02-01")]
    )
    with pytest.raises(RefreshFailed):
        refresh(MONDAY, [with_injected_failure(CLIENTS), SALES])
    refresh(MONDAY, [CLIENTS, SALES])
    assert collect_sorted_rows(audit_attempts(warehouse.read(STEP_LOG))) == [
        (1, MONDAY, "failed", 1, 1, 0, 1, None),
        (2, MONDAY, "succeeded", None, 2, 2, 0, MONDAY),
    ]


@pytest.fixture
def large_headers(spark):
    """A session whose broadcast threshold fits a few IDs but not thousands of order headers."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    return session


def test_sales_load_shuffles_lines_once(large_headers, warehouse, feeds):
    num_lines = 30_000
    source_dir = feeds(
        order_headers=[header(n, "2016-02-01") for n in range(num_lines // 5)],
        order_lines=[
            line(n, n // 5, "2016-02-01") for n in [*range(num_lines), *range(50)]
        ],
    )
    lines_df, headers_df = (
        feed.read(large_headers, source_dir) for feed in (ORDER_LINES, ORDER_HEADERS)
    )
    dimension_dfs = map(
        Warehouse(large_headers, warehouse.root).read, (DIM_CLIENT, DIM_PRODUCT)
    )
    sales_df = build_distinct_keyed_sales(lines_df, headers_df, *dimension_dfs)
    actual = []
    task_metrics = collect_task_metrics(
        large_headers,
        lambda: actual.extend(collect_sorted_rows(sales_df, "line_id", "order_id")),
    )
    assert actual == [(n, n // 5) for n in range(num_lines)]
    assert (
        num_lines < sum(task.shuffled_rows for task in task_metrics) < 1.5 * num_lines
    )


def test_skewed_orders_and_heavily_duplicated_lines_are_loaded_once(
    cluster, warehouse, feeds
):
    num_lines = 30_000
    source_dir = feeds(
        order_headers=[header(n, "2016-02-01") for n in range(3)],
        order_lines=[
            *(line(n, 0, "2016-02-01") for n in range(num_lines)),
            *[line(-1, 1, "2016-02-01")] * num_lines,
            *[line(-2, 2, "2016-02-01")] * 2,
        ],
    )
    run_refresh(cluster, source_dir, warehouse.root, MONDAY, [SALES])
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "line_id") == [
        (n,) for n in range(-2, num_lines)
    ]


def test_line_id_shared_by_two_orders_is_loaded_once(warehouse, feeds, refresh):
    feeds(
        order_headers=[header(n, "2016-02-01") for n in (1, 2)],
        order_lines=[
            line(1, 1, "2016-02-01"),
            line(2, 1, "2016-02-02"),
            line(2, 2, "2016-02-02"),
        ],
    )
    refresh(MONDAY, [SALES])
    assert collect_sorted_rows(
        refresh(TUESDAY, [SALES]), "rows_added", "rows_total"
    ) == [(1, 2)]
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "line_id") == [(1,), (2,)]


def test_find_orphan_lines_does_not_shuffle_matched_lines(large_headers, feeds):
    num_lines = 60_000
    orphans = [line(-1, -1, "2016-02-01"), line(-2, None, "2016-02-01")] * 2
    source_dir = feeds(
        order_headers=[header(n, "2016-02-01") for n in range(num_lines // 6)],
        order_lines=[line(n, n // 6, "2016-02-01") for n in range(num_lines)] + orphans,
    )
    input_dfs = [
        feed.read(large_headers, source_dir) for feed in (ORDER_LINES, ORDER_HEADERS)
    ]
    actual = []
    task_metrics = collect_task_metrics(
        large_headers,
        lambda: actual.extend(
            collect_sorted_rows(find_orphan_lines(*input_dfs), "line_id")
        ),
    )
    assert actual == [(-2,), (-1,)]
    assert 0 < sum(task.shuffled_rows for task in task_metrics) < num_lines / 2


def test_only_small_increments_are_materialized(spark, feeds):
    days = ["2016-02-02"] * 9 + ["2016-02-03"]
    source_dir = feeds(order_lines=[line(n, n, day) for n, day in enumerate(days)])

    def count_returned_and_written_rows(window: LoadWindow) -> tuple[int, int]:
        read_lines = partial(read_new_lines, spark, source_dir, window)
        task_metrics = collect_task_metrics(spark, read_lines)
        return read_lines().count(), sum(task.written_rows for task in task_metrics)

    assert count_returned_and_written_rows(LoadWindow(MONDAY, TUESDAY)) == (9, 0)
    assert count_returned_and_written_rows(LoadWindow(TUESDAY, WEDNESDAY)) == (1, 1)
