"""Tests that fact table maintenance jobs are correct, idempotent and preserve unaffected data."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from noonhouse.plans.inputs import read_sales
from noonhouse.plans.quality.loads import reconcile_stored_fact
from noonhouse.plans.refresh.daily import SALES, run_refresh
from noonhouse.plans.refresh.star import FACT_SALES, STEP_LOG, VOIDED_SALES
from noonhouse.plans.upkeep.backfill import build_unkeyed_fact
from noonhouse.plans.upkeep.compaction import (
    compact_fact,
    compact_fact_files,
    build_file_inventory,
)
from noonhouse.plans.upkeep.corrections import (
    UNMATCHED_CORRECTIONS,
    merge_corrections,
    merge_line_corrections,
)
from noonhouse.plans.upkeep.layout import BY_DUE_MONTH, BY_LOAD_MONTH
from noonhouse.plans.upkeep.rekey import rekey_unknown_sales, repair_unknown_keys
from noonhouse.plans.upkeep.reload import get_due_orders, reload_days, reload_fact_days
from noonhouse.plans.upkeep.routine import reload_from_source, run_upkeep
from noonhouse.plans.upkeep.summary import MONTHLY_SUMMARY, update_monthly_summary
from noonhouse.sources.feeds import LINE_CORRECTIONS, ORDER_HEADERS, ORDER_LINES
from tests.builders import (
    at,
    make_correction,
    make_df,
    header,
    line,
    corrupt_data_pages,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.costs import collect_task_metrics

DAYS = {1: "2016-01-10", 2: "2016-02-10", 3: "2016-02-11", 4: "2016-02-12"}


@pytest.fixture
def fact(spark, feeds):
    """Build one sale per DAYS entry, using its key as the line, order, client and product ID."""
    source = feeds(
        order_headers=[header(n, day, client_id=n) for n, day in DAYS.items()],
        order_lines=[line(n, n, day, product_id=n) for n, day in DAYS.items()],
    )
    return build_unkeyed_fact(read_sales(spark, source))


def store(warehouse, fact_df, table=BY_LOAD_MONTH) -> None:
    with warehouse.draft() as draft:
        draft.append(table, fact_df)


def list_table_files(warehouse, partition: str, table=FACT_SALES) -> list[str]:
    files = sorted(
        path for path in warehouse.read(table).inputFiles() if partition in path
    )
    assert files
    return files


def test_merge_applies_latest_correction_across_batches(spark, warehouse, feeds, fact):
    source = feeds(
        line_corrections=[
            make_correction(1, 2, "2016-03-02", voided=True),
            make_correction(2, 3, "2016-03-02", voided=True),
            make_correction(3, 4, "2016-03-02", quantity=2, unit_price=3),
            make_correction(4, 2, "2016-03-03", quantity=5),
            make_correction(5, 3, "2016-03-01", quantity=9, unit_price=9),
        ]
    )
    corrections = LINE_CORRECTIONS.read(spark, source)
    store(warehouse, fact.where("line_id < 4"))
    january_files = list_table_files(warehouse, "2016-01-01")
    merge_corrections(warehouse, corrections.where("correction_id <= 3"))
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "line_id") == [(1,)]
    assert collect_sorted_rows(
        warehouse.read(UNMATCHED_CORRECTIONS), "correction_id"
    ) == [(3,)]

    store(warehouse, fact.where("line_id = 4"))
    for batch in (corrections.where("correction_id > 3"), corrections):
        merge_corrections(warehouse, batch)
        actual = collect_sorted_rows(
            warehouse.read(FACT_SALES), "line_id", "correction_id", "net_amount"
        )
        assert actual == [(1, None, Decimal(10)), (2, 4, None), (4, 3, Decimal(6))]
        assert collect_sorted_rows(warehouse.read(VOIDED_SALES), "line_id") == [(3,)]
        assert warehouse.read(UNMATCHED_CORRECTIONS).isEmpty()
    assert list_table_files(warehouse, "2016-01-01") == january_files

    reload_days(warehouse, fact, date(2016, 2, 11), date(2016, 2, 11))
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "line_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_key_repair_updates_only_unknown_keys_and_is_idempotent(spark, warehouse, fact):
    keyed_df = fact.drop("product_key").selectExpr(
        "*", "if(line_id = 2, 77, -1) AS product_key"
    )
    store(warehouse, keyed_df)
    january_files = list_table_files(warehouse, "2016-01-01")
    clients = make_df(
        spark, "client_id bigint, client_key bigint", [(2, 20), (None, -1)]
    )
    products = make_df(
        spark, "product_id bigint, product_key bigint", [(2, 21), (3, 31)]
    )

    repairs = repair_unknown_keys(warehouse, clients, products)
    assert collect_sorted_rows(repairs, "line_id", "dimension") == [
        (2, "client"),
        (3, "product"),
    ]
    actual = collect_sorted_rows(
        warehouse.read(FACT_SALES), "line_id", "client_key", "product_key"
    )
    assert actual == [(1, -1, -1), (2, 20, 77), (3, -1, 31), (4, -1, -1)]
    assert list_table_files(warehouse, "2016-01-01") == january_files

    folders = warehouse.release().folders
    assert repair_unknown_keys(warehouse, clients, products).isEmpty()
    assert warehouse.release().folders == folders


def test_reload_replaces_and_deletes_rows_only_within_date_range(warehouse, fact):
    store(warehouse, fact)
    january_files = list_table_files(warehouse, "2016-01-01")
    updated_df = (
        fact.where("line_id <> 3").drop("quantity").selectExpr("*", "8 AS quantity")
    )
    for _ in range(2):
        reload_days(warehouse, updated_df, date(2016, 2, 11), date(2016, 2, 12))
        actual = collect_sorted_rows(warehouse.read(FACT_SALES), "line_id", "quantity")
        assert actual == [(1, 1), (2, 1), (4, 8)]
    assert list_table_files(warehouse, "2016-01-01") == january_files


@pytest.mark.parametrize("compacted", ["line_id = 1", "line_id = 2"])
def test_reload_preserves_daily_and_monthly_partition_layout(
    warehouse, fact, compacted
):
    store(warehouse, fact.where(compacted))
    store(warehouse, fact.where(f"NOT {compacted}"), FACT_SALES)
    before = set(warehouse.read(FACT_SALES).inputFiles())
    reload_days(warehouse, fact, date(2016, 1, 1), date(2016, 2, 11))
    after = set(warehouse.read(FACT_SALES).inputFiles())
    assert len(before & after) == 1
    assert {Path(file).parent.name for file in after} == {
        Path(file).parent.name for file in before
    }


def test_compaction_limits_file_count_and_skips_recent_partitions(
    spark, warehouse, feeds
):
    days = [f"2016-01-{day:02}" for day in range(1, 11)] + ["2016-02-01", "2016-02-02"]
    source = feeds(
        order_headers=[header(n, day) for n, day in enumerate(days)],
        order_lines=[line(n, n % 12, days[n % 12]) for n in range(120)],
    )
    store(warehouse, build_unkeyed_fact(read_sales(spark, source)), FACT_SALES)
    original_df = warehouse.read(FACT_SALES)
    compact_fact(warehouse, before=date(2016, 2, 1), rows_per_file=40)
    compacted_df = warehouse.read(FACT_SALES)
    assert collect_sorted_rows(
        build_file_inventory(compacted_df), "load_month", "load_dates", "files"
    ) == [
        (date(2016, 1, 1), 10, 3),
        (date(2016, 2, 1), 2, 2),
    ]
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(original_df)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_compaction_preserves_all_sales_in_one_file_per_month(cluster, request, data):
    source_dir = request.getfixturevalue(data)
    monthly_stats = compact_fact_files(cluster, source_dir)
    expected_sql = """
        SELECT date_trunc('month', load_date)::DATE AS load_month, count(*) AS line_count,
            count(DISTINCT load_date) AS load_dates,
            coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
        FROM (
            SELECT DISTINCT line_id,
                quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net,
                (greatest(ordered_at, h.received_at, l.received_at) + INTERVAL 12 HOUR)::DATE
                    AS load_date
            FROM order_lines l JOIN order_headers h USING (order_id))
        GROUP BY ALL
    """
    assert_matches_sql(
        monthly_stats.drop("files_before", "files_after"), expected_sql, source_dir
    )
    assert monthly_stats.where(
        "files_before < load_dates OR files_after <> 1"
    ).isEmpty()


def test_summary_counts_distinct_orders_and_updates_only_affected_groups(
    warehouse, feeds
):
    source = feeds(
        order_headers=[
            header(1, "2016-01-10"),
            header(2, "2016-02-10"),
            header(3, "2016-02-10", store_code="S2"),
        ],
        order_lines=[
            *(line(n, n, "2016-02-10") for n in (1, 2, 3)),
            line(4, 2, "2016-02-10", received_at="2016-03-02"),
        ],
    )
    first_run_ts = at("2016-03-01 12:00")
    second_run_ts = at("2016-03-02 12:00")
    update_monthly_summary(warehouse, source, first_run_ts)
    january_files = list_table_files(warehouse, "2016-01-01", MONTHLY_SUMMARY)
    for _ in range(2):
        update_monthly_summary(warehouse, source, second_run_ts)
    assert collect_sorted_rows(warehouse.read(MONTHLY_SUMMARY)) == [
        (date(2016, 1, 1), "S1", 1, 1, Decimal(10), first_run_ts),
        (date(2016, 2, 1), "S1", 2, 1, Decimal(20), second_run_ts),
        (date(2016, 2, 1), "S2", 1, 1, Decimal(10), first_run_ts),
    ]
    assert list_table_files(warehouse, "2016-01-01", MONTHLY_SUMMARY) == january_files


def test_compacts_month_even_if_file_count_is_not_halved(spark, warehouse, feeds):
    days = [f"2016-01-{day:02}" for day in range(1, 32)]
    source = feeds(
        order_headers=[header(n, day) for n, day in enumerate(days)],
        order_lines=[line(n, n % 31, days[n % 31]) for n in range(155)],
    )
    store(warehouse, build_unkeyed_fact(read_sales(spark, source)), FACT_SALES)
    compact_fact(warehouse, rows_per_file=10)
    files = warehouse.read(FACT_SALES).inputFiles()
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert all("load_month=2016-01-01" in file for file in files)
    assert len(row_counts) < 31 and max(row_counts) <= 10 and sum(row_counts) == 155


def test_compaction_writes_contiguous_date_ranges_without_buffering(
    spark, warehouse, feeds
):
    days = [f"2016-01-{day:02}" for day in (1, 2, 5, 9, 10, 20)]
    source = feeds(
        order_headers=[header(n, day) for n, day in enumerate(days)],
        order_lines=[line(n, n % 6, days[n % 6]) for n in range(120)],
    )
    store(warehouse, build_unkeyed_fact(read_sales(spark, source)), FACT_SALES)
    task_metrics = collect_task_metrics(
        spark, lambda: compact_fact(warehouse, rows_per_file=50)
    )
    assert [task.memory_bytes for task in task_metrics if task.written_rows] == [
        0,
        0,
        0,
    ]
    files = warehouse.read(FACT_SALES).inputFiles()
    dates_per_file = (pq.read_table(file)["load_date"].to_pylist() for file in files)
    assert sorted(
        sorted({load_date.day for load_date in dates}) for dates in dates_per_file
    ) == [
        [1, 2],
        [5, 9],
        [10, 20],
    ]


def test_reload_prunes_partitions_for_other_months(warehouse, fact):
    store(warehouse, fact, BY_DUE_MONTH)
    for file in Path(warehouse.root).glob(
        "fact_sales/*/due_month=2016-01-01/*.parquet"
    ):
        # Corrupt the file so that even reading its footer statistics would fail.
        file.write_text("not Parquet")
    reload_days(
        warehouse, fact.where("line_id <> 3"), date(2016, 2, 1), date(2016, 2, 29)
    )
    feb_folders = warehouse.release().folders_of(
        FACT_SALES, lambda folder: "2016-02" in folder
    )
    assert collect_sorted_rows(warehouse.scan(FACT_SALES, feb_folders), "line_id") == [
        (2,),
        (4,),
    ]


def test_reload_reads_only_order_lines_within_date_range(spark, feeds, tmp_path):
    feeds(order_lines=[line(1, 1, "2016-01-01")])
    corrupt_data_pages(tmp_path / "source/order_lines.parquet")
    timestamps = {1: "2016-02-09 11:59", 2: "2016-02-09 12:00", 3: "2016-02-10 12:00"}
    source = feeds(
        order_headers=[header(n, ts) for n, ts in timestamps.items()],
        order_lines=[line(n, n, timestamps[n]) for n in (2, 2, 3)],
    )
    tables = ORDER_LINES.read(spark, source), ORDER_HEADERS.read(spark, source)
    lines, _ = get_due_orders(*tables, date(2016, 2, 10), date(2016, 2, 10))
    assert collect_sorted_rows(lines, "line_id") == [(2,)]


def test_reloading_pending_line_does_not_block_refresh(spark, warehouse, feeds):
    day = "2016-02-01"
    source = feeds(
        order_headers=[header(1, day), header(9, day)],
        order_lines=[line(1, 1, day), line(2, 5, day), line(3, 9, day)],
    )
    run_refresh(spark, source, warehouse.root, at("2016-02-02 12:00"), [SALES])
    feeds(order_headers=[header(5, day)])
    reload_from_source(warehouse, source, date(2016, 2, 1), date(2016, 2, 1))
    later = "2016-02-03"
    feeds(
        order_headers=[header(10, later)],
        order_lines=[line(4, 1, later), line(5, 10, later)],
    )
    run_refresh(spark, source, warehouse.root, at("2016-02-03 12:00"), [SALES])
    assert warehouse.read(FACT_SALES).count() == 5
    assert reconcile_stored_fact(warehouse.release(), source).isEmpty()


def test_later_correction_restores_sale_reloaded_while_voided(spark, warehouse, feeds):
    def run_refresh_and_upkeep(run_ts: str) -> None:
        run_refresh(spark, feeds(), warehouse.root, at(run_ts), [SALES])
        run_upkeep(warehouse, feeds())

    day = "2016-02-01"
    void = make_correction(1, 2, day, voided=True)
    feeds(
        order_headers=[header(1, day)],
        order_lines=[line(1, 1, day)],
        line_corrections=[void],
    )
    run_refresh_and_upkeep("2016-02-02 12:00")
    source = feeds(order_lines=[line(2, 1, day)])
    reload_from_source(warehouse, source, date(2016, 2, 1), date(2016, 2, 1))
    feeds(
        line_corrections=[make_correction(2, 2, "2016-02-03", quantity=3, unit_price=7)]
    )
    run_refresh_and_upkeep("2016-02-03 12:00")
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "line_id", "net_amount") == [
        (1, 10),
        (2, 21),
    ]
    assert reconcile_stored_fact(warehouse.release(), source).isEmpty()
    assert len(warehouse.release().folders_of(STEP_LOG)) == 1
    assert collect_sorted_rows(warehouse.read(STEP_LOG), "attempt") == [(0,), (1,)]


def test_rebuild_rejects_fact_table_managed_by_daily_refresh(spark, warehouse, feeds):
    run_refresh(spark, feeds(), warehouse.root, at("2016-02-02 12:00"), [SALES])
    for rebuild in (
        compact_fact_files,
        merge_line_corrections,
        rekey_unknown_sales,
        reload_fact_days,
    ):
        with pytest.raises(ValueError, match="daily refresh maintains"):
            rebuild(spark, feeds(), warehouse.root)
    assert warehouse.release().number == 1
