"""Post-refresh maintenance: corrections, key repairs, compaction and reloads."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from noonhouse.operators.increments import LoadWindow, advance_window, last_run
from noonhouse.operators.sales import apply_corrections, to_fact_rows, build_keyed_sales
from noonhouse.plans.refresh.daily import get_refresh_watermark, run_refresh
from noonhouse.plans.refresh.sales import earliest_load_run
from noonhouse.plans.refresh.star import DIM_CLIENT, DIM_PRODUCT, FACT_SALES, STEP_LOG
from noonhouse.plans.reports.segments import read_labelled_fact, compute_segment_totals
from noonhouse.plans.upkeep.compaction import compact_fact
from noonhouse.plans.upkeep.corrections import merge_corrections
from noonhouse.plans.upkeep.rekey import repair_unknown_keys
from noonhouse.plans.upkeep.reload import get_due_orders, reload_days
from noonhouse.sources.feeds import LINE_CORRECTIONS, ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.scratch import written
from noonhouse.sources.warehouse import Warehouse


def run_upkeep(warehouse: Warehouse, source_dir: str) -> None:
    """Apply corrections and key repairs up to the refresh watermark, then compact past months.

    Each step is idempotent and publishes its own release, so an interrupted run is safe to retry.
    """
    release = warehouse.release()
    window = advance_window(release.progress, "upkeep", get_refresh_watermark(release))
    merge_corrections(
        warehouse, window.received(LINE_CORRECTIONS.read(release.spark, source_dir))
    )
    repair_unknown_keys(warehouse, release.read(DIM_CLIENT), release.read(DIM_PRODUCT))
    compact_fact(warehouse, before=window.until.date().replace(day=1))
    with warehouse.draft() as draft:
        draft.fold_log(STEP_LOG)
        advance_window(draft.progress, "upkeep", window.until)


def reload_from_source(
    warehouse: Warehouse, source_dir: str, first_day: date, last_day: date
) -> None:
    """Reload the sales due in a date range after their source data has been fixed.

    The new rows use the current dimension keys and include the corrections already merged by
    ``run_upkeep``.
    """
    spark = warehouse.spark
    release = warehouse.release()
    window = LoadWindow(None, get_refresh_watermark(release))
    feeds = (
        window.received(feed.read(spark, source_dir))
        for feed in (ORDER_LINES, ORDER_HEADERS)
    )
    lines, headers = get_due_orders(*feeds, first_day, last_day)
    sales = build_keyed_sales(
        lines, headers, release.read(DIM_CLIENT), release.read(DIM_PRODUCT)
    )
    fact = written(
        to_fact_rows(sales, earliest_load_run(window)).select(*FACT_SALES.columns)
    )
    corrections_window = LoadWindow(
        None, last_run(release.progress, "upkeep") or datetime.min
    )
    corrections = corrections_window.received(LINE_CORRECTIONS.read(spark, source_dir))
    corrected = apply_corrections(fact.withColumn("voided", lit(False)), corrections)
    reload_days(warehouse, written(corrected), first_day, last_day)


def build_sales_report_after_upkeep(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = (datetime(2016, 1, 1, 12), datetime(2016, 7, 1, 12)),
) -> DataFrame:
    """Refresh at each timestamp, run maintenance and build the main report from the star schema."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_ts in runs:
        run_refresh(spark, source_dir, warehouse.root, run_ts)
    run_upkeep(warehouse, source_dir)
    return compute_segment_totals(read_labelled_fact(warehouse.release()))
