"""Incrementally maintained monthly sales summary per store, with no full recomputation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from noonhouse.functions.calendar import moment, month_start
from noonhouse.functions.measures import AMOUNT_TYPE, total
from noonhouse.operators.increments import advance_window, last_run
from noonhouse.operators.joins import in_id_range
from noonhouse.operators.sales import deduplicate_lines, join_headers, find_orphan_lines
from noonhouse.plans.refresh.daily import DEFAULT_RUNS
from noonhouse.plans.refresh.sales import read_due_headers, read_new_lines
from noonhouse.plans.refresh.star import SALE_HEADER
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import ORDER_LINES
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import Draft, Table, Warehouse

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        "sale_month": "date",
        "store_code": "string",
        "line_count": "bigint",
        "order_count": "bigint",
        "net_amount": AMOUNT_TYPE,
        "updated_run": "timestamp_ntz",
    },
    partition="sale_month",
)
# Distinct counts are not additive, so track which orders have already been counted.
COUNTED_ORDERS = Table("monthly_summary_orders", {"order_id": "bigint"})
UNCOUNTED_LINES = Table("monthly_summary_held_lines", ORDER_LINES.columns)
UNCOUNTED_HEADERS = Table("monthly_summary_early_headers", SALE_HEADER)


def update_monthly_summary(
    warehouse: Warehouse, source_dir: str, run_ts: datetime
) -> None:
    """Add the sales that have become complete since the summary's last run.

    Progress is committed in the same release as the aggregates, so repeating a run is a no-op.
    """
    draft = warehouse.draft()
    if last_run(draft.progress, MONTHLY_SUMMARY.name) == run_ts:
        return
    window = advance_window(draft.progress, MONTHLY_SUMMARY.name, run_ts)
    new_lines = read_new_lines(draft.spark, source_dir, window)
    headers = read_due_headers(draft, source_dir, window, new_lines, UNCOUNTED_HEADERS)
    lines = new_lines.unionByName(draft.read(UNCOUNTED_LINES))
    run_concurrently(
        warehouse.spark,
        lambda: _merge_sales_increment(
            draft, join_headers(deduplicate_lines(lines), headers), run_ts
        ),
        lambda: draft.replace(UNCOUNTED_LINES, find_orphan_lines(lines, headers)),
    )
    draft.publish()


def _merge_sales_increment(draft: Draft, sales: DataFrame, run_ts: datetime) -> None:
    """Merge new sales into the affected monthly partitions."""
    order_totals = checkpointed(
        sales.groupBy(
            "order_id", month_start("ordered_at").alias("sale_month"), "store_code"
        ).agg(count("*").alias("line_count"), total("net_amount").alias("net_amount"))
    )
    counted_orders = draft.read(COUNTED_ORDERS).where(
        in_id_range(order_totals, "order_id")
    )
    increment = (
        order_totals.join(
            counted_orders.selectExpr("order_id", "0 AS order_count"),
            "order_id",
            "left",
        )
        .fillna({"order_count": 1})
        .withColumn("updated_run", moment(run_ts))
    )
    merged = (
        draft.take_out_partitions(MONTHLY_SUMMARY, order_totals)
        .unionByName(increment.drop("order_id"))
        .groupBy("sale_month", "store_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "order_count", "net_amount")
            ),
            F.max("updated_run").alias("updated_run"),
        )
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(MONTHLY_SUMMARY, merged),
        lambda: draft.append(COUNTED_ORDERS, increment.where("order_count = 1")),
    )


def maintain_monthly_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = DEFAULT_RUNS,
) -> DataFrame:
    """Update the monthly summary for each run timestamp and return the result."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_ts in runs:
        update_monthly_summary(warehouse, source_dir, run_ts)
    return warehouse.read(MONTHLY_SUMMARY)
