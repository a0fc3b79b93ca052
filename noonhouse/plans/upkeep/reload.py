"""Reload a date range of the fact table from the current source data."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from noonhouse.functions.calendar import date_key, moment, noon_of
from noonhouse.functions.measures import total
from noonhouse.operators.joins import in_id_range, lookup, where_not_exists
from noonhouse.operators.sales import deduplicate_lines, join_headers
from noonhouse.plans.refresh.star import (
    FACT_SALES,
    HELD_LINES,
    SALE_HEADER,
    VOIDED_SALES,
)
from noonhouse.plans.upkeep.backfill import build_unkeyed_fact, open_backfill_warehouse
from noonhouse.plans.upkeep.layout import BY_DUE_MONTH, append_preserving_layout
from noonhouse.sources.feeds import LINE_CORRECTIONS, ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.scratch import written
from noonhouse.sources.warehouse import Warehouse, parse_partition

_DAY = timedelta(days=1)


def is_due_between(first_day: date, last_day: date, due_col: str = "due_run") -> Column:
    """Return a predicate for sales due between ``first_day`` and ``last_day``, inclusive."""
    return expr(
        f"date({due_col}) >= DATE '{first_day}' AND date({due_col}) <= DATE '{last_day}'"
    )


def get_due_orders(
    lines: DataFrame, headers: DataFrame, first_day: date, last_day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated lines and the headers of orders due in the date range.

    Lines of other orders are skipped by row group pruning or filtered out before deduplication.
    """
    start, end = (noon_of(lit(day)) for day in (first_day - _DAY, last_day))
    is_due = (col("ordered_at") >= start) & (col("ordered_at") < end)
    headers = written(headers.where(is_due).select(*SALE_HEADER))
    candidate_lines = lines.where(in_id_range(headers, "order_id"))
    return (
        deduplicate_lines(lookup(candidate_lines, headers, "order_id", "left_semi")),
        headers,
    )


def reload_days(
    warehouse: Warehouse, fact: DataFrame, first_day: date, last_day: date
) -> None:
    """Overwrite the sales due in the date range with those in ``fact``, in a single release.

    Days with no rows in ``fact`` end up empty. Partitions with no sales in the range keep their
    files and are pruned by partition value where possible; in affected partitions, rows outside
    the range are copied unchanged. Sales voided by a merged correction stay voided, and rows
    marked ``voided`` in ``fact`` are added to ``VOIDED_SALES``. Reloaded lines are removed from
    ``HELD_LINES``.
    """
    prev_day = first_day - _DAY
    in_sale_range = col("date_key").between(
        date_key(lit(prev_day)), date_key(lit(last_day))
    )
    in_range = in_sale_range & is_due_between(first_day, last_day)

    def may_overlap_range(folder: str) -> bool:
        column, value = parse_partition(folder)
        if column == BY_DUE_MONTH.partition:
            return first_day.replace(day=1) <= date.fromisoformat(value) <= last_day
        # The load date is never earlier than the sale date, so older partitions can be pruned.
        return date.fromisoformat(value) >= (
            prev_day if column == "load_date" else prev_day.replace(day=1)
        )

    with warehouse.draft() as draft:
        affected = draft.take_out(
            FACT_SALES, lambda df: df.where(in_range), may_overlap_range
        )
        reloaded = fact.where(in_range).join(
            draft.read(VOIDED_SALES), "line_id", "left_anti"
        )
        if draft.has(HELD_LINES):
            draft.replace(
                HELD_LINES,
                draft.read(HELD_LINES).join(reloaded, "line_id", "left_anti"),
            )
        if "voided" in fact.columns:
            draft.append(VOIDED_SALES, reloaded.where("voided"))
            reloaded = reloaded.where("NOT voided")
        append_preserving_layout(
            draft,
            affected.where(~in_range).unionByName(reloaded.select(*FACT_SALES.columns)),
        )


def reload_fact_days(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = datetime(2016, 6, 15, 12),
    first_day: date = date(2015, 12, 20),
    last_day: date = date(2016, 6, 30),
) -> DataFrame:
    """Load sales received before a cutoff, then reload a date range twice without voided lines.

    Returns each day's row counts before and after the reload, and its final net amount.
    """
    warehouse = open_backfill_warehouse(spark, warehouse_dir)
    lines = ORDER_LINES.read(spark, source_dir)
    headers = ORDER_HEADERS.read(spark, source_dir)
    before_cutoff = col("received_at") < moment(first_cutoff)
    initial_lines = deduplicate_lines(lines.where(before_cutoff))
    with warehouse.draft() as draft:
        initial_load = build_unkeyed_fact(
            join_headers(initial_lines, headers.where(before_cutoff))
        )
        before = draft.replace(BY_DUE_MONTH, initial_load)

    cancellations = LINE_CORRECTIONS.read(spark, source_dir).where("voided")
    due_lines, due_headers = get_due_orders(lines, headers, first_day, last_day)
    active_lines = where_not_exists(due_lines, cancellations, "line_id")
    current_fact = written(
        build_unkeyed_fact(join_headers(active_lines, due_headers)).select(
            *FACT_SALES.columns
        )
    )
    reload_days(warehouse, current_fact, first_day, last_day)
    reload_days(warehouse, current_fact, first_day, last_day)

    snapshots = before.selectExpr(
        "date(due_run) AS run_date", "false AS now", "net_amount"
    ).union(
        warehouse.read(FACT_SALES).selectExpr("date(due_run)", "true", "net_amount")
    )
    return snapshots.groupBy("run_date").agg(
        is_due_between(first_day, last_day, "run_date").alias("reloaded"),
        expr("count_if(NOT now) AS rows_before"),
        expr("count_if(now) AS rows_after"),
        total(expr("if(now, net_amount, NULL)")).alias("net_after"),
    )
