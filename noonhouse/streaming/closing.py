"""Per-run control totals that become final once the watermark closes the run.

Every distinct line is counted in a closed run, in an open run, or as a late arrival. Totals and
previously seen IDs are stored in tables, so executors keep no state.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from noonhouse.functions.calendar import moment, next_run_timestamp
from noonhouse.functions.measures import AMOUNT_TYPE, net_amount, total
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import ORDER_LINES
from noonhouse.sources.warehouse import Draft, Release, Table, Warehouse
from noonhouse.streaming.batches import process_available_batches, deduplicate_new_lines
from noonhouse.streaming.replay import replay

RUN_DELIVERIES = Table(
    "run_deliveries",
    {
        "run_ts": "timestamp_ntz",
        "line_count": "bigint",
        "row_count": "bigint",
        "net_amount": AMOUNT_TYPE,
    },
)
# One row per line. Late lines, which arrived after their run closed, go in a separate partition.
DELIVERY_LEDGER = Table(
    "delivery_ledger",
    {
        "line_id": "bigint",
        "run_ts": "timestamp_ntz",
        "net_amount": AMOUNT_TYPE,
        "late": "boolean",
    },
    partition="late",
)
_WATERMARK_KEY = "runs_closed_until"


def close_runs(
    warehouse: Warehouse, landing_dir: str, disorder: timedelta = timedelta(hours=1)
) -> None:
    """Aggregate new order lines into the noon-to-noon runs in which they were received.

    The watermark trails the latest ``received_at`` by ``disorder``. A run closes after the batch
    that advances the watermark to or past its timestamp.
    """
    stream = ORDER_LINES.stream(warehouse.spark, landing_dir)
    process_available_batches(
        stream,
        warehouse,
        "run_deliveries",
        partial(_aggregate_batch, disorder=disorder),
    )


def _get_watermark(release: Release) -> datetime:
    return datetime.fromisoformat(
        release.progress.get(_WATERMARK_KEY, datetime.min.isoformat())
    )


def _is_closed(release: Release) -> Column:
    return col("run_ts") <= moment(_get_watermark(release))


def _aggregate_batch(draft: Draft, batch: DataFrame, disorder: timedelta) -> None:
    lines = batch.select(
        "line_id",
        next_run_timestamp("received_at").alias("run_ts"),
        net_amount().alias("net_amount"),
    ).withColumn("late", _is_closed(draft))
    new_lines = deduplicate_new_lines(lines, draft.read(DELIVERY_LEDGER))
    inserted_lines, (max_received_at,) = run_concurrently(
        draft.spark,
        lambda: draft.append(DELIVERY_LEDGER, new_lines, gather=False),
        batch.selectExpr("max(received_at)").first,
    )
    partial_totals = (
        draft.read(RUN_DELIVERIES)
        .union(
            inserted_lines.where("NOT late").selectExpr(
                "run_ts", "1", "0", "net_amount"
            )
        )
        .union(lines.where("NOT late").selectExpr("run_ts", "0", "1", "NULL"))
    )
    counts = (F.sum(name).alias(name) for name in ("line_count", "row_count"))
    totals = partial_totals.groupBy("run_ts").agg(
        *counts, total("net_amount").alias("net_amount")
    )
    draft.replace(RUN_DELIVERIES, totals)
    if max_received_at and max_received_at - _get_watermark(draft) > disorder:
        draft.progress[_WATERMARK_KEY] = (max_received_at - disorder).isoformat()


def run_deliveries(release: Release) -> DataFrame:
    """Return each run's totals, closed status and count of late-arriving lines."""
    late_counts = release.read(DELIVERY_LEDGER).where("late").groupBy("run_ts").count()
    return (
        release.read(RUN_DELIVERIES)
        .join(late_counts, "run_ts", "full")
        .fillna(0)
        .select(
            "run_ts",
            _is_closed(release).alias("closed"),
            "line_count",
            expr("row_count - line_count AS repeated_rows"),
            "net_amount",
            col("count").alias("late_lines"),
        )
    )


def stream_closed_run_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the order lines through ``close_runs`` and return the totals of all runs."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(spark, source_dir, [ORDER_LINES], partial(close_runs, warehouse))
    return run_deliveries(warehouse.release())
