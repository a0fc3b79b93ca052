"""Match streaming order lines to order headers, which can arrive in either order.

Pending rows are buffered in two small state tables, committed together with the outputs. Spark's
built-in stream-stream join would keep all lines of an order in one state partition, which cannot
be split for a hot key, and would silently drop lines older than its watermark.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from noonhouse.functions.calendar import moment
from noonhouse.operators.joins import lookup
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import Draft, Release, Table, Warehouse
from noonhouse.streaming.batches import process_available_batches, deduplicate_new_lines
from noonhouse.streaming.replay import replay

_LINE_COLUMNS = {"line_id": "bigint", "order_id": "bigint", "line_at": "timestamp_ntz"}
_HEADER_COLUMNS = {
    "order_id": "bigint",
    "client_id": "bigint",
    "ordered_at": "timestamp_ntz",
    "header_at": "timestamp_ntz",
}

MATCHED_LINES = Table("matched_lines", _LINE_COLUMNS | _HEADER_COLUMNS)
UNMATCHED_LINES = Table("unmatched_lines", _LINE_COLUMNS)
PENDING_LINES = Table("waiting_lines", _LINE_COLUMNS)
PENDING_HEADERS = Table("waiting_headers", _HEADER_COLUMNS)


def match_order_files(
    warehouse: Warehouse, landing_dir: str, limit: timedelta = timedelta(hours=24)
) -> None:
    """Match each new line to its header if they were received at most ``limit`` apart.

    Each feed must arrive in ``received_at`` order, but one may run ahead of the other: a row stays
    pending until the other feed's watermark is more than ``limit`` past its ``received_at``.
    """
    lines = ORDER_LINES.stream(warehouse.spark, landing_dir)
    headers = ORDER_HEADERS.stream(warehouse.spark, landing_dir)
    lines = lines.withColumnRenamed("received_at", "line_at").select(*_LINE_COLUMNS)
    headers = headers.withColumnRenamed("received_at", "header_at").select(
        *_HEADER_COLUMNS
    )
    events = lines.unionByName(headers, allowMissingColumns=True)
    process_available_batches(
        events, warehouse, "line_matching", partial(_match_batch, limit=lit(limit))
    )


def _match_batch(draft: Draft, batch: DataFrame, limit: Column) -> None:
    line_watermark, header_watermark = _advance_watermarks(draft, batch)
    new_lines = batch.where("line_at IS NOT NULL").select(*_LINE_COLUMNS)
    new_headers = batch.where("header_at IS NOT NULL").select(*_HEADER_COLUMNS)
    lines = deduplicate_new_lines(
        new_lines, read_match_results(draft), waiting=draft.read(PENDING_LINES)
    )
    headers = new_headers.unionByName(draft.read(PENDING_HEADERS)).distinct()

    line_at = col("line_at")
    header_at = col("header_at")
    target_table = (
        when(F.abs(header_at - line_at) <= limit, MATCHED_LINES.name)
        .when(
            header_at.isNotNull() | (header_watermark - line_at > limit),
            UNMATCHED_LINES.name,
        )
        .otherwise(PENDING_LINES.name)
    )
    joined = checkpointed(lookup(lines, headers, "order_id"))
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            MATCHED_LINES, joined.where(target_table == MATCHED_LINES.name)
        ),
        lambda: draft.append(
            UNMATCHED_LINES, joined.where(target_table == UNMATCHED_LINES.name)
        ),
        lambda: draft.replace(
            PENDING_LINES, joined.where(target_table == PENDING_LINES.name)
        ),
        lambda: draft.replace(
            PENDING_HEADERS, headers.where(line_watermark - header_at <= limit)
        ),
    )


def _advance_watermarks(draft: Draft, batch: DataFrame) -> list[Column]:
    """Update and return the line and header watermarks (latest ``received_at`` seen per feed)."""
    stored = draft.progress.get("line_matching_clocks", [datetime.min.isoformat()] * 2)
    max_timestamps = batch.selectExpr("max(line_at)", "max(header_at)").first()
    watermarks = [
        max(datetime.fromisoformat(previous), batch_max or datetime.min)
        for previous, batch_max in zip(stored, max_timestamps)
    ]
    draft.progress["line_matching_clocks"] = [
        watermark.isoformat() for watermark in watermarks
    ]
    return [moment(watermark) for watermark in watermarks]


def expire_pending_lines(warehouse: Warehouse) -> None:
    """Move all pending lines to the unmatched table. Call this after the header feed has ended."""
    with warehouse.draft() as draft:
        draft.append(
            UNMATCHED_LINES, draft.take_out_folders(PENDING_LINES, lambda _: True)
        )


def read_match_results(release: Release) -> DataFrame:
    """Union the matched and unmatched lines, with null header columns for unmatched lines."""
    matched = release.read(MATCHED_LINES).selectExpr(
        "line_id", "order_id", "true AS matched", "client_id", "ordered_at"
    )
    unmatched = release.read(UNMATCHED_LINES).selectExpr(
        "line_id", "order_id", "false AS matched"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def stream_match_lines_to_headers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay all lines and headers through the matching job and return each line's result."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        spark,
        source_dir,
        [ORDER_LINES, ORDER_HEADERS],
        partial(match_order_files, warehouse),
    )
    expire_pending_lines(warehouse)
    return read_match_results(warehouse.release())
