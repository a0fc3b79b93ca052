"""Streaming jobs that load order lines into the sales fact table or deduplicate and route them."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from noonhouse.functions.calendar import next_run_timestamp
from noonhouse.operators.joins import in_id_range, union_all, where_exists
from noonhouse.operators.sales import (
    to_fact_rows,
    build_keyed_sales,
    with_member_ids,
    find_orphan_lines,
)
from noonhouse.plans.refresh.star import FACT_SALES, SALE_HEADER
from noonhouse.plans.upkeep.backfill import assign_member_keys
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.scratch import written
from noonhouse.sources.warehouse import Draft, Table, Warehouse
from noonhouse.streaming.batches import process_available_batches, deduplicate_new_lines
from noonhouse.streaming.replay import replay

STREAMED_SALES = Table("streamed_sales", FACT_SALES.columns)
LINES_WITHOUT_HEADER = Table("streamed_sales_quarantine", ORDER_LINES.columns)

ROUTE_TABLES = {
    "accepted": Table("accepted_lines", ORDER_LINES.columns),
    "late": Table("late_lines", ORDER_LINES.columns),
}


def load_line_files(
    warehouse: Warehouse,
    landing_dir: str,
    headers: DataFrame,
    clients: DataFrame,
    products: DataFrame,
) -> None:
    """Look up dimension keys for new order lines and append them to the fact table exactly once.

    Lines without a matching header are quarantined and retried with each later batch.
    """

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        quarantined = draft.read(LINES_WITHOUT_HEADER)
        new_lines = deduplicate_new_lines(
            batch, draft.read(STREAMED_SALES), waiting=quarantined
        )
        candidate_lines = batch.unionByName(quarantined)
        # Read only the headers these lines can match, and materialize them once for both writes.
        pruned_headers = headers.where(in_id_range(candidate_lines, "order_id")).select(
            *SALE_HEADER
        )
        matched_headers = written(
            where_exists(pruned_headers, candidate_lines, "order_id")
        )
        sales = build_keyed_sales(new_lines, matched_headers, clients, products)
        orphan_lines = find_orphan_lines(candidate_lines, matched_headers)
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                STREAMED_SALES, to_fact_rows(sales, next_run_timestamp("ready_at"))
            ),
            lambda: draft.replace(LINES_WITHOUT_HEADER, orphan_lines),
        )

    stream = ORDER_LINES.stream(warehouse.spark, landing_dir)
    process_available_batches(stream, warehouse, "fact_load", merge_batch)


def stream_fact_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the order lines through the streaming fact load and return the stored sales."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.draft() as draft:
        clients, products = assign_member_keys(draft, source_dir)
    headers = ORDER_HEADERS.read(spark, source_dir)
    job = partial(
        load_line_files, warehouse, headers=headers, clients=clients, products=products
    )
    replay(spark, source_dir, [ORDER_LINES], job)
    return with_member_ids(warehouse.read(STREAMED_SALES), clients, products).select(
        "line_id",
        "order_id",
        "client_key",
        "product_key",
        "client_id",
        "product_id",
        "date_key",
        "due_run",
        "net_amount",
    )


def route_line_files(
    warehouse: Warehouse, landing_dir: str, tolerance: timedelta = timedelta(hours=24)
) -> None:
    """Deduplicate and store new lines, routing those delayed beyond ``tolerance`` as late."""
    is_late = col("received_at") - col("entered_at") > lit(tolerance)

    def append_new_lines(draft: Draft, table: Table, lines: DataFrame) -> None:
        # Duplicates are identical rows and take the same route, so checking one table is enough.
        draft.append(table, deduplicate_new_lines(lines, draft.read(table)))

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        run_concurrently(
            draft.spark,
            lambda: append_new_lines(
                draft, ROUTE_TABLES["accepted"], batch.where(~is_late)
            ),
            lambda: append_new_lines(draft, ROUTE_TABLES["late"], batch.where(is_late)),
        )

    stream = ORDER_LINES.stream(warehouse.spark, landing_dir)
    process_available_batches(stream, warehouse, "line_routes", merge_batch)


def stream_deduplicate_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the order lines through the routing job and return the union of both outputs."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(spark, source_dir, [ORDER_LINES], partial(route_line_files, warehouse))
    release = warehouse.release()
    return union_all(
        release.read(table).selectExpr(
            "line_id", "order_id", "entered_at", f"'{route}' AS route"
        )
        for route, table in ROUTE_TABLES.items()
    )
