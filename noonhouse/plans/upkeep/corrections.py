"""Merge amendments and cancellations into the fact table, handling out-of-order arrival."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from noonhouse.functions.calendar import moment
from noonhouse.operators.joins import in_id_range, lookup
from noonhouse.operators.sales import apply_corrections
from noonhouse.plans.inputs import read_sales
from noonhouse.plans.refresh.star import FACT_SALES, VOIDED_SALES
from noonhouse.plans.upkeep.backfill import build_unkeyed_fact, open_backfill_warehouse
from noonhouse.plans.upkeep.layout import BY_LOAD_MONTH, append_preserving_layout
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import LINE_CORRECTIONS
from noonhouse.sources.scratch import checkpointed, written
from noonhouse.sources.warehouse import Table, Warehouse

UNMATCHED_CORRECTIONS = Table("unmatched_corrections", LINE_CORRECTIONS.columns)


def merge_corrections(warehouse: Warehouse, batch: DataFrame) -> None:
    """Apply a batch of corrections to the fact table as updates and deletes, in a single release.

    Each sale tracks its latest applied correction, so stale or duplicate corrections are no-ops.
    Unmatched corrections are quarantined and retried with every later batch, in case their line
    has since been loaded. Partitions without a corrected line are not rewritten.
    """
    spark = warehouse.spark
    with warehouse.draft() as draft:
        pending = draft.read(UNMATCHED_CORRECTIONS)
        corrections = pending.unionByName(batch.select(*pending.columns))
        affected_ids = written(corrections.select("line_id").distinct())
        id_range_filter = in_id_range(affected_ids, "line_id")

        def filter_affected(sales: DataFrame) -> DataFrame:
            return sales.where(id_range_filter).join(
                affected_ids, "line_id", "left_semi"
            )

        def detach_affected_partitions(table: Table, voided: bool) -> DataFrame:
            return draft.take_out(table, filter_affected).withColumn(
                "voided", lit(voided)
            )

        active, cancelled = run_concurrently(
            spark,
            lambda: detach_affected_partitions(FACT_SALES, voided=False),
            lambda: detach_affected_partitions(VOIDED_SALES, voided=True),
        )
        sales = active.unionByName(cancelled)
        corrected = written(
            apply_corrections(checkpointed(filter_affected(sales)), corrections)
        )
        merged = sales.join(affected_ids, "line_id", "left_anti").unionByName(corrected)
        unmatched = lookup(corrections, corrected, "line_id", "left_anti").distinct()
        run_concurrently(
            spark,
            lambda: append_preserving_layout(draft, merged.where("NOT voided")),
            lambda: draft.append(VOIDED_SALES, merged.where("voided")),
            lambda: draft.replace(UNMATCHED_CORRECTIONS, unmatched),
        )


def merge_line_corrections(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = datetime(2016, 1, 1, 12),
) -> DataFrame:
    """Load all sales, merge the corrections in two batches, and return the non-voided lines."""
    warehouse = open_backfill_warehouse(spark, warehouse_dir)
    with warehouse.draft() as draft:
        draft.replace(BY_LOAD_MONTH, build_unkeyed_fact(read_sales(spark, source_dir)))
    corrections = LINE_CORRECTIONS.read(spark, source_dir)
    before_cutoff = col("received_at") < moment(first_cutoff)
    merge_corrections(warehouse, corrections.where(before_cutoff))
    merge_corrections(warehouse, corrections.where(~before_cutoff))
    return warehouse.read(FACT_SALES).select(
        "line_id", "correction_id", "quantity", "unit_price", "net_amount"
    )
