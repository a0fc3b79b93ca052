"""Ingest each delivered file exactly once, provided its trailer confirms that it is complete."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from noonhouse.operators.increments import LoadWindow
from noonhouse.operators.joins import lookup
from noonhouse.plans.intake.parsing import IS_DATA_LINE
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import TILL_EXPORTS
from noonhouse.sources.warehouse import Draft, Table, Warehouse

DELIVERY_KEY = ["file_name", "received_at"]
# A file's last line is a trailer record that declares its data line count.
_TRAILER_PATTERN = r"\A#END;([0-9]{1,9})\r?\z"

MANIFEST = Table(
    "delivery_manifest",
    {
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "data_lines": "bigint",
        "declared_lines": "bigint",
        "status": "string",
    },
)
DELIVERED_LINES = Table("delivered_lines", TILL_EXPORTS.columns)
INCOMPLETE_DELIVERIES = Table(
    "incomplete_deliveries", {**TILL_EXPORTS.columns, "reason": "string"}
)


def classify_deliveries(export_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build manifest entries for new deliveries, with status loaded, repeat or incomplete."""
    declared_count = (
        f"bigint(nullif(regexp_extract(raw_text, r'{_TRAILER_PATTERN}'), ''))"
    )
    new_deliveries = (
        export_lines.selectExpr(
            *DELIVERY_KEY,
            f"{IS_DATA_LINE} AS is_data",
            f"struct(line_no, export_line_id, {declared_count} AS declared) AS line",
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            expr("count_if(is_data) AS data_lines"),
            expr("max(line).declared AS declared_lines"),
        )
        .join(manifest, DELIVERY_KEY, "left_anti")
    )
    first_complete = (
        new_deliveries.where("data_lines = declared_lines")
        .groupBy("file_name")
        .agg(F.min("received_at").alias("first_whole_at"))
        .join(manifest.where("status = 'loaded'"), "file_name", "left_anti")
    )
    status = expr(
        "CASE WHEN NOT data_lines <=> declared_lines THEN 'incomplete'"
        " WHEN received_at = first_whole_at THEN 'loaded' ELSE 'repeat' END"
    )
    classified = lookup(new_deliveries, first_complete, "file_name").withColumn(
        "status", status
    )
    return classified.drop("first_whole_at")


def stage_deliveries(draft: Draft, export_lines: DataFrame) -> None:
    """Append new deliveries to the draft's manifest, staging and quarantine tables."""
    entries = draft.append(
        MANIFEST, classify_deliveries(export_lines, draft.read(MANIFEST))
    )

    def get_lines(status: str) -> DataFrame:
        return lookup(
            export_lines, entries.where(col("status") == status), DELIVERY_KEY, "inner"
        )

    reason = expr("if(declared_lines IS NULL, 'no trailer', 'wrong line count')")
    run_concurrently(
        draft.spark,
        lambda: draft.append(DELIVERED_LINES, get_lines("loaded").where(IS_DATA_LINE)),
        lambda: draft.append(
            INCOMPLETE_DELIVERIES, get_lines("incomplete").withColumn("reason", reason)
        ),
    )


def ingest_deliveries(warehouse: Warehouse, export_lines: DataFrame) -> None:
    """Stage new deliveries in a single release."""
    with warehouse.draft() as draft:
        stage_deliveries(draft, export_lines)


def load_export_files_once(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = datetime(2016, 1, 1, 12),
) -> DataFrame:
    """Ingest the deliveries received before a cutoff, then replay the full feed.

    Returns the manifest with the staged row count for each delivery.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export_lines = TILL_EXPORTS.read(spark, source_dir)
    ingest_deliveries(warehouse, LoadWindow(None, first_cutoff).received(export_lines))
    ingest_deliveries(warehouse, export_lines)
    release = warehouse.release()
    counts = (
        release.read(DELIVERED_LINES)
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("rows_staged"))
    )
    return (
        release.read(MANIFEST)
        .join(counts, DELIVERY_KEY, "left")
        .fillna({"rows_staged": 0})
    )
