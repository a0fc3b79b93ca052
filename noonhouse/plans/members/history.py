"""Dimension history by processing time (run by run) and by effective time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from noonhouse.functions.calendar import OPEN_END, moment
from noonhouse.functions.text import clean_label
from noonhouse.operators.changes import RECORD_ORDER, get_latest_records, get_versions
from noonhouse.operators.dimensions import upsert_history
from noonhouse.operators.gates import require_unique
from noonhouse.operators.increments import advance_window
from noonhouse.operators.ordered import SlicedWindow, lead, row_number, lag
from noonhouse.plans.refresh.daily import DEFAULT_RUNS
from noonhouse.sources.feeds import CLIENT_RECORDS, PRODUCT_RECORDS
from noonhouse.sources.warehouse import Table, Warehouse

TRACKED_ATTRIBUTES = ("segment", "nation_id")

CLIENT_HISTORY = Table(
    "client_history",
    {
        "version_key": "bigint",
        "client_id": "bigint",
        "version_no": "int",
        "segment": "string",
        "nation_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
        "changed_at": "timestamp_ntz",
        "record_id": "bigint",
    },
    partition="is_current",
)


def refresh_client_history(
    warehouse: Warehouse, source_dir: str, run_ts: datetime
) -> None:
    """Apply one run's SCD Type 2 changes to the client history in a single release.

    Expired versions go to separate partition directories that later runs never read or rewrite.
    """
    with warehouse.draft() as draft:
        load_window = advance_window(draft.progress, CLIENT_HISTORY.name, run_ts)
        records = load_window.received(CLIENT_RECORDS.read(draft.spark, source_dir))
        incoming = get_latest_records(records, "client_id", *TRACKED_ATTRIBUTES)
        incoming = incoming.withColumn("segment", clean_label("segment"))
        current = draft.take_out_folders(
            CLIENT_HISTORY, lambda folder: "is_current=true" in folder
        )
        versions = upsert_history(
            current, incoming, "client_id", TRACKED_ATTRIBUTES, run_ts
        )
        stored = draft.append(CLIENT_HISTORY, versions, gather=False)
        require_unique(stored.where("is_current"), ["client_id", "version_key"])


def client_history_by_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = DEFAULT_RUNS,
) -> DataFrame:
    """Refresh the SCD Type 2 client dimension for each run and return all its versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_ts in runs:
        refresh_client_history(warehouse, source_dir, run_ts)
    return warehouse.read(CLIENT_HISTORY).drop(*RECORD_ORDER)


def product_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's effective-time periods of constant list price. Null counts as a price."""
    versions = get_versions(
        PRODUCT_RECORDS.read(spark, source_dir), "product_id", "retail_price"
    )
    periods = (
        SlicedWindow.of(versions, ["product_id"], ["changed_at"])
        .scan(before=lag(struct("retail_price")))
        .where("before IS NULL OR NOT before.retail_price <=> retail_price")
        .scan(period_no=row_number(), next_change=lead("changed_at"))
    )
    return periods.rows.select(
        "product_id",
        col("period_no").cast("int"),
        "retail_price",
        col("changed_at").alias("valid_from"),
        coalesce("next_change", moment(OPEN_END)).alias("valid_to"),
    )
