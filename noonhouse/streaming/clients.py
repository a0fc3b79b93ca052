"""Streaming upserts from the client change feed into a client dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from noonhouse.functions.text import clean_label
from noonhouse.operators.changes import get_latest_records
from noonhouse.operators.dimensions import has_newer_records, upsert
from noonhouse.plans.refresh.dimensions import quarantine_records
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import CLIENT_RECORDS
from noonhouse.sources.warehouse import Draft, Table, Warehouse
from noonhouse.streaming.batches import process_available_batches
from noonhouse.streaming.replay import replay

LIVE_CLIENTS = Table(
    "live_clients",
    {
        "client_key": "bigint",
        "client_id": "bigint",
        "record_id": "bigint",
        "changed_at": "timestamp_ntz",
        "removed": "boolean",
        "segment": "string",
        "acct_balance": "decimal(12,2)",
    },
)
LIVE_CLIENT_QUARANTINE = Table("live_client_quarantine", CLIENT_RECORDS.columns)


def upsert_client_files(warehouse: Warehouse, landing_dir: str) -> None:
    """Upsert records from new client files. A record only replaces one earlier in the feed."""

    def upsert_clients(draft: Draft, batch: DataFrame) -> None:
        if not has_newer_records(draft.read(LIVE_CLIENTS), batch, "client_id"):
            return
        updates = get_latest_records(
            batch, "client_id", "removed", "segment", "acct_balance"
        )
        updates = updates.withColumn("segment", clean_label("segment"))
        merged = upsert(draft.read(LIVE_CLIENTS), updates, "client_id", "client_key")
        draft.replace(LIVE_CLIENTS, merged)

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        run_concurrently(
            draft.spark,
            lambda: upsert_clients(draft, batch),
            lambda: quarantine_records(
                draft, LIVE_CLIENT_QUARANTINE, batch, "client_id"
            ),
        )

    stream = CLIENT_RECORDS.stream(warehouse.spark, landing_dir)
    process_available_batches(stream, warehouse, "client_upsert", merge_batch)


def stream_client_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the client feed through the streaming upsert and return the stored dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(spark, source_dir, [CLIENT_RECORDS], partial(upsert_client_files, warehouse))
    return warehouse.read(LIVE_CLIENTS)
