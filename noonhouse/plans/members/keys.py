"""Persistent business-to-surrogate key mapping, for marts that need keys but no attributes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from noonhouse.operators.dimensions import get_new_members
from noonhouse.operators.increments import LoadWindow
from noonhouse.sources.feeds import CLIENT_RECORDS
from noonhouse.sources.warehouse import Table, Warehouse

CLIENT_KEYS = Table(
    "client_keys", {"client_id": "bigint", "client_key": "bigint", "load_no": "int"}
)


def extend_client_keys(warehouse: Warehouse, records: DataFrame) -> None:
    """Assign the next surrogate keys to new clients. Existing keys are never rewritten."""
    with warehouse.draft() as draft:
        load_no = draft.progress[CLIENT_KEYS.name] = (
            draft.progress.get(CLIENT_KEYS.name, 0) + 1
        )
        incoming_ids = records.select("client_id").dropna().distinct()
        new_keys = get_new_members(
            draft.read(CLIENT_KEYS), incoming_ids, "client_id", "client_key"
        )
        draft.append(CLIENT_KEYS, new_keys.withColumn("load_no", lit(load_no)))


def assign_surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = datetime(2016, 1, 1, 12),
) -> DataFrame:
    """Assign keys to clients received before a cutoff, then to the rest, and return the mapping."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = CLIENT_RECORDS.read(spark, source_dir)
    extend_client_keys(warehouse, LoadWindow(None, first_cutoff).received(records))
    extend_client_keys(warehouse, records)
    return warehouse.read(CLIENT_KEYS)
