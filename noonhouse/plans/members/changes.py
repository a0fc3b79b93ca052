"""Change detection between two point-in-time snapshots of a source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from noonhouse.operators.changes import (
    classify_changes,
    get_snapshot_at,
    diff_snapshots,
)
from noonhouse.sources.feeds import CLIENT_RECORDS, PRODUCT_RECORDS


def classify_client_changes(
    spark: SparkSession,
    source_dir: str,
    earlier: datetime = datetime(2016, 1, 1, 12),
    later: datetime = datetime(2016, 7, 1, 12),
) -> DataFrame:
    """Classify each client as new, changed, same or absent between two snapshots."""
    records = CLIENT_RECORDS.read(spark, source_dir)
    attributes = ["client_name", "segment", "nation_id", "acct_balance"]
    before, after = (
        get_snapshot_at(records, "client_id", ts, *attributes)
        for ts in (earlier, later)
    )
    return classify_changes(before, after, "client_id", attributes)


def product_snapshot_difference(
    spark: SparkSession,
    source_dir: str,
    earlier: datetime = datetime(2016, 6, 1, 12),
    later: datetime = datetime(2016, 7, 1, 12),
) -> DataFrame:
    """Return the change in product count per brand, type and pack size between two snapshots."""
    records = PRODUCT_RECORDS.read(spark, source_dir)
    attributes = ["brand", "product_type", "pack_size"]
    before, after = (
        get_snapshot_at(records, "product_id", ts, *attributes)
        for ts in (earlier, later)
    )
    return diff_snapshots(before.select(*attributes), after.select(*attributes))
