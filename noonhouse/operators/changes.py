"""Read change data capture (CDC) feeds and compare table snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from noonhouse.functions.calendar import moment

# Columns that order the change records of a key, from oldest to latest.
RECORD_ORDER = ("changed_at", "record_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the key, ordering and requested columns of each key's last row by ``order_by``.

    Uses an aggregate, so each task reduces a hot key to a single row before the shuffle.
    """
    latest = expr(f"max(struct({', '.join([*order_by, *columns])})) AS _latest")
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "_latest.*")


def get_latest_records(
    records: DataFrame, natural_key: str, *columns: str
) -> DataFrame:
    """Return ``columns`` and the ``RECORD_ORDER`` columns of the latest record per non-null key."""
    valid_records = records.where(f"{natural_key} IS NOT NULL")
    return get_latest_per_key(valid_records, [natural_key], RECORD_ORDER, columns)


def get_current_state(records: DataFrame, natural_key: str, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest record per non-null key, including deleted keys."""
    return get_latest_records(records, natural_key, *columns).drop(*RECORD_ORDER)


def get_versions(records: DataFrame, natural_key: str, *columns: str) -> DataFrame:
    """Return one version per key and ``changed_at``, breaking ties by highest ``record_id``."""
    valid_records = records.where(f"{natural_key} IS NOT NULL")
    latest = get_latest_per_key(
        valid_records, [natural_key, "changed_at"], ["record_id"], columns
    )
    return latest.drop("record_id")


def get_snapshot_at(
    records: DataFrame, natural_key: str, as_of: datetime, *columns: str
) -> DataFrame:
    """Build a source snapshot from records received before ``as_of``, excluding deleted keys."""
    received = records.where(col("received_at") < moment(as_of))
    return (
        get_current_state(received, natural_key, "removed", *columns)
        .where("NOT removed")
        .drop("removed")
    )


def classify_changes(
    before: DataFrame, after: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Classify each key of two snapshots as new, absent, changed or same, and list changed columns.

    Comparisons are null-safe, because a plain ``<>`` would miss changes to or from null.
    """
    old = before.select(key, struct(*attributes).alias("old"))
    new = after.select(key, struct(*attributes).alias("new"))
    change_class = expr(
        "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'absent'"
        " WHEN old <=> new THEN 'same' ELSE 'changed' END"
    )
    changed_cols = [
        expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')") for name in attributes
    ]
    return old.join(new, key, "full").select(
        key,
        change_class.alias("change_class"),
        when(change_class == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows that occur more often in one snapshot, with that ``side`` and excess ``copies``.

    One signed count covers both directions; two ``exceptAll`` calls would scan each input twice.
    """
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum("_sign").alias("_gain"))
        .where("_gain <> 0")
        .selectExpr(
            *before.columns,
            "if(_gain < 0, 'before', 'after') AS side",
            "abs(_gain) AS copies",
        )
    )
