"""Surrogate keys and change feed merges for slowly changing dimensions (SCD types 1 and 2)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from noonhouse.functions.calendar import OPEN_END, moment
from noonhouse.functions.text import UNKNOWN
from noonhouse.operators.changes import RECORD_ORDER
from noonhouse.operators.joins import lookup, optional_lookup
from noonhouse.operators.ordered import row_number, scan

# Surrogate key of the unknown member, used for null or late-arriving natural keys.
UNKNOWN_KEY = -1


def generate_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
    after: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive keys in natural key order, continuing from the max key in ``after``."""
    numbered = scan(members, [], [natural_key], **{surrogate_key: row_number()})
    if after is None:
        return numbered
    max_key = after.selectExpr(f"greatest(max({surrogate_key}), 0)").scalar()
    return numbered.withColumn(surrogate_key, col(surrogate_key) + max_key)


def get_new_members(
    existing: DataFrame, incoming: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return incoming members missing from ``existing``, with the next available surrogate keys."""
    new_members = incoming.join(existing.select(natural_key), natural_key, "left_anti")
    return generate_surrogate_keys(
        new_members, natural_key, surrogate_key, after=existing
    )


def with_unknown_member(
    members: DataFrame, surrogate_key: str, unless_in: DataFrame | None = None
) -> DataFrame:
    """Add the unknown member (UNKNOWN strings, other attributes null) if not in ``unless_in``."""
    defaults = [
        f"'{UNKNOWN}' AS {name}" for name, dtype in members.dtypes if dtype == "string"
    ]
    unknown = members.sparkSession.sql(
        f"SELECT {', '.join([f'{UNKNOWN_KEY}L AS {surrogate_key}', *defaults])}"
    )
    if unless_in is not None:
        unknown_count = (
            unless_in.where(f"{surrogate_key} = {UNKNOWN_KEY}")
            .selectExpr("count(*)")
            .scalar()
        )
        unknown = unknown.where(unknown_count == 0)
    return members.unionByName(unknown, allowMissingColumns=True)


def with_surrogate_key(
    df: DataFrame,
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
    often_null: bool = False,
) -> DataFrame:
    """Look up each row's surrogate key, using ``UNKNOWN_KEY`` for unmatched rows."""
    join_fn = optional_lookup if often_null else lookup
    joined = join_fn(df, members.select(natural_key, surrogate_key), natural_key)
    return joined.withColumn(
        surrogate_key, expr(f"coalesce({surrogate_key}, {UNKNOWN_KEY})")
    )


def with_member_id(
    df: DataFrame, members: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Set each row's natural key from its surrogate key; the unknown member maps to null."""
    return lookup(
        df.drop(natural_key), members.select(surrogate_key, natural_key), surrogate_key
    )


def _merge_latest_records(
    existing: DataFrame, incoming: DataFrame, natural_key: str, how: str
) -> DataFrame:
    """Return the later of each member's existing and incoming records, in the incoming schema.

    The later record is used in full, including its nulls. The existing row is also returned as the
    ``before`` struct.
    """
    value_cols = ", ".join(name for name in incoming.columns if name != natural_key)
    old = existing.selectExpr(
        natural_key, "struct(*) AS before", f"struct({value_cols}) AS old"
    )
    new = incoming.selectExpr(natural_key, f"struct({value_cols}) AS new")
    old_sort_key, new_sort_key = (
        ", ".join(f"{side}.{name}" for name in RECORD_ORDER) for side in ("old", "new")
    )
    latest_expr = (
        f"if(old IS NULL OR ({new_sort_key}) > ({old_sort_key}), new, old) AS later"
    )
    merged = old.join(new, natural_key, how).selectExpr(
        natural_key, "before", latest_expr
    )
    return merged.selectExpr(natural_key, "before", "later.*")


def _attributes_unchanged(attributes: Sequence[str]) -> Column:
    comparisons = (f"before.{name} <=> {name}" for name in attributes)
    return expr(" AND ".join(["before IS NOT NULL", *comparisons]))


def has_newer_records(
    existing: DataFrame, records: DataFrame, natural_key: str
) -> bool:
    """Check whether any record adds a new member or is newer than that member's existing row."""
    sort_key = f"struct({', '.join(RECORD_ORDER)})"
    new = records.where(f"{natural_key} IS NOT NULL").selectExpr(
        natural_key, f"{sort_key} AS new"
    )
    old = existing.selectExpr(natural_key, f"{sort_key} AS old")
    return not lookup(new, old, natural_key).where("old IS NULL OR new > old").isEmpty()


def upsert(
    existing: DataFrame, incoming: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Merge each member's latest incoming record into an SCD type 1 dimension.

    New members get the next surrogate keys. Members are never deleted or re-keyed, because facts
    reference them, and a late-arriving record never overwrites a newer one. The result has the
    surrogate key, the incoming columns and the existing row as the ``before`` struct, which is
    null for new members.
    """
    updated = _merge_latest_records(existing, incoming, natural_key, "left").withColumn(
        surrogate_key, col(f"before.{surrogate_key}")
    )
    inserted = get_new_members(existing, incoming, natural_key, surrogate_key)
    return updated.unionByName(inserted, allowMissingColumns=True)


def set_load_run_on_changes(
    merged: DataFrame, attributes: Sequence[str], run_ts: datetime
) -> DataFrame:
    """After ``upsert``, set ``load_run`` to ``run_ts`` for new and changed members only."""
    load_run = when(
        _attributes_unchanged(attributes), col("before.load_run")
    ).otherwise(moment(run_ts))
    return merged.withColumn("load_run", load_run).drop("before")


def upsert_history(
    current: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    attributes: Sequence[str],
    run_ts: datetime,
) -> DataFrame:
    """Merge incoming records into the current versions of an SCD type 2 dimension.

    Returns the rows that replace ``current``: versions that stay current, versions expired by this
    run and new versions. Previously expired versions are not needed.
    """
    is_unchanged = _attributes_unchanged(attributes)
    run_ts_col = moment(run_ts)
    changed = _merge_latest_records(current, incoming, natural_key, "right").where(
        ~is_unchanged
    )
    new_versions = changed.select(
        *incoming.columns,
        expr("coalesce(before.version_no, 0) + 1 AS version_no"),
        run_ts_col.alias("valid_from"),
        moment(OPEN_END).alias("valid_to"),
        lit(True).alias("is_current"),
    )
    # Advance a current version's ordering columns even when its attributes are unchanged, so that
    # a late-arriving record older than the latest one seen cannot create a new version.
    value_cols = [
        when(is_unchanged, col(name)).otherwise(col(f"before.{name}")).alias(name)
        for name in incoming.columns
    ]
    existing_versions = _merge_latest_records(
        current, incoming, natural_key, "left"
    ).select(
        *value_cols,
        "before.version_key",
        "before.version_no",
        "before.valid_from",
        when(is_unchanged, col("before.valid_to"))
        .otherwise(run_ts_col)
        .alias("valid_to"),
        is_unchanged.alias("is_current"),
    )
    return existing_versions.unionByName(
        generate_surrogate_keys(new_versions, natural_key, "version_key", after=current)
    )
