"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from noonhouse.operators.ordered import last_non_null, scan
from noonhouse.sources.scratch import written

MAX_JOIN_VERSIONS = 32
# A key is hot if its sampled row count reaches the minimum: about 10,000 rows in the full table.
SAMPLE_FRACTION = 0.001
HOT_KEY_MIN_SAMPLE_ROWS = 10
MAX_RANGES = 16
_RANGE_BUCKETS = 1024

Keys = str | Sequence[str]


def _to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def lookup(rows: DataFrame, table: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    No broadcast hint is used: Spark broadcasts the table if it is small enough, and otherwise
    shuffles both sides and splits the skewed partition across tasks. That skew join optimization
    only applies to a join with its own shuffles. If the table comes directly from an aggregation
    on the join key, or one follows the join, the shuffle is shared and the hot key stays in one
    task. An extra join column derived from the key forces separate shuffles without changing
    which rows match.
    """
    keys = _to_key_list(on)
    # Equal values hash differently across types, so cast both sides to the key's type in ``rows``.
    route = expr(f"hash(try_cast({keys[0]} AS {dict(rows.dtypes)[keys[0]]})) & 1")
    left_df = rows.withColumn("_route", route)
    right_df = table.withColumn("_route", route)
    return left_df.join(right_df, [*keys, "_route"], how).drop("_route")


def optional_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup`` on a frequently null key. Rows with a null key bypass the shuffle.

    ``rows`` is read twice, so it should be a source scan or a materialized table.
    """
    joined = lookup(rows.where(col(key).isNotNull()), table, key)
    return joined.unionByName(rows.where(col(key).isNull()), allowMissingColumns=True)


def where_exists(rows: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key exists in ``other_df`` (semi join). Both sides may be skewed."""
    return lookup(rows, other_df.select(*_to_key_list(on)).distinct(), on, "left_semi")


def where_not_exists(rows: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key does not exist in ``other_df`` (anti join). Null keys never match."""
    return lookup(rows, other_df.select(*_to_key_list(on)).distinct(), on, "left_anti")


def split_by_keys(rows: DataFrame, keys: DataFrame, on: Keys) -> list[DataFrame]:
    """Split rows into ``[unmatched, matched]`` against ``keys``, which must be unique."""
    return [lookup(rows, keys, on, how) for how in ("left_anti", "left_semi")]


def sample_hot_keys(rows: DataFrame, on: Keys) -> DataFrame:
    """Detect hot keys from a sample, without shuffling the full table.

    Detection is approximate. Use it to choose a strategy for a key, never to change a result.
    """
    counts = rows.sample(SAMPLE_FRACTION, seed=0).groupBy(*_to_key_list(on)).count()
    return written(counts.where(f"count >= {HOT_KEY_MIN_SAMPLE_ROWS}").drop("count"))


def get_rows_to_insert(target: DataFrame, incoming: DataFrame, on: Keys) -> DataFrame:
    """Return one incoming row per key missing from ``target``, whose keys must be unique.

    Deduplication removes any skew, so this join can safely reuse its shuffle.
    """
    keys = _to_key_list(on)
    return incoming.dropDuplicates(keys).join(target, keys, "left_anti")


def insert_if_absent(target: DataFrame, incoming: DataFrame, on: Keys) -> DataFrame:
    """Return the unchanged target rows plus one incoming row for each new key.

    Incoming rows with a null in the key are dropped: they never match, so every rerun would
    insert them again.
    """
    return target.unionByName(
        get_rows_to_insert(target, incoming.dropna(subset=_to_key_list(on)), on)
    )


def compute_id_ranges(rows: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges covering all values of an integer id column.

    The largest gaps between ids are excluded, so an outlier gets its own range instead of
    extending one across the full history. At most ``_RANGE_BUCKETS`` rows are collected.
    """
    bounds = [F.min(column), F.max(column)]
    min_id, max_id, count = rows.agg(*bounds, F.count(column)).first()
    if max_id is None or max_id - min_id < count:
        return [(min_id, max_id)] if count else []
    width = (max_id - min_id) // (_RANGE_BUCKETS - 2) + 1
    bucket_ranges = sorted(
        row[1:]
        for row in rows.groupBy(expr(f"{column} DIV {width}")).agg(*bounds).collect()
    )
    gaps = [(prev[1], curr[0]) for prev, curr in pairwise(bucket_ranges)]
    largest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    endpoints = [min_id, *chain.from_iterable(largest_gaps), max_id]
    return list(zip(endpoints[::2], endpoints[1::2]))


def in_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate for ids in any range. Literal bounds enable Parquet row group pruning."""
    predicates = [
        f"{column} >= {min_id}L AND {column} <= {max_id}L" for min_id, max_id in ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def in_id_range(rows: DataFrame, column: str) -> Column:
    """Build a predicate that filters a large table to an increment's ``compute_id_ranges``."""
    return in_ranges(column, compute_id_ranges(rows, column))


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    time_col: str,
    id_col: str,
    max_join_versions: int = MAX_JOIN_VERSIONS,
) -> DataFrame:
    """Join each row to the attributes of its key's latest version at or before ``time_col``.

    ``versions`` has one row per non-null key and ``changed_at``. A row is compared with every
    version of its key only if there are at most ``max_join_versions``. For keys with more, rows
    and versions are sorted together and the effective version is forward-filled, which stays
    linear even when one key holds most of the rows and most of the versions.
    """
    attributes = [name for name in versions.columns if name not in (on, "changed_at")]
    versions = written(
        versions.select(on, "changed_at", struct(*attributes).alias("_values"))
    )
    high_churn_keys = written(
        versions.groupBy(on).count().where(f"count > {max_join_versions}")
    )
    if high_churn_keys.isEmpty():
        joined = _join_periods(rows, versions, on, time_col)
    else:
        low_churn, high_churn = zip(
            *(split_by_keys(df, high_churn_keys, on) for df in (rows, versions))
        )
        joined = _join_periods(*low_churn, on, time_col).unionByName(
            _forward_fill(*high_churn, on, time_col, id_col)
        )
    return joined.select(*rows.columns, "_in_force.*")


def _join_periods(
    rows: DataFrame, versions: DataFrame, on: str, time_col: str
) -> DataFrame:
    window = f"OVER (PARTITION BY {on} ORDER BY changed_at)"
    periods = versions.selectExpr(
        "*",
        f"lead(changed_at) {window} AS _until",
        f"row_number() {window} = 1 AS _first",
    )
    # The first validity period also matches earlier rows, so every row keeps exactly one match.
    outside_period = f"{time_col} >= _until OR {time_col} < changed_at AND NOT _first"
    return (
        lookup(rows, periods, on)
        .where(f"({outside_period}) IS NOT TRUE")
        .selectExpr(
            *rows.columns, f"if({time_col} >= changed_at, _values, NULL) AS _in_force"
        )
    )


def _forward_fill(
    rows: DataFrame, versions: DataFrame, on: str, time_col: str, id_col: str
) -> DataFrame:
    changes = versions.withColumnRenamed("changed_at", time_col)
    timeline = rows.unionByName(changes, allowMissingColumns=True)
    # Versions have a null id and nulls sort first, so they precede rows with the same timestamp.
    filled = scan(
        timeline, [on], [time_col, id_col], _in_force=last_non_null("_values")
    )
    return filled.where("_values IS NULL").select(*rows.columns, "_in_force")
