"""Join documents to the tail of a suffix tree: the rows that tasks do not hold in memory.

The larger the tree, the more of a text's n-grams fall outside the head, up to one per token and
level. Shuffling and sorting a row for each would cost more than reading the text. Instead, both
sides are shuffled as arrays, one per row block and key bucket, and joined bucket by bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from noonhouse.llm.arrays import slice_by_size
from noonhouse.llm.batches import map_batches
from noonhouse.operators.joins import lookup
from noonhouse.sources.scratch import written

BUCKET_ROWS = 1 << 18
GROUP_KEYS = 1 << 21
_BLOCK_KEYS = 1 << 19
_TAIL_SCORE_SCHEMA = {
    "row": "bigint",
    "n_rare": "bigint",
    "rare_log_counts": "double",
    "rare_gain": "double",
}


def compute_tail_scores(
    df: DataFrame,
    tail_df: DataFrame,
    rows_per_bucket: int = BUCKET_ROWS,
    keys_per_group: int = GROUP_KEYS,
) -> DataFrame:
    """Sum known tokens, log counts and gain for each ``row`` with ``rare`` keys in the tail.

    A task joins about ``rows_per_bucket`` tail rows to about ``keys_per_group`` keys at a time.
    A bucket with more lookups, e.g. from a hot key, is salted into as many groups as needed, with
    its tail rows replicated to each. ``df`` is read twice, so it should be materialized.
    """
    buckets = tail_df.count() // rows_per_bucket + 1
    probe_side = map_batches(
        df.select("row", "rare"),
        partial(_bucket_lookup_keys, buckets=buckets),
        "bucket bigint, key array<bigint>, row array<bigint>, block bigint",
    )
    build_side = map_batches(
        tail_df.selectExpr("key", "log_count", "gain + escape AS gain"),
        partial(_known, buckets=buckets),
        "bucket bigint, key array<bigint>, log_count array<double>, gain array<double>",
    )
    replica_count = expr(f"ceil(sum(size(key)) / {keys_per_group}) AS copies")
    replica_counts_df = written(probe_side.groupBy("bucket").agg(replica_count))
    probe_side, build_side = (
        lookup(side, replica_counts_df, "bucket", "inner")
        .withColumn("copy", expr(salt_sql))
        .drop("copies")
        .groupBy("bucket", "copy")
        for side, salt_sql in (
            (probe_side, "pmod(xxhash64(block), copies)"),
            (build_side, "explode(sequence(0L, copies - 1))"),
        )
    )
    array_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _TAIL_SCORE_SCHEMA.items()
    )
    return (
        probe_side.cogroup(build_side)
        .applyInArrow(_score_bucket, f"block bigint, {array_schema}")
        .groupBy("block")
        .applyInArrow(
            _aggregate_block,
            ", ".join(f"{name} {dtype}" for name, dtype in _TAIL_SCORE_SCHEMA.items()),
        )
    )


def _bucket_lookup_keys(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[list]:
    """Group each row block's lookup keys by bucket. A block's ID is the ID of its first row."""
    for batch in batches:
        row_ids = batch["row"].to_numpy()
        sizes = batch["rare"].value_lengths().to_numpy()
        for block in slice_by_size(sizes, _BLOCK_KEYS):
            keys = batch["rare"][block].flatten().to_numpy()
            bucket_ids, *list_columns = _collect_lists_by_label(
                keys % buckets, keys, np.repeat(row_ids[block], sizes[block])
            )
            yield [
                bucket_ids,
                *list_columns,
                np.full(len(bucket_ids), row_ids[block.start]),
            ]


def _known(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[list]:
    for batch in batches:
        keys, *terms = (column.to_numpy() for column in batch.columns)
        yield _collect_lists_by_label(keys % buckets, keys, *terms)


def _score_bucket(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Join a bucket's lookup keys to its tail rows and return per-row partial scores by block."""
    tail_indices = pd.Index(_flatten_column(known, "key")).get_indexer(
        _flatten_column(asked, "key")
    )
    matched = tail_indices >= 0
    row_ids = _flatten_column(asked, "row")[matched]
    log_counts, gains = (
        _flatten_column(known, name)[tail_indices[matched]]
        for name in ("log_count", "gain")
    )
    block_ids = np.repeat(
        asked["block"].to_numpy(), pc.list_value_length(asked["row"]).to_numpy()
    )
    first_indices, *sums = _sum_by_row(
        row_ids, (log_counts > 0).astype(np.int64), log_counts, gains
    )
    return pa.table(
        _collect_lists_by_label(
            block_ids[matched][first_indices], row_ids[first_indices], *sums
        ),
        ["block", *_TAIL_SCORE_SCHEMA],
    )


def _aggregate_block(parts: pa.Table) -> pa.Table:
    row_ids, *terms = (_flatten_column(parts, name) for name in _TAIL_SCORE_SCHEMA)
    first_indices, *sums = _sum_by_row(row_ids, *terms)
    return pa.table([row_ids[first_indices], *sums], list(_TAIL_SCORE_SCHEMA))


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _get_group_indices(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the labels and each group's start offset in that order."""
    order = np.argsort(labels, kind="stable")
    return order, np.unique(labels[order], return_index=True)[1]


def _collect_lists_by_label(labels: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct labels and, for each column, a list of values per label."""
    order, starts = _get_group_indices(labels)
    offsets = np.append(starts, len(labels))
    list_columns = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in columns
    )
    return [labels[order[starts]], *list_columns]


def _sum_by_row(row_ids: np.ndarray, *terms: np.ndarray) -> list[np.ndarray]:
    """Return the first index of each distinct row ID and the sum of each term per ID."""
    order, starts = _get_group_indices(row_ids)
    return [order[starts], *(np.add.reduceat(term[order], starts) for term in terms)]
