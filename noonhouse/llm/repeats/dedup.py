"""Exact substring deduplication: group, locate and remove repeated passages in a corpus.

Texts are processed in full as UTF-8 bytes, with null treated as empty. A repeat never crosses a
document boundary, but may occur twice in one document and may overlap itself. Rows are keyed by id
and text, so ids may be null or duplicated, and duplicate rows count as repeats of each other.
Other columns are ignored. Empty input produces empty output.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from noonhouse.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    sizes_to_offsets,
)
from noonhouse.llm.batches import map_batches, map_text_slices, get_column_type
from noonhouse.llm.corpus import row_key, sanitize_text
from noonhouse.llm.repeats.fragments import (
    FRAGMENT_ID,
    WindowSizes,
    find_shared_fragments,
)
from noonhouse.llm.repeats.suffixes import maximal_repeats
from noonhouse.operators.joins import lookup
from noonhouse.session import using_shuffle_cleanup, get_shuffle_partitions
from noonhouse.sources.scratch import written

MIN_LENGTH = 200
BUCKET_ROWS = 2000
_FRAGMENT_BATCH_SIZE = 4000


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove all occurrences of every ``min_length``-byte substring that occurs more than once.

    For each row of ``docs``, return ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges (start
    and exclusive end) and the ``kept`` bytes, which may begin or end mid-character.
    ``bucket_rows`` bounds the number of fragments per suffix array and does not affect the result.
    """
    keyed_docs = _to_keyed_binary(docs)
    occurrences = _scan_and_locate_repeats(
        keyed_docs, _find_covering_occurrences, "", WindowSizes(min_length), bucket_rows
    )
    # Spans starting in the same window overlap. Merge them to keep the collected list small.
    spans = (
        occurrences.groupBy("key", expr(f"start DIV {min_length}"))
        .agg(expr("struct(min(start) AS start, max(start + length) AS end) AS span"))
        .groupBy("key")
        .agg(expr("sort_array(collect_list(span)) AS spans"))
    )
    return map_text_slices(
        lookup(keyed_docs, spans, "key").select("key.doc_id", "text", "spans"),
        _remove_spans,
        f"doc_id {get_column_type(docs, 'doc_id')}, n_bytes bigint, "
        "removed array<struct<start: bigint, end: bigint>>, kept binary",
    )


def repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all maximal repeat occurrences as ``group_id``, ``length``, ``doc_id``, ``start``.

    Each group lists all occurrences of one substring, and together the groups cover the bytes that
    ``remove_repeats`` removes. The suffix arrays report a long repeat as overlapping pieces, which
    are merged here when they occur at the same locations. A repeat may therefore be split by a
    segment of at least ``min_length`` bytes that also occurs elsewhere and forms its own group.
    """
    occurrences = _scan_and_locate_repeats(
        _to_keyed_binary(docs),
        _find_occurrences,
        ", piece bigint",
        WindowSizes(min_length),
        bucket_rows,
    ).distinct()
    piece_keys = ["bucket", "piece"]
    origins = occurrences.groupBy(*piece_keys).agg(
        expr("min(struct(key, start)).start AS origin")
    )
    layouts = (
        lookup(occurrences, origins, piece_keys)
        .groupBy(*piece_keys, "origin", "length")
        .agg(expr("bit_xor(xxhash64(key, start - origin)) AS layout"))
    )
    over_clause_prefix = "OVER (PARTITION BY layout ORDER BY origin, length ROWS BETWEEN UNBOUNDED PRECEDING"
    groups = (
        layouts.selectExpr(
            "*",
            f"max(origin + length) {over_clause_prefix} AND 1 PRECEDING) AS reached",
        )
        .selectExpr(
            "*",
            f"count_if(origin > reached) {over_clause_prefix} AND CURRENT ROW) AS island",
        )
        .groupBy("layout", "island")
        .agg(
            expr("min(struct(origin, bucket, piece)) AS head"),
            expr("max(origin + length) - min(origin) AS length"),
        )
        .selectExpr(
            "head.bucket",
            "head.piece",
            "xxhash64(layout, island) AS group_id",
            "length",
        )
    )
    return lookup(occurrences.drop("length"), groups, piece_keys, "inner").select(
        "group_id", "length", "key.doc_id", "start"
    )


def _to_keyed_binary(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"), sanitize_text().cast("binary").alias("text")
    )


def _scan_and_locate_repeats(
    keyed_docs: DataFrame,
    scan_fn: Callable,
    extra_schema: str,
    windows: WindowSizes,
    bucket_rows: int,
) -> DataFrame:
    """Scan each bucket for repeats and join the matches to every location of their fragment."""
    spark = keyed_docs.sparkSession
    with using_shuffle_cleanup(spark):
        fragments, locations = find_shared_fragments(keyed_docs, windows, bucket_rows)
        partitioned_fragments = fragments.repartition(
            get_shuffle_partitions(spark), "bucket"
        )
        matches = map_batches(
            partitioned_fragments.sortWithinPartitions(*FRAGMENT_ID),
            partial(scan_fn, windows=windows),
            f"bucket bigint, digest bigint, offset int, length int{extra_schema}",
        )
        occurrences = lookup(locations, matches, FRAGMENT_ID, "inner")
        occurrences = occurrences.withColumn("start", expr("start + offset"))
        return written(occurrences.drop("digest", "offset"))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _FRAGMENT_BATCH_SIZE):
            rows = pa.concat_batches(
                [*pending, batch.slice(start, _FRAGMENT_BATCH_SIZE)]
            )
            buckets = rows["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            pending = [rows.slice(last_bucket_start)]
            if last_bucket_start:
                yield rows.slice(0, last_bucket_start)
    yield from pending


def _find_occurrences(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes
) -> Iterator[list]:
    for fragments in _rebatch_by_bucket(batches):
        for matches in maximal_repeats(fragments, windows):
            fragment_ids = fragments.select(FRAGMENT_ID).take(matches.fragment)
            yield [
                *fragment_ids.columns,
                matches.offset,
                matches.length,
                matches.repeat,
            ]


def _find_covering_occurrences(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes
) -> Iterator[list]:
    """Yield only occurrences not contained in another, which is sufficient for removal."""
    for fragments in _rebatch_by_bucket(batches):
        ends = np.zeros((len(fragments), windows.max_lead + 1), np.int64)
        for matches in maximal_repeats(fragments, windows):
            np.maximum.at(
                ends,
                (matches.fragment, matches.offset),
                matches.offset + matches.length,
            )
        row_idx, offsets = np.nonzero(
            np.diff(np.maximum.accumulate(ends, axis=1), prepend=0)
        )
        fragment_ids = fragments.select(FRAGMENT_ID).take(row_idx)
        yield [*fragment_ids.columns, offsets, ends[row_idx, offsets] - offsets]


def _remove_spans(rows: pa.RecordBatch) -> list:
    data, offsets = unpack_binary_array(rows["text"])
    spans = rows["spans"].flatten()
    row_idx = np.repeat(
        np.arange(len(rows)), rows["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        spans.field(name).to_numpy() + offsets[row_idx] for name in ("start", "end")
    )
    ends = np.maximum.accumulate(ends)
    is_range_start = (starts > np.roll(ends, 1)) | (np.diff(row_idx, prepend=-1) > 0)
    row_idx, starts, ends = (
        row_idx[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )

    segment_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    range_offsets = np.searchsorted(row_idx, np.arange(len(rows) + 1))
    removed_ranges = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    remaining_bytes = pack_binary_array(
        data[keep_mask], offsets - sizes_to_offsets(ends - starts)[range_offsets]
    )
    return [
        rows["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(range_offsets, removed_ranges),
        remaining_bytes,
    ]
