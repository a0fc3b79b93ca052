"""Split a corpus into fragments so that all occurrences of a repeat land in the same bucket.

A window is any ``min_length`` consecutive bytes of a text. Its anchor (minimizer) is the short
substring with the smallest hash, so equal windows have the same anchor at the same offset. A
fragment is a run of consecutive windows sharing an anchor, and ``lead`` is the anchor's byte offset
in the fragment. Only hashes are shuffled until the repeated anchors are known; the bytes of each
distinct fragment are then fetched once, regardless of how many copies it has.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from noonhouse.llm.arrays import (
    ODD_MULTIPLIER,
    unpack_binary_array,
    sliding_uint64,
    hash_spans,
    mix64,
)
from noonhouse.llm.batches import map_text_slices, get_column_type
from noonhouse.operators.joins import lookup, split_by_keys, union_all
from noonhouse.sources.scratch import written

# Long texts are processed in overlapping sections of this many windows.
SECTION_BYTES = 1 << 19
_SLICE_BYTES = 1 << 16
_POSITION_BITS = 24
FRAGMENT_ID = ["bucket", "digest"]


@dataclass(frozen=True)
class WindowSizes:
    """Window and anchor sizes derived from the minimum repeat length."""

    min_length: int

    def __post_init__(self):
        if self.min_length < 16:
            raise ValueError("repeats must be at least 16 bytes long")

    @property
    def anchor_length(self) -> int:
        """Anchor size (8, 16 or 32 bytes): at most half a window, unlikely to repeat by chance."""
        return min(32, 1 << (self.min_length.bit_length() - 2))

    @property
    def max_lead(self) -> int:
        """Maximum byte offset of an anchor within its window."""
        return self.min_length - self.anchor_length


def find_shared_fragments(
    texts_df: DataFrame, windows: WindowSizes, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fragments that may contain a repeat, and their occurrences.

    ``texts_df`` has a ``key`` and a binary ``text`` column. Fragments have ``lead``, ``bytes`` and
    ``copies``, occurrences have ``key`` and ``start``, and both have the ``FRAGMENT_ID`` columns.
    Each bucket contains at most ``bucket_rows`` fragments.
    """
    section_offsets = expr(f"explode(sequence(0, length(text), {SECTION_BYTES}))")
    section_text = expr(
        f"substring(text, origin + 1, {SECTION_BYTES + windows.min_length - 1})"
    )
    sections = texts_df.withColumn("origin", section_offsets).withColumn(
        "text", section_text
    )
    occurrences_df = written(_locate_shared_anchors(sections, windows))
    fragments_df = written(_fetch_distinct_fragments(occurrences_df, sections))
    unskewed_dfs = []
    occurrence_dfs = [occurrences_df]
    for width in (math.isqrt(windows.max_lead) + 1, 1):
        skewed_buckets_df = written(
            fragments_df.groupBy("bucket").count().where(f"count > {bucket_rows}")
        )
        if skewed_buckets_df.isEmpty():
            break
        unskewed_df, skewed_df = split_by_keys(
            fragments_df, skewed_buckets_df, "bucket"
        )
        unskewed_dfs.append(unskewed_df)
        fragments_df, occurrences_df = _split_skewed_buckets(
            skewed_df, occurrences_df, windows, width
        )
        occurrence_dfs.append(occurrences_df)
    return union_all([*unskewed_dfs, fragments_df]), union_all(
        df.select(*FRAGMENT_ID, "key", "start") for df in occurrence_dfs
    )


def _find_anchored_fragments(
    data: np.ndarray, offsets: np.ndarray, windows: WindowSizes
) -> list[np.ndarray]:
    """Return the start, length, lead and anchor hash of each fragment of the concatenated texts."""
    hashes = sliding_uint64(np.pad(data, (0, windows.min_length))) * ODD_MULTIPLIER
    covered = 8
    while covered < windows.anchor_length:
        head = hashes[:-covered]
        hashes = ((head ^ (head >> 29)) + hashes[covered:]) * ODD_MULTIPLIER
        covered *= 2
    # Pack the position into the low bits so the sliding minimum picks the leftmost smallest hash.
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    window_min = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered <= windows.max_lead:
        step = min(covered, windows.max_lead + 1 - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered += step
    anchors = (window_min & position_mask).view(np.int64)
    for start, end in zip(offsets, offsets[1:]):
        anchors[max(start, end - windows.min_length + 1) : end] = -1
    anchors[len(data) :] = -1
    boundaries = np.flatnonzero(np.diff(anchors, prepend=-1))
    is_valid = anchors[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_valid]
    lengths = np.diff(boundaries)[is_valid] + windows.min_length - 1
    return [
        starts,
        lengths,
        anchors[starts] - starts,
        mix64(hashes[anchors[starts]]).view(np.int64),
    ]


def _compute_anchor_hashes(sections: pa.RecordBatch, windows: WindowSizes) -> list:
    return _find_anchored_fragments(*unpack_binary_array(sections["text"]), windows)[
        -1:
    ]


def _places(sections: pa.RecordBatch, windows: WindowSizes) -> list:
    data, offsets = unpack_binary_array(sections["text"])
    starts, lengths, leads, buckets = _find_anchored_fragments(data, offsets, windows)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    starts_in_text = (
        starts - offsets[row_indices] + sections["origin"].to_numpy()[row_indices]
    )
    digests = hash_spans(data, starts, lengths).view(np.int64)
    return [
        buckets,
        digests,
        sections["key"].take(row_indices),
        starts_in_text,
        lengths,
        leads,
    ]


def _locate_shared_anchors(sections: DataFrame, windows: WindowSizes) -> DataFrame:
    anchors_df = map_text_slices(
        sections.select("text"),
        partial(_compute_anchor_hashes, windows=windows),
        "bucket bigint",
        _SLICE_BYTES,
    )
    occurrences_df = map_text_slices(
        sections,
        partial(_places, windows=windows),
        f"bucket bigint, digest bigint, key {get_column_type(sections, 'key')}, start int, length int, "
        "lead int",
        _SLICE_BYTES,
    )
    return lookup(
        occurrences_df,
        anchors_df.groupBy("bucket").count().where("count > 1"),
        "bucket",
        "left_semi",
    )


def _fetch_distinct_fragments(
    occurrences_df: DataFrame, sections: DataFrame
) -> DataFrame:
    fragments_by_section_df = (
        occurrences_df.groupBy(*FRAGMENT_ID, "lead", "length")
        .agg(expr("count(*) AS copies"), expr("min(struct(key, start)) AS first"))
        .withColumn("skip", expr(f"first.start % {SECTION_BYTES}"))
        .groupBy(expr("first.key AS key"), expr("first.start - skip AS origin"))
        .agg(
            expr(
                "collect_list(struct(bucket, digest, lead, copies, skip, length)) AS wanted"
            )
        )
    )
    return (
        lookup(sections, fragments_by_section_df, ["origin", "key"], "inner")
        .selectExpr("text", "inline(wanted)")
        .selectExpr(
            *FRAGMENT_ID, "lead", "copies", "substring(text, skip + 1, length) AS bytes"
        )
    )


def _split_skewed_buckets(
    skewed_df: DataFrame, occurrences_df: DataFrame, windows: WindowSizes, width: int
) -> tuple[DataFrame, DataFrame]:
    """Split the fragments of skewed buckets into parts of ``width`` windows and rebucket them.

    Windows are grouped into classes by lead. All windows in a class contain a core substring that
    is nearly a window long, and equal windows have equal cores, so the core can replace the anchor
    as a finer bucket key. At width 1 the core is the window, and a bucket has one distinct fragment.
    """
    window_size = windows.min_length
    parts_df = written(
        skewed_df.selectExpr(
            "*", f"lead - (length(bytes) - {window_size}) AS last_lead"
        )
        .selectExpr(
            "*",
            f"explode(sequence(last_lead - last_lead % {width}, lead, {width})) AS class",
        )
        .selectExpr(
            "*",
            f"least(lead, class + {width - 1}) AS part_lead",
            f"part_lead - greatest(last_lead, class) + {window_size} AS part_length",
        )
        .selectExpr(
            *FRAGMENT_ID,
            "copies",
            "part_lead",
            "lead - part_lead AS shift",
            "substring(bytes, shift + 1, part_length) AS part_bytes",
            f"xxhash64(bucket, class, substring(bytes, lead - class + 1, {window_size - width + 1}))"
            " AS part_bucket",
            "xxhash64(part_lead, part_bytes) AS part_digest",
        )
    )
    id_exprs = ["part_bucket AS bucket", "part_digest AS digest"]
    fragments_df = (
        parts_df.selectExpr(
            *id_exprs, "part_lead AS lead", "part_bytes AS bytes", "copies"
        )
        .groupBy(*FRAGMENT_ID, "lead", "bytes")
        .agg(F.sum("copies").alias("copies"))
    )
    rebucketed_df = lookup(occurrences_df, parts_df, FRAGMENT_ID, "inner")
    return written(fragments_df), written(
        rebucketed_df.selectExpr(*id_exprs, "key", "start + shift AS start")
    )
