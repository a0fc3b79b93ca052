"""Benchmark decontamination: find candidate pairs by rare n-grams and score them by alignment.

Word matching ignores case and punctuation. An item's n-gram is a seed if the corpus word
frequencies make it unlikely to occur by chance. The n-gram's own frequency is not used, so an item
leaked into thousands of documents is still detected. The corpus is never shuffled: a size-bounded
Bloom filter limits the scan output to passages around possible seeds. Those passages are then
joined to the seeds, so the benchmark can be of any size.

Texts are not truncated, and null is treated as empty. Items shorter than a seed never match. Rows
are keyed by ID and text, so IDs may be null or duplicated. An empty benchmark flags no documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, when, xxhash64

from noonhouse.llm.arrays import sizes_to_offsets, pad_sequences, ragged_range
from noonhouse.llm.batches import map_batches, map_text_slices, get_column_type
from noonhouse.llm.contamination.alignment import MATCH_SCORE, best_local_alignments
from noonhouse.llm.contamination.bloom import BloomFilter, build_bloom_filter
from noonhouse.llm.corpus import row_key, unique_column_name, sanitize_text
from noonhouse.llm.words import plain_words
from noonhouse.operators.joins import lookup
from noonhouse.sources.scratch import written

# Maximum stride, in words, between the evenly sized segments of a long item. Segments overlap by
# at least this much, so any excerpt of this length is fully contained in one of them.
SEGMENT_WORDS = 100
# Words of context on each side of a passage's seeds: enough for such an excerpt plus insertions.
CONTEXT_WORDS = 150
# Smoothing prior: estimate frequencies as if the corpus had this many extra distinct words.
_PRIOR_WORDS = 100_000
# The rarest n-gram in every window of this size is a seed, even if its words are common.
_SEED_SPACING = 8
# Target number of segments per salt bucket when joining on a shared seed.
_TILE_SEGMENTS = 16
_ALIGNMENT_BATCH_SIZE = 128
_TOTAL_WORDS_KEY = 0


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for seed selection and leak detection.

    A seed has ``seed_words`` words whose frequencies multiply to at most ``2 ** -seed_bits``. It
    applies to every item that contains it, with no cap on the number of items.

    Alignments are scored in words: +1 per match and -0.5 per substitution, insertion or deletion.
    A leak must score at least ``min_share`` of the segment length, and at least ``min_words``
    unless the item is shorter. A score of ``sure_words`` or more is always a leak.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    min_share: float = 0.4
    min_words: int = 7
    sure_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best alignment for each pair of document and leaked benchmark item.

    Output columns are the document ``key``, ``item_id``, ``aligned_words``, ``similarity`` (1 for
    a verbatim copy) and ``end_word`` (the exclusive end offset of the match in the document).
    """
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    item_segments = written(_segment_benchmark(benchmark, rule))
    segments = item_segments.drop("item_id").dropDuplicates(["segment"])
    seeds = written(_select_seeds(segments, texts, rule))
    passages = written(
        _extract_passages(texts, build_bloom_filter(seeds, "gram"), rule.seed_words)
    )

    unique_passages = passages.select("passage", "words", "grams").dropDuplicates(
        ["passage"]
    )
    hits = unique_passages.selectExpr("passage", "explode(grams) AS gram")
    pairs = _build_candidate_pairs(hits, seeds)
    pairs = lookup(
        pairs, segments.selectExpr("segment", "words AS item"), "segment", "inner"
    )
    alignments = map_batches(
        lookup(pairs, unique_passages.drop("grams"), "passage", "inner"),
        _align,
        "passage bigint, segment bigint, n_words int, aligned_words double, end bigint",
    )
    threshold_expr = (
        f"greatest(least(n_words, {rule.min_words}),"
        f" least(n_words * {rule.min_share}, {rule.sure_words}))"
    )
    leaks = alignments.where(f"aligned_words >= {threshold_expr}")
    leaks = lookup(
        leaks, item_segments.select("segment", "item_id").distinct(), "segment", "inner"
    )
    match_expr = "struct(aligned_words, aligned_words / n_words AS similarity, start + end AS end_word)"
    return (
        lookup(passages.select("passage", "key", "start"), leaks, "passage", "inner")
        .groupBy("key", "item_id")
        .agg(expr(f"max({match_expr}) AS best"))
        .select("key", "item_id", "best.*")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated``, leaked ``items`` and max ``similarity``."""
    leaks_by_doc = (
        find_leaks(docs, benchmark, rule)
        .groupBy("key")
        .agg(
            expr("sort_array(collect_list(item_id)) AS items"),
            expr("max(similarity) AS best"),
        )
    )
    return lookup(docs.select(row_key().alias("key")), leaks_by_doc, "key").selectExpr(
        "key.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS items",
        "coalesce(best, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    join_key = unique_column_name(docs, "key")
    leak_keys = written(
        find_leaks(docs, benchmark, rule).select(col("key").alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(leak_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _build_list_array(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    list_idx, positions = ragged_range(sizes)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), values.view(np.int64)[starts[list_idx] + positions]
    )


def _segment_benchmark(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    seed_words = rule.seed_words
    overlap = max(SEGMENT_WORDS, 2 * rule.sure_words)

    def segment_batch(rows: pa.RecordBatch) -> list:
        words = plain_words(rows["text"])
        total_stride = np.maximum(words.counts - overlap, 1)
        n_segments = np.where(
            words.counts >= seed_words, -(-total_stride // SEGMENT_WORDS), 0
        )
        item_idx, segment_idx = ragged_range(n_segments)
        starts, ends = (
            words.offsets[item_idx] + i * total_stride[item_idx] // n_segments[item_idx]
            for i in (segment_idx, segment_idx + 1)
        )
        ends = np.minimum(ends + overlap, words.offsets[item_idx + 1])
        return [
            rows["item_id"].take(item_idx),
            _build_list_array(words.hashes, starts, ends - starts),
            _build_list_array(
                words.grams(seed_words), starts, ends - starts - seed_words + 1
            ),
        ]

    return map_text_slices(
        benchmark.select("item_id", sanitize_text().alias("text")),
        segment_batch,
        f"item_id {get_column_type(benchmark, 'item_id')}, words array<bigint>, grams array<bigint>",
    ).withColumn("segment", xxhash64("words"))


def _count_words(rows: pa.RecordBatch, wanted: BloomFilter) -> list:
    word_hashes = plain_words(rows["text"]).hashes.view(np.int64)
    matched_hashes, counts = np.unique(
        word_hashes[wanted.find(word_hashes)], return_counts=True
    )
    return [
        np.append(matched_hashes, _TOTAL_WORDS_KEY),
        np.append(counts, len(word_hashes)),
    ]


def _select_seeds(segments: DataFrame, texts: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``(segment, gram)`` pairs for rare n-grams, based on corpus-wide word frequencies."""
    words = segments.selectExpr(
        "segment", "grams", "posexplode(words) AS (place, word)"
    )
    words = words.withColumn("gram", expr("get(grams, place)")).drop("grams")
    count_words = partial(_count_words, wanted=build_bloom_filter(words, "word"))
    counts = map_text_slices(
        texts.select("text"), count_words, "word bigint, count bigint"
    )
    counts = written(counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_row = counts.selectExpr(
        f"coalesce(max(count) FILTER (WHERE word = {_TOTAL_WORDS_KEY}), 0)"
    ).first()
    surprisal_expr = f"log2({total_row[0] + _PRIOR_WORDS} / (coalesce(count, 0) + 1))"
    window = Window.partitionBy("segment").orderBy("place")
    ngram_window = window.rowsBetween(0, rule.seed_words - 1)
    max_offset = _SEED_SPACING - 1
    lookahead = window.rowsBetween(0, max_offset)
    lookback = window.rowsBetween(-max_offset, 0)
    is_window_start = (row_number().over(window) == 1) | (
        count("*").over(lookahead) > max_offset
    )
    return (
        lookup(words, counts, "word")
        .withColumn("bits", F.sum(expr(surprisal_expr)).over(ngram_window))
        .where("gram IS NOT NULL")
        .withColumn(
            "rarest_ahead", when(is_window_start, F.max("bits").over(lookahead))
        )
        .withColumn("to_beat", F.min("rarest_ahead").over(lookback))
        .where(f"bits >= least(to_beat, {rule.seed_bits})")
        .select("segment", "gram")
        .distinct()
    )


def _build_candidate_pairs(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct ``(passage, segment)`` pairs that share a seed n-gram.

    The join is salted: each hit is replicated across its seed's salt buckets (``tile``). This
    limits per-row fan-out and spreads a seed that is skewed on both sides over many tasks.
    """
    salt_counts = seeds.groupBy("gram").agg(
        expr(f"ceil(count(*) / {_TILE_SEGMENTS}) AS tiles")
    )
    hits = lookup(hits, salt_counts, "gram", "inner").selectExpr(
        "passage", "gram", "explode(sequence(0, tiles - 1)) AS tile"
    )
    seeds = lookup(seeds, salt_counts, "gram", "inner").selectExpr(
        "segment", "gram", "pmod(segment, tiles) AS tile"
    )
    return (
        lookup(hits, seeds, ["gram", "tile"], "inner")
        .select("passage", "segment")
        .distinct()
    )


def _extract_passages(
    texts: DataFrame, seed_filter: BloomFilter, seed_words: int
) -> DataFrame:
    """Extract context ``words`` and a ``start`` offset per cluster of possible seed ``grams``."""

    def extract_from_batch(rows: pa.RecordBatch) -> list:
        words = plain_words(rows["text"])
        ngrams = words.grams(seed_words)
        hits = seed_filter.find(ngrams)
        doc_idx = np.searchsorted(words.offsets, hits, "right") - 1
        in_bounds = hits + seed_words <= words.offsets[doc_idx + 1]
        hits = hits[in_bounds]
        doc_idx = doc_idx[in_bounds]
        bucket_starts = hits - (hits - words.offsets[doc_idx]) % CONTEXT_WORDS
        _, first_idx, hit_counts = np.unique(
            bucket_starts, return_index=True, return_counts=True
        )
        doc_idx = doc_idx[first_idx]
        starts = np.maximum(hits[first_idx] - CONTEXT_WORDS, words.offsets[doc_idx])
        ends = np.minimum(
            hits[first_idx + hit_counts - 1] + CONTEXT_WORDS, words.offsets[doc_idx + 1]
        )
        return [
            rows["key"].take(doc_idx),
            starts - words.offsets[doc_idx],
            _build_list_array(words.hashes, starts, ends - starts),
            _build_list_array(ngrams[hits], first_idx, hit_counts),
        ]

    return map_text_slices(
        texts,
        extract_from_batch,
        f"key {get_column_type(texts, 'key')}, start bigint, words array<bigint>, grams array<bigint>",
    ).withColumn("passage", xxhash64("words", "grams"))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for start in range(0, len(batch), _ALIGNMENT_BATCH_SIZE):
            pairs = batch.slice(start, _ALIGNMENT_BATCH_SIZE)
            scores, ends = best_local_alignments(
                pad_sequences(pairs["item"], 0), pad_sequences(pairs["words"], 1)
            )
            sizes = pairs["item"].value_lengths()
            yield [
                pairs["passage"],
                pairs["segment"],
                sizes,
                scores / MATCH_SCORE,
                ends,
            ]
