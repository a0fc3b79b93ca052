"""Train a suffix tree language model on a corpus and score documents with it.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each
text. Tokens and n-grams are identified by 64-bit hashes. All counts are exact and cover all
documents. The vocabulary and the tree are tables that grow with the corpus, so only their most
frequent rows (the head) are sent to every task; the remaining rows (the tail) are joined.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from noonhouse.llm.batches import map_text_slices, get_column_type
from noonhouse.llm.contamination.bloom import BloomFilter, build_bloom_filter
from noonhouse.llm.corpus import sanitize_text
from noonhouse.llm.language.tail import compute_tail_scores
from noonhouse.llm.language.tree import (
    SuffixTree,
    build_context_tree,
    sequence_keys,
    compute_ngram_keys,
)
from noonhouse.llm.words import spaced_words
from noonhouse.session import using_shuffle_cleanup
from noonhouse.sources.scratch import working_tables, written

END_TOKEN = 0
_SLICE_BYTES = 4 << 20
# N-gram counts are aggregated in hash buckets, with one bucket per this many corpus tokens.
_BUCKET_TOKENS = 1 << 18
# A false positive only costs one shuffled entry, so the Bloom filters can be dense.
_FILTER_DENSITY = 16


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary (``token``, ``count``), its total and distinct counts, and the context tree.

    ``tree`` holds the head in memory, ``tail`` holds the remaining rows, and ``in_tail`` is a
    Bloom filter over the tail's keys.
    """

    vocabulary: DataFrame
    total: int
    distinct: int
    tree: SuffixTree
    tail: DataFrame
    in_tail: BloomFilter


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the start offset of each text."""
    words = spaced_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], END_TOKEN)
    return tokens, words.offsets[:-1] + np.arange(len(texts))


def train_language_model(
    docs: DataFrame,
    max_context: int = 3,
    min_count: int = 4,
    prior_weight: float = 20.0,
    head_rows: int = 1_000_000,
) -> LanguageModel:
    """Train on all of ``text`` with contexts of up to ``max_context`` tokens.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    Each pass counts the next-order n-grams whose context and suffix may both be frequent. The head
    has at most ``head_rows`` rows, which trades memory for shuffle volume without affecting scores.
    Null text is treated as empty. With an empty corpus, the model gives every text probability 1.
    """
    texts = docs.select(sanitize_text().alias("text"))
    with using_shuffle_cleanup(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as materialize:
        vocabulary = written(_build_vocabulary(texts))
        total_tokens, vocab_size = vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        root_prob_sql = f"(count + 1) / {total_tokens + vocab_size + 1}D AS root"
        levels = [vocabulary.selectExpr("token AS key", "count", root_prob_sql)]
        buckets = total_tokens // _BUCKET_TOKENS + 1
        while len(levels) <= max_context and not levels[-1].isEmpty():
            frequent_df = levels[-1].where(col("count") >= min_count)
            frequent_filter = build_bloom_filter(frequent_df, "key", _FILTER_DENSITY)
            levels.append(
                materialize(
                    _count_frequent_ngrams(
                        texts, len(levels), frequent_filter, buckets, min_count
                    )
                )
            )
        # A listed next token must save at least the cost of encoding it and its probability.
        min_divergence = math.log(vocab_size + 1) + math.log(total_tokens + 1) / 2
        tree_df = written(
            build_context_tree(levels, prior_weight, min_divergence, materialize)
        )
        in_head = col("count") > _find_max_tail_count(tree_df, head_rows)
        head = SuffixTree.collect(tree_df.where(in_head), len(levels))
        tail_df = tree_df.where(~in_head)
        in_tail = build_bloom_filter(tail_df, "key", _FILTER_DENSITY)
    return LanguageModel(vocabulary, total_tokens, vocab_size, head, tail_df, in_tail)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

    ``base_score`` uses only the root (unigram) model with add-one smoothing; ``score`` uses each
    token's longest retained context. Texts are not truncated, and a null or empty text is scored as
    just the end token. IDs may be null or duplicated, extra columns are ignored, and empty input
    produces empty output.
    """
    partial_scores = map_text_slices(
        docs.select("doc_id", sanitize_text().alias("text")),
        partial(_score_head, head=model.tree, in_tail=model.in_tail),
        f"doc_id {get_column_type(docs, 'doc_id')}, n_tokens bigint, n_frequent bigint, "
        "log_counts double, gain double, rare array<bigint>",
    )
    head_scores = written(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    tail_scores = compute_tail_scores(head_scores, model.tail)
    log_total = math.log10(model.total + model.distinct + 1)
    return head_scores.join(tail_scores, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_frequent + coalesce(n_rare, 0) AS n_known",
        f"log_counts + coalesce(rare_log_counts, 0) - n_tokens * {log_total!r}D AS base_score",
        "base_score + gain + coalesce(rare_gain, 0) AS score",
    )


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    def count_slice_tokens(rows: pa.RecordBatch) -> list:
        return list(np.unique(tokenize_texts(rows["text"])[0], return_counts=True))

    partial_counts = map_text_slices(
        texts, count_slice_tokens, "token bigint, count bigint", _SLICE_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _count_frequent_ngrams(
    texts: DataFrame,
    depth: int,
    frequent_filter: BloomFilter,
    buckets: int,
    min_count: int,
) -> DataFrame:
    """Count frequent n-grams of ``depth + 1`` tokens, given a Bloom filter of the previous level.

    An n-gram is never more frequent than its context or suffix, so false positives from the filter
    fall below ``min_count``. Counts are shuffled as one array per slice and bucket, which is much
    cheaper than one row per n-gram and reduces even the hottest key to one entry per slice.
    """

    def count_slice_ngrams(rows: pa.RecordBatch) -> list:
        keys, within_text = (
            levels[-1]
            for levels in compute_ngram_keys(*tokenize_texts(rows["text"]), depth)
        )
        hits = frequent_filter.find(keys)
        hits = hits[within_text[hits]]
        positions = hits[1:][(np.diff(hits) == 1) & (keys[hits[:-1]] != END_TOKEN)]
        keys, *columns = _aggregate_ngram_counts(
            keys[positions - 1], keys[positions], np.ones(len(positions), np.int64)
        )
        bucket_ids, starts = np.unique((keys >> 32) * buckets >> 32, return_index=True)
        offsets = np.append(starts, len(keys))
        return [
            bucket_ids,
            *(pa.ListArray.from_arrays(offsets, column) for column in columns),
        ]

    def merge_bucket_counts(partial_counts: pa.Table) -> pa.Table:
        names = ["context", "suffix", "count"]
        aggregated = _aggregate_ngram_counts(
            *(pc.list_flatten(partial_counts[name]).to_numpy() for name in names)
        )
        return pa.table(
            [column[aggregated[-1] >= min_count] for column in aggregated],
            ["key", *names],
        )

    partial_schema = "bucket bigint, context array<bigint>, suffix array<bigint>, count array<bigint>"
    return (
        map_text_slices(texts, count_slice_ngrams, partial_schema, _SLICE_BYTES)
        .groupBy("bucket")
        .applyInArrow(
            merge_bucket_counts,
            "key bigint, context bigint, suffix bigint, count bigint",
        )
    )


def _aggregate_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the key, context, suffix and total count of each distinct n-gram, sorted by key."""
    keys = sequence_keys(contexts, suffixes)
    order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    unique_indices = order[starts]
    return [
        unique_keys,
        contexts[unique_indices],
        suffixes[unique_indices],
        np.add.reduceat(counts[order], starts),
    ]


def _find_max_tail_count(tree_df: DataFrame, head_rows: int) -> int:
    """Return the smallest count that at most ``head_rows`` rows exceed.

    Collects one row per distinct count; their number grows as the square root of the corpus size.
    """
    for count, num_rows in sorted(
        tree_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        head_rows -= num_rows
        if head_rows < 0:
            return count
    return 0


def _score_head(rows: pa.RecordBatch, head: SuffixTree, in_tail: BloomFilter) -> list:
    """Compute partial scores from the head and emit candidate tail keys for a later join."""
    tokens, text_starts = tokenize_texts(rows["text"])
    positions, keys, head_indices = head.find(tokens, text_starts)
    rare_indices = np.flatnonzero(head_indices < 0)
    rare_indices = rare_indices[in_tail.find(keys[rare_indices])]
    offsets = np.append(text_starts, len(tokens))
    ngram_starts = np.searchsorted(positions, text_starts)
    log_counts = head.log_counts[head_indices]
    return [
        rows["doc_id"],
        np.diff(offsets),
        np.add.reduceat(log_counts > 0, ngram_starts),
        np.add.reduceat(log_counts, ngram_starts),
        np.add.reduceat(
            head.gains[head_indices] + head.escapes[head_indices], ngram_starts
        ),
        pa.ListArray.from_arrays(
            np.searchsorted(positions[rare_indices], offsets), keys[rare_indices]
        ),
    ]
