"""A probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

Each node is a context: the last few tokens. Its parent is the same context without the oldest
token, and the root is the empty context. Level ``n`` is a table of the frequent n-grams of
``n + 1`` tokens; each is a context for the next level and extends a previous-level context by one
token.

A token's ``key`` is its hash. A longer n-gram's key is a hash of two keys from the previous level:
its ``context``, which omits the last token, and its ``suffix``, which omits the first.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from noonhouse.llm.arrays import ODD_MULTIPLIER, mix64, ragged_range
from noonhouse.operators.joins import lookup, union_all, where_exists

Store = Callable[[DataFrame], DataFrame]


def sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash pairs of context and suffix keys into n-gram keys."""
    return mix64(
        contexts.view(np.uint64) * ODD_MULTIPLIER + suffixes.view(np.uint64)
    ).view(np.int64)


def compute_ngram_keys(
    tokens: np.ndarray, text_starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys by level and end position, and a mask of those within a single text."""
    keys = [tokens]
    while len(keys) < depth:
        keys.append(sequence_keys(np.roll(keys[-1], 1), keys[-1]))
    _, position_in_text = ragged_range(np.diff(text_starts, append=len(tokens)))
    return np.stack(keys), position_in_text >= np.arange(depth)[:, None]


@dataclass(frozen=True)
class SuffixTree:
    """In-memory rows of ``build_context_tree``. Arrays end in a zero sentinel for missing keys."""

    depth: int
    keys: pd.Index
    log_counts: np.ndarray
    gains: np.ndarray
    escapes: np.ndarray

    @classmethod
    def collect(cls, tree_df: DataFrame, depth: int) -> "SuffixTree":
        """Collect part of a ``depth``-level tree to the driver. The caller must bound its size."""
        table = tree_df.select("key", "log_count", "gain", "escape").toArrow()
        keys, *terms = (column.to_numpy() for column in table.columns)
        return cls(depth, pd.Index(keys), *(np.append(term, 0) for term in terms))

    def find(
        self, tokens: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's end position, key and row index (-1 if missing), in text order."""
        keys, within_text = compute_ngram_keys(tokens, text_starts, self.depth)
        keys = keys.T[within_text.T]
        positions = np.repeat(np.arange(len(tokens)), within_text.sum(axis=0))
        return positions, keys, self.keys.get_indexer(keys)

    def gain_over_root(self, tokens: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability gain over the root model, using these rows."""
        positions, _, row_indices = self.find(tokens, text_starts)
        escapes = np.bincount(positions + 1, self.escapes[row_indices])[:-1]
        return np.bincount(positions, self.gains[row_indices]) + escapes


def build_context_tree(
    levels: list[DataFrame],
    prior_weight: float,
    min_divergence: float,
    materialize: Store,
) -> DataFrame:
    """Prune and smooth contexts, given each ``count`` and level 0's ``root`` probabilities.

    A context is retained if its count times the Kullback-Leibler divergence from its parent is at
    least ``min_divergence`` nats per listed next token, or if it is a suffix of a retained context.
    Its counts are smoothed with ``prior_weight`` pseudo-counts from the parent's distribution.

    The result has the ``key`` and ``count`` of each n-gram that affects a score, plus three terms
    that are zero where they do not apply. ``log_count`` is ``log10(count + 1)`` for a unigram.
    ``escape`` is a retained context's log10 backoff weight: its probability ratio to the parent for
    unlisted tokens. ``gain`` is the additional log10 ratio for a listed token. The ratios telescope
    to the longest retained suffix of any history, so a text's score is an order-independent sum
    over its n-grams. The result reads from working tables written by ``materialize``.
    """
    term_dfs = [
        levels[0].selectExpr(
            "key",
            "count",
            "log10(count + 1) AS log_count",
            "0D AS gain",
            "0D AS escape",
        )
    ]
    previous_level = levels[0].selectExpr(
        "*",
        "root AS observed",
        "root AS smoothed",
        "cast(array() AS array<bigint>) AS path",
    )
    estimated_levels = []
    for level in levels[1:]:
        previous_level = materialize(
            _estimate_probabilities(level, previous_level, prior_weight)
        )
        estimated_levels.append(previous_level)
    if estimated_levels:
        ngrams = union_all(estimated_levels)
        retained_contexts = materialize(
            _prune_contexts(ngrams, prior_weight, min_divergence, materialize)
        )
        retained_ngrams = lookup(
            ngrams, retained_contexts.select("context", "escape"), "context", "inner"
        )
        gain_sql = "log10(smoothed / parent) - escape AS gain"
        term_dfs += [
            retained_ngrams.selectExpr(
                "key", "count", "0D AS log_count", gain_sql, "0D AS escape"
            ),
            retained_contexts.selectExpr(
                "context AS key",
                "seen AS count",
                "0D AS log_count",
                "0D AS gain",
                "escape",
            ),
        ]
    sums = (F.sum(name).alias(name) for name in ("log_count", "gain", "escape"))
    return union_all(term_dfs).groupBy("key", "count").agg(*sums)


def _estimate_probabilities(
    level: DataFrame, previous_level: DataFrame, prior_weight: float
) -> DataFrame:
    """Add last-token probabilities under the context and its parent, and the context ``path``."""
    contexts = previous_level.selectExpr("key AS context", "count AS seen")
    suffixes = previous_level.selectExpr(
        "key AS suffix", "observed AS expected", "smoothed AS parent", "path"
    )
    level = lookup(
        lookup(level, contexts, "context", "inner"), suffixes, "suffix", "inner"
    )
    return level.drop("suffix").withColumns(
        {
            "observed": expr("count / seen"),
            "smoothed": expr(
                f"(count + {prior_weight}D * parent) / (seen + {prior_weight}D)"
            ),
            "path": expr("array_append(path, context)"),
        }
    )


def _prune_contexts(
    ngrams: DataFrame, prior_weight: float, min_divergence: float, materialize: Store
) -> DataFrame:
    """Return each retained ``context`` with its count (``seen``) and log backoff (``escape``)."""
    contexts = ngrams.groupBy("context", "seen", "path").agg(
        expr("count(*) AS listed"),
        expr("seen - sum(count) AS unlisted"),
        expr("sum(count * ln(observed / expected)) AS evidence"),
        expr(f"{_remaining_mass_sql('expected')} AS expected_rest"),
        expr(f"{_remaining_mass_sql('parent')} AS parent_rest"),
    )
    unlisted_divergence_sql = (
        "if(unlisted > 0, unlisted * ln(unlisted / seen / expected_rest), 0)"
    )
    backoff_sql = (
        f"(unlisted / parent_rest + {prior_weight}D) / (seen + {prior_weight}D)"
    )
    contexts = materialize(
        contexts.selectExpr(
            "context",
            "seen",
            f"log10({backoff_sql}) AS escape",
            f"if(evidence + {unlisted_divergence_sql} >= {min_divergence}D * listed, path, NULL) AS retains",
        )
    )
    retained_keys = contexts.selectExpr("explode(retains) AS context")
    return where_exists(contexts.drop("retains"), retained_keys, "context")


def _remaining_mass_sql(probability_col: str) -> str:
    """Return SQL for the probability mass a context leaves for unlisted tokens."""
    return f"greatest(1 - sum({probability_col}), {sys.float_info.epsilon}D)"
