"""A bidirectional GRU with attention pooling over word and character features."""

import math
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column

from noonhouse.llm.arrays import ragged_range
from noonhouse.llm.learning.layers import (
    AttentionPooling,
    Dense,
    ForwardResult,
    sigmoid,
)
from noonhouse.llm.learning.recurrent import BidirectionalGRU
from noonhouse.llm.toxicity.reading import GROUP_STARTS, TokenizedBatch

EMBEDDING_SIZE = 4
STATE_SIZE = 8
# Evidence table rows: leave-one-out for clean and toxic training texts, full counts for all others.
CLEAN, TOXIC, UNSEEN = 0, 1, 2
# Prior probability that a feature is a toxicity marker, and the odds ratio of a marker.
_MARKER_PRIOR = 1e-3
_MARKER_ODDS = 150
_TOP_K_WINDOWS = 3
_EMBEDDING_LEARNING_RATE = 0.1
_WORD_DROPOUT = 0.25
# Input layout. Word-level inputs come first: embedding and evidence. Character-level inputs follow:
# max prefix, suffix and n-gram evidence, mean evidence and mean embedding.
_IS_WORD_INPUT = np.repeat([True, False], [EMBEDDING_SIZE + 1, 4 + EMBEDDING_SIZE])
_WINDOW_BATCH_SIZE = 512

Counts = TypeVar("Counts", np.ndarray, Column)


def marker_log_odds(clean: Counts, toxic: Counts, toxic_fraction: float) -> Counts:
    """Return the log-odds that a feature is a marker, given its document frequency per class."""
    log_norm = math.log(1 + (_MARKER_ODDS - 1) * toxic_fraction)
    return (
        math.log(_MARKER_PRIOR)
        + toxic * (math.log(_MARKER_ODDS) - log_norm)
        - clean * log_norm
    )


class Lexicon:
    """Learned embeddings and label-based evidence scores for frequent or predictive features.

    Evidence grows slowly from zero with the odds that a feature is a toxicity marker, given its
    document frequency in each class. This lets the network learn from a few dozen toxic texts.
    Training texts use leave-one-out evidence to match inference; otherwise the network would
    overfit to leaked labels. The last entry represents out-of-vocabulary features and stays zero.
    """

    def __init__(
        self,
        features: np.ndarray,
        clean: np.ndarray,
        toxic: np.ndarray,
        toxic_fraction: float,
    ):
        counts_by_row = ((clean - 1, toxic), (clean, toxic - 1), (clean, toxic))
        log_odds = np.array(
            [marker_log_odds(*counts, toxic_fraction) for counts in counts_by_row]
        )
        evidence = np.log1p(np.logaddexp(0, log_odds)) / 2
        self.features = pd.Index(features.view(np.uint64))
        self.evidence = np.pad(evidence, ((0, 0), (0, 1))).astype(np.float32)
        self.vectors = np.zeros((EMBEDDING_SIZE, len(features) + 1), np.float32)

    def __call__(self, batch: TokenizedBatch, evidence_row: int) -> ForwardResult:
        """Build the input matrix, with one column per distinct word plus a zero padding column.

        The returned backward function updates the embeddings in place.
        """
        feature_ids = self.features.get_indexer(batch.features)
        offsets = batch.feature_offsets[:-1]
        word_ids = feature_ids[offsets]
        feature_counts = np.diff(batch.feature_offsets)
        group_offsets = (offsets[:, None] + GROUP_STARTS).ravel()
        max_evidence = np.maximum.reduceat(
            self.evidence[evidence_row][feature_ids], group_offsets
        )
        feature_ids[offsets] = -1
        to_average = [self.evidence[evidence_row], *self.vectors]
        inputs = np.zeros((len(_IS_WORD_INPUT), len(word_ids) + 1), np.float32)
        inputs[:, :-1] = [
            *self.vectors[:, word_ids],
            *max_evidence.reshape(-1, len(GROUP_STARTS)).T,
            *(
                np.add.reduceat(values[feature_ids], offsets) / feature_counts
                for values in to_average
            ),
        ]

        def backward(gradient: np.ndarray) -> None:
            # Plain SGD scales each update with how frequent and predictive the feature is.
            step = _EMBEDDING_LEARNING_RATE * gradient[:, :-1]
            word_steps = step[:EMBEDDING_SIZE]
            char_steps = step[-EMBEDDING_SIZE:]
            for component, word_step, char_step in zip(
                self.vectors, word_steps, char_steps
            ):
                np.subtract.at(component, word_ids, word_step)
                feature_step = (char_step / feature_counts).astype(np.float32)
                np.subtract.at(
                    component, feature_ids, np.repeat(feature_step, feature_counts)
                )
                component[-1] = 0

        return inputs, backward

    def window_evidence(self, batch: TokenizedBatch, evidence_row: int) -> np.ndarray:
        """Return the total evidence in each window."""
        inputs, _ = self(batch, evidence_row)
        return inputs[EMBEDDING_SIZE:-EMBEDDING_SIZE].sum(0)[batch.windows()].sum(0)


class WindowNetwork:
    """A classifier that predicts the log-odds that each window is toxic."""

    def __init__(self, lexicon: Lexicon, rng: np.random.Generator):
        self.lexicon = lexicon
        self.recurrent = BidirectionalGRU(rng, len(_IS_WORD_INPUT), STATE_SIZE)
        self.pooling = AttentionPooling(rng, 2 * STATE_SIZE)
        self.output = Dense(rng, 2 * STATE_SIZE, 1)
        self.layers = [self.recurrent, self.pooling, self.output]

    def __call__(self, inputs: np.ndarray, training: bool = False) -> ForwardResult:
        states, gru_backward = self.recurrent(inputs, training)
        pooled, pooling_backward = self.pooling(states)
        scores, output_backward = self.output(pooled)
        return scores[0], lambda grad: gru_backward(
            pooling_backward(output_backward(grad[None]))
        )

    def window_scores(self, batch: TokenizedBatch, evidence_row: int) -> np.ndarray:
        """Score every window in the batch."""
        inputs, _ = self.lexicon(batch, evidence_row)
        starts = range(0, len(batch.window_starts), _WINDOW_BATCH_SIZE)
        chunks = (
            batch.windows(slice(start, start + _WINDOW_BATCH_SIZE)) for start in starts
        )
        return np.concatenate(
            [self(inputs.take(chunk, axis=1).swapaxes(0, 1))[0] for chunk in chunks]
        )

    def text_scores(self, batch: TokenizedBatch, evidence_row: int) -> np.ndarray:
        """Score each text as the log-sum-exp of its top-k window scores."""
        scores = self.window_scores(batch, evidence_row)
        text_ids, rank = ragged_range(np.diff(batch.window_offsets))
        top_scores = np.where(
            rank < _TOP_K_WINDOWS, scores[np.lexsort((-scores, text_ids))], -np.inf
        )
        return np.logaddexp.reduceat(top_scores, batch.window_offsets[:-1])

    def learn(
        self, clean: TokenizedBatch, toxic: TokenizedBatch, rng: np.random.Generator
    ) -> None:
        """Backpropagate the logistic loss over an equal number of clean and toxic windows.

        Word dropout leaves some windows with only character-level inputs, to simulate unseen words.
        """
        windows = [clean.windows(), toxic.windows()]
        tables, update_fns = zip(self.lexicon(clean, CLEAN), self.lexicon(toxic, TOXIC))
        inputs = np.concatenate(
            [table[:, ids] for table, ids in zip(tables, windows)], axis=-1
        )
        keep_mask = ~(
            _IS_WORD_INPUT[:, None] & (rng.random(inputs.shape[-1]) < _WORD_DROPOUT)
        )
        scores, backward = self(inputs.swapaxes(0, 1) * keep_mask, training=True)
        labels = np.repeat(np.float32([CLEAN, TOXIC]), len(scores) // 2)
        input_grad = (
            backward((sigmoid(scores) - labels) / len(scores)) * keep_mask
        ).swapaxes(0, 1)
        for table, update_fn, ids, grad in zip(
            tables, update_fns, windows, np.split(input_grad, 2, -1)
        ):
            word_grad = np.zeros_like(table)
            np.add.at(word_grad, (slice(None), ids), grad)
            update_fn(word_grad)
