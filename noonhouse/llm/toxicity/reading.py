"""Tokenize texts into overlapping word windows and extract hashed character features."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from noonhouse.llm.arrays import (
    ODD_MULTIPLIER,
    pack_span_prefixes,
    sizes_to_offsets,
    ragged_range,
)
from noonhouse.llm.words import Words, plain_words

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
_AFFIX_BYTES = (3, 4, 5, 6, 7, 8)
_GRAM_BYTES = 4
_TEXT_BATCH_SIZE = 32
# Two integers below this value can be packed into a single sort key.
_PAIR_BASE = 1 << 32
# Feature layout per word: the word itself, its prefixes, its suffixes, then all its n-grams.
_FEATURE_BYTES = np.array([0, *_AFFIX_BYTES, *_AFFIX_BYTES, _GRAM_BYTES])
_FIRST_SUFFIX = 1 + len(_AFFIX_BYTES)
_FIRST_GRAM = len(_FEATURE_BYTES) - 1
GROUP_STARTS = (0, 1, _FIRST_SUFFIX, _FIRST_GRAM)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of tokenized texts, with features stored once per distinct word.

    ``numbers`` maps each token to its distinct word id. The hashed ``features`` of distinct word
    ``i`` start at ``feature_offsets[i]``. Text ``t`` has at least one window, starting at index
    ``window_offsets[t]``. ``window_starts`` and ``window_ends`` give each window's token range.
    """

    words: Words
    numbers: np.ndarray
    features: np.ndarray
    feature_offsets: np.ndarray
    window_starts: np.ndarray
    window_ends: np.ndarray
    window_offsets: np.ndarray

    def windows(self, window_slice: slice = slice(None)) -> np.ndarray:
        """Return word ids with shape (time step, window), padding short windows with -1."""
        positions = self.window_starts[window_slice] + np.arange(WINDOW_WORDS)[:, None]
        in_bounds = positions < self.window_ends[window_slice]
        windows = np.full(positions.shape, -1)
        windows[in_bounds] = self.numbers[positions[in_bounds]]
        return windows

    def best_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the bytes of each text's highest-scoring window."""
        window_texts, words = [], self.words
        for start, end in zip(self.window_offsets, self.window_offsets[1:]):
            best_idx = start + scores[start:end].argmax()
            word_slice = slice(self.window_starts[best_idx], self.window_ends[best_idx])
            starts = words.starts[word_slice]
            lengths = words.lengths[word_slice]
            window_texts.append(
                words.data[starts[0] : starts[-1] + lengths[-1]].tobytes()
                if len(starts)
                else b""
            )
        return np.array(window_texts, object)

    def texts_per_feature(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features and their document frequencies."""
        feature_codes, unique_features = pd.factorize(self.features)
        text_ids, _ = ragged_range(self.words.counts)
        text_ids, word_ids = np.divmod(
            _deduplicate_sorted(text_ids * _PAIR_BASE + self.numbers), _PAIR_BASE
        )
        doc_freqs = np.zeros(len(unique_features), int)
        sizes = np.diff(self.feature_offsets)[word_ids]
        chunk_bounds = np.searchsorted(
            text_ids,
            np.arange(_TEXT_BATCH_SIZE, len(self.words.counts), _TEXT_BATCH_SIZE),
        )
        for chunk in np.split(np.arange(len(text_ids)), chunk_bounds):
            pair_idx, position = ragged_range(sizes[chunk])
            codes = feature_codes[
                self.feature_offsets[word_ids[chunk]][pair_idx] + position
            ]
            deduped_codes = (
                _deduplicate_sorted(text_ids[chunk][pair_idx] * _PAIR_BASE + codes)
                % _PAIR_BASE
            )
            doc_freqs += np.bincount(deduped_codes, minlength=len(unique_features))
        return unique_features.view(np.int64), doc_freqs


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) > 0]


def read_texts(texts: pa.Array) -> TokenizedBatch:
    """Tokenize full texts into sliding windows, ignoring case and punctuation."""
    words = plain_words(texts)
    word_ids, unique_hashes = pd.factorize(words.hashes)
    token_idx = np.empty(len(unique_hashes), int)
    token_idx[word_ids] = np.arange(len(word_ids))
    features, feature_offsets = _hash_word_features(
        words.data, words.starts[token_idx], words.lengths[token_idx]
    )
    features[feature_offsets[:-1]] = unique_hashes

    window_counts = 1 + -(-(words.counts - WINDOW_WORDS).clip(0) // WINDOW_STRIDE)
    text_ids, window_idx = ragged_range(window_counts)
    starts = words.offsets[text_ids] + window_idx * WINDOW_STRIDE
    ends = np.minimum(starts + WINDOW_WORDS, words.offsets[text_ids + 1])
    return TokenizedBatch(
        words,
        word_ids,
        features,
        feature_offsets,
        starts,
        ends,
        sizes_to_offsets(window_counts),
    )


def _hash_word_features(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = _FIRST_GRAM + (lengths - _GRAM_BYTES + 1).clip(1)
    word_ids, position = ragged_range(counts)
    kind = np.minimum(position, _FIRST_GRAM)
    length = lengths[word_ids]
    size = np.minimum(_FEATURE_BYTES[kind], length)
    byte_offset = np.where(
        (kind >= _FIRST_SUFFIX) & (kind < _FIRST_GRAM), length - size, position - kind
    )
    features = pack_span_prefixes(data, starts[word_ids] + byte_offset, size)
    return (
        features * ODD_MULTIPLIER + kind.view(np.uint64)
    ) * ODD_MULTIPLIER, sizes_to_offsets(counts)
