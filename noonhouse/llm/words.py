"""Tokenize a batch of texts into hashed words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from noonhouse.llm.arrays import ODD_MULTIPLIER, unpack_binary_array, hash_spans, mix64

# UTF-8 prefix and byte length of Latin-1, general and CJK punctuation.
_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans of ``data``.

    Text ``i`` contains the words from index ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Trailing n-grams cross the text boundary."""
        gram_hashes = self.hashes
        for shift in range(1, size):
            gram_hashes = gram_hashes * ODD_MULTIPLIER + np.roll(self.hashes, -shift)
        return mix64(gram_hashes).view(np.int64)


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = unpack_binary_array(pc.ascii_lower(texts))
    return _extract_word_spans(
        data, offsets, (data != ord(" ")) & ~_in_byte_range(data, "\t", "\r")
    )


def plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits, discarding punctuation."""
    data, offsets = unpack_binary_array(pc.utf8_lower(texts))
    is_word_byte = (
        _in_byte_range(data, "a", "z") | _in_byte_range(data, "0", "9") | (data >= 0x80)
    )
    for prefix, length in _PUNCTUATION:
        punct_starts = np.flatnonzero(data == prefix[0])
        punct_starts = punct_starts[data[punct_starts + len(prefix) - 1] == prefix[-1]]
        is_word_byte[punct_starts[:, None] + np.arange(length)] = False
    return _extract_word_spans(data, offsets, is_word_byte)


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _extract_word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    hashes = hash_spans(data, starts, lengths)
    return Words(data, starts, lengths, hashes, np.searchsorted(starts, offsets))
