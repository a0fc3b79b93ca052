"""Find maximal repeats in bucketed fragments using an enhanced suffix array.

Fragments are stacked as matrix rows with their anchors aligned in one column. Suffixes that share
a whole window start in the same column, so the suffix array splits into one part per column. The
parts and their longest common prefix (LCP) arrays are built from right to left by radix sort, then
scanned with a stack to enumerate the nodes of the LCP interval tree (Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from noonhouse.llm.arrays import unpack_binary_array, ragged_range
from noonhouse.llm.repeats.fragments import WindowSizes

# Padding for positions outside a fragment. It never counts as a match, even against itself.
_SENTINEL = 256


@dataclass(frozen=True)
class Occurrences:
    """Maximal repeat occurrences as parallel arrays of repeat id, fragment, offset and length."""

    repeat: np.ndarray
    fragment: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def maximal_repeats(
    fragments: pa.RecordBatch, windows: WindowSizes
) -> Iterator[Occurrences]:
    """Yield repeats at least a window long that cannot be extended left or right in a fragment.

    Fragments must be sorted by bucket. A fragment with multiple copies is included twice so that it
    matches itself. Repeat ids start at zero.
    """
    copies = fragments["copies"].to_numpy()
    source_rows, copy_index = ragged_range(np.minimum(copies, 2))
    first_column = 1 + windows.max_lead - fragments["lead"].to_numpy()[source_rows]
    byte_matrix = _build_byte_matrix(
        fragments["bytes"].take(source_rows), first_column, windows
    )
    buckets = np.unique(fragments["bucket"].to_numpy(), return_inverse=True)[1][
        source_rows
    ]
    num_repeats = 0
    for column, order, lcp in _suffix_array_parts(byte_matrix, buckets):
        if column > 1 + windows.max_lead:
            continue
        lcp = np.where(lcp >= windows.min_length, lcp, 0)
        left_bytes = byte_matrix[column - 1][order]
        left_differs = (lcp > 0) & (
            (left_bytes != np.roll(left_bytes, 1)) | (left_bytes == _SENTINEL)
        )
        # Skip subtrees whose suffixes all follow the same byte: they contain no maximal repeat.
        subtree_ids = np.cumsum(lcp == 0)
        candidate_ranks = np.flatnonzero(
            np.isin(subtree_ids, subtree_ids[left_differs], kind="table")
        )
        intervals = list(
            left_diverse_intervals(
                lcp[candidate_ranks].tolist(), left_differs[candidate_ranks].tolist()
            )
        )
        if intervals:
            starts, ends, lengths = np.array(intervals).T
            repeat_ids, positions = ragged_range(ends - starts)
            rows = order[candidate_ranks[starts[repeat_ids] + positions]]
            is_first_copy = copy_index[rows] == 0
            repeat_ids = repeat_ids[is_first_copy]
            rows = rows[is_first_copy]
            offsets = column - first_column[rows]
            yield Occurrences(
                num_repeats + repeat_ids,
                source_rows[rows],
                offsets,
                lengths[repeat_ids],
            )
            num_repeats += len(intervals)


def left_diverse_intervals(
    lcp: list[int], left_differs: list[bool]
) -> Iterator[tuple[int, int, int]]:
    """Yield the start rank, end rank and prefix length of each left-diverse LCP interval.

    ``lcp[i]`` is the common prefix length of suffix ``i`` and its predecessor in the array, and
    ``left_differs[i]`` is true if different bytes precede the two. An interval is left-diverse if
    any adjacent pair in it is, so child intervals propagate the flag to their parent when popped.
    """
    stack = [[0, 0, False]]
    for rank, (length, pair_differs) in enumerate(
        zip([*lcp[1:], 0], [*left_differs[1:], False]), 1
    ):
        start, is_diverse = rank - 1, False
        while length < stack[-1][0]:
            popped_length, start, popped_is_diverse = stack.pop()
            is_diverse = is_diverse or popped_is_diverse
            if is_diverse:
                yield start, rank, popped_length
        if length > stack[-1][0]:
            stack.append([length, start, is_diverse or pair_differs])
        elif is_diverse or pair_differs:
            stack[-1][2] = True


def _build_byte_matrix(
    fragment_bytes: pa.Array, first_column: np.ndarray, windows: WindowSizes
) -> np.ndarray:
    """Build a byte matrix indexed by column and fragment. Column 0 contains only padding."""
    data, offsets = unpack_binary_array(fragment_bytes)
    columns = np.arange(1 + windows.max_lead + windows.min_length)
    ends = first_column + np.diff(offsets)
    byte_matrix = np.full((len(fragment_bytes), len(columns)), _SENTINEL, np.int16)
    byte_matrix[(columns >= first_column[:, None]) & (columns < ends[:, None])] = data
    return np.ascontiguousarray(byte_matrix.T)


def _suffix_array_parts(
    byte_matrix: np.ndarray, buckets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each column, its fragment indices sorted by bucket and suffix, and its LCP array."""
    order = np.arange(len(buckets))
    lcp = np.zeros(len(buckets) + 1, np.int32)
    bucket_keys = buckets * (_SENTINEL + 1)
    for column in range(len(byte_matrix) - 1, 0, -1):
        symbols = byte_matrix[column][order]
        sort_keys = bucket_keys + symbols
        permutation = np.argsort(sort_keys, kind="stable")
        matches_prev = (np.diff(sort_keys[permutation], prepend=-1) == 0) & (
            symbols[permutation] != _SENTINEL
        )
        # The LCP of newly adjacent suffixes is the range minimum between their previous ranks.
        tail_lcp = lcp[permutation]
        newly_adjacent = np.flatnonzero(
            matches_prev & (np.diff(permutation, prepend=0) > 1)
        )
        bounds = (
            np.stack(
                [permutation[newly_adjacent - 1], permutation[newly_adjacent]], axis=1
            ).ravel()
            + 1
        )
        tail_lcp[newly_adjacent] = np.minimum.reduceat(lcp, bounds)[::2]
        order, lcp[:-1] = order[permutation], (tail_lcp + 1) * matches_prev
        yield column, order, lcp[:-1]
