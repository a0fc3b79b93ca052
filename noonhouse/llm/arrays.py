"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence sizes, return each element's sequence index and position in that sequence."""
    seq_idx = np.repeat(np.arange(len(sizes)), sizes)
    return seq_idx, np.arange(len(seq_idx)) - sizes_to_offsets(sizes)[seq_idx]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size <= ``limit``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of an Arrow string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets (inverse of ``unpack_binary_array``)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pad_sequences(sequences: pa.Array, pad_value: float, width: int = 0) -> np.ndarray:
    """Right-pad numeric Arrow lists into the rows of a matrix with at least ``width`` columns."""
    sizes = sequences.value_lengths().to_numpy()
    values = sequences.flatten().to_numpy()
    matrix = np.full((len(sizes), sizes.max(initial=width)), pad_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a uint64."""
    return sliding_uint64(data)[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    hashes = mix64(pack_span_prefixes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = ragged_range(block_counts)
    span_idx = long_spans[span_idx]
    offsets = 8 * (block_idx + 1)
    tail_blocks = pack_span_prefixes(
        data, starts[span_idx] + offsets, lengths[span_idx] - offsets
    )
    tail_blocks += offsets.astype(np.uint64) * ODD_MULTIPLIER
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks), sizes_to_offsets(block_counts)[:-1]
    )
    return mix64(hashes)
