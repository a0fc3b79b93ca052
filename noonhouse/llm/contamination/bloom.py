"""A Bloom filter built with Spark and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MIN_SLOTS = 1 << 16
MAX_SLOTS = 1 << 22
# Offsets of the 6-bit hash fields that each select one bit within a slot.
_BIT_FIELDS = (32, 38, 44, 50)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes (max 32 MB). Allows false positives, not false negatives."""

    slots: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        slots = self.slots[hashes & (len(self.slots) - 1)]
        indices = np.flatnonzero(slots)
        for shift in _BIT_FIELDS:
            indices = indices[
                (slots[indices] >> (hashes[indices] >> shift & 63) & 1) == 1
            ]
        return indices


def build_bloom_filter(df: DataFrame, column: str, density: int = 1) -> BloomFilter:
    """Build a Bloom filter from a hash column, collecting at most ``MAX_SLOTS`` rows.

    A higher ``density`` shrinks the filter by that factor but raises the false positive rate.
    """
    n_slots = min(MAX_SLOTS, max(MIN_SLOTS, 4 << (df.count() // density).bit_length()))
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
        for shift in _BIT_FIELDS
    )
    slot_masks = (
        df.groupBy(expr(f"{column} & {n_slots - 1}"))
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return BloomFilter(slots)
