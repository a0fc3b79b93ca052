"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def best_local_alignments(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Align ``items`` and ``passages`` row by row; return the best scores and their end offsets.

    End offsets are exclusive word positions in the passage. Rows must be right-padded with values
    that never match. Only the item words need a loop: with a linear gap penalty, gaps along the
    passage reduce to a cumulative maximum.
    """
    n_pairs, width = passages.shape
    gap_penalties = GAP_SCORE * np.arange(width + 1, dtype=np.int32)
    scores = np.zeros((n_pairs, width + 1), np.int32)
    best_scores = scores.copy()
    for words in items.T:
        match_scores = np.where(
            passages == words[:, None], np.int32(MATCH_SCORE), np.int32(MISMATCH_SCORE)
        )
        scores[:, 1:] = np.maximum(
            scores[:, :-1] + match_scores, scores[:, 1:] + GAP_SCORE
        ).clip(0)
        scores = np.maximum.accumulate(scores - gap_penalties, axis=1) + gap_penalties
        np.maximum(best_scores, scores, out=best_scores)
    return best_scores.max(axis=1), best_scores.argmax(axis=1)
