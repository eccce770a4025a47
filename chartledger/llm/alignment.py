"""Vectorized local alignment of sequence pairs (Smith and Waterman, 1981)."""

from collections.abc import Sequence

import numpy as np

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1


def _padded(sequences: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.full(mask.shape, pad_value)
    matrix[mask] = np.concatenate(sequences)
    return matrix


def local_alignment_scores(
    queries: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the best local alignment score for each query-target pair. Symbols must be non-negative."""
    queries = _padded(queries, -1)
    targets = _padded(targets, -2)
    scores = np.zeros((len(targets), targets.shape[1] + 1), np.int32)
    gap_penalties = GAP * np.arange(scores.shape[1], dtype=np.int32)
    best_scores = scores[:, 0].copy()
    for symbols in queries.T:
        diagonal = scores[:, :-1] + np.where(
            targets == symbols[:, None], np.int32(MATCH), np.int32(MISMATCH)
        )
        scores[:, 1:] = np.maximum(np.maximum(diagonal, scores[:, 1:] + GAP), 0)
        # With a linear gap penalty, the horizontal moves in a row reduce to one cumulative maximum.
        scores = np.maximum.accumulate(scores - gap_penalties, axis=1) + gap_penalties
        best_scores = np.maximum(best_scores, scores.max(axis=1))
    return best_scores
