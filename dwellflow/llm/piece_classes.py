"""Cluster subword pieces into classes whose members tend to follow the same pieces.

A network that predicts classes can only distinguish pieces in different classes, so the classes are chosen
to be as predictable as possible using the exchange algorithm (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).
The algorithm only needs a bigram count matrix, whose size is independent of the corpus size.
"""

from __future__ import annotations

import numpy as np

_MAX_SWEEPS = 8
# Minimum gain in corpus log-likelihood to reassign a piece, so that rounding errors cannot trigger a move.
_MIN_GAIN = 1.0


def group_by_frequency_rank(
    rank: np.ndarray, is_word_start: np.ndarray, num_groups: int
) -> np.ndarray:
    """Give each of the most frequent pieces its own group, and split the rest in two by ``is_word_start``."""
    return np.where(rank < num_groups - 2, rank, num_groups - 2 + is_word_start).astype(
        np.int32
    )


def fit_exchange_clusters(bigram_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Return the class of each row of ``bigram_counts``, which counts how often a row's piece follows a column's.

    Each row in turn is reassigned to the class that maximises the bigram likelihood, until convergence or for at
    most ``_MAX_SWEEPS`` sweeps. The first ``num_classes`` rows are initialised to different classes, so the most
    frequent pieces should come first.
    """
    assignments = np.arange(len(bigram_counts)) % num_classes
    class_counts = np.eye(num_classes)[assignments].T @ bigram_counts
    row_totals = bigram_counts.sum(axis=1)
    class_totals = class_counts.sum(axis=1)
    for _ in range(_MAX_SWEEPS):
        prev_assignments = assignments.copy()
        for row in np.flatnonzero(row_totals):
            nonzero_cols = np.flatnonzero(bigram_counts[row])
            class_counts[assignments[row]] -= bigram_counts[row]
            class_totals[assignments[row]] -= row_totals[row]
            gains = _xlogx_delta(
                class_counts[:, nonzero_cols], bigram_counts[row, nonzero_cols]
            ).sum(axis=1) - _xlogx_delta(class_totals, row_totals[row])
            gains[assignments[row]] += _MIN_GAIN
            assignments[row] = gains.argmax()
            class_counts[assignments[row]] += bigram_counts[row]
            class_totals[assignments[row]] += row_totals[row]
        if np.array_equal(prev_assignments, assignments):
            break
    return assignments


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Return the increase in n log n when a positive ``increment`` is added to each of ``counts``."""
    return (counts + increment) * np.log(counts + increment) - counts * np.log(
        np.maximum(counts, 1)
    )
