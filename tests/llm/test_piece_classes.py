"""The token-context pair counts in these tests are synthetic."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from dwellflow.llm.piece_classes import group_by_frequency_rank, fit_exchange_clusters


def log_likelihood(pair_counts: np.ndarray, token_classes: np.ndarray) -> float:
    """Return the log-likelihood of all pairs under the class-based model P(class | context) * P(token | class)."""
    total = 0.0
    for token, context in zip(*pair_counts.nonzero()):
        class_counts = pair_counts[token_classes == token_classes[token]]
        class_prob = class_counts[:, context].sum() / pair_counts[:, context].sum()
        total += pair_counts[token, context] * math.log(
            class_prob * pair_counts[token].sum() / class_counts.sum()
        )
    return total


def test_tokens_with_same_contexts_share_a_class():
    rng = np.random.default_rng(0)
    true_classes = rng.integers(0, 3, 40)
    fitted_classes = fit_exchange_clusters(
        rng.poisson(1 + 100 * np.eye(3).repeat(2, axis=1)[true_classes]), 3
    )
    assert len(set(zip(true_classes, fitted_classes))) == len(set(fitted_classes)) == 3


@pytest.mark.parametrize("seed", range(3))
def test_clustering_is_locally_optimal_within_tolerance(seed):
    pair_counts = np.random.default_rng(seed).integers(0, 20, (12, 5)) ** 2
    fitted_classes = fit_exchange_clusters(pair_counts, 4)
    for token, target_class in product(range(12), range(4)):
        reassigned_classes = np.where(
            np.arange(12) == token, target_class, fitted_classes
        )
        assert (
            log_likelihood(pair_counts, reassigned_classes)
            <= log_likelihood(pair_counts, fitted_classes) + 1
        )


@pytest.mark.parametrize("count", [0, 7, 10**12])
def test_each_token_gets_its_own_class_when_there_are_enough_classes(count):
    assert fit_exchange_clusters(np.full((3, 4), count), 5).tolist() == [0, 1, 2]


def test_rare_tokens_are_grouped_by_word_start_flag():
    rank = np.array([4, 0, 3, 1, 2])
    is_word_start = np.array([True, True, False, False, True])
    assert group_by_frequency_rank(rank, is_word_start, 4).tolist() == [3, 0, 2, 1, 3]
