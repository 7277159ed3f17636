"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A segmentation splits a text into bounded-length entities and single non-entity tokens. Its score is the sum
of each entity's feature weights for its kind, plus a transition weight for each pair of adjacent entities.
Non-entity tokens score zero, so decoding predicts entity boundaries and kinds jointly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from dwellflow.llm.adam import Adam, Weights
from dwellflow.llm.batches import concat_ranges
from dwellflow.llm.pii_patterns import Span
from dwellflow.llm.segments import FEATURE_BITS, TokenBatch

Example = tuple[str, Sequence[Span]]
# (last token index, first token index, kind index, score)
Entity = tuple[int, int, int, float]

_BATCH_SIZE = 64
_LEARNING_RATE = 0.2
# Finite substitute for log(0) that is safe to add and subtract.
_IMPOSSIBLE_SCORE = -1e9


@dataclass(frozen=True)
class SpanTagger:
    """Tags entities of the given ``kinds`` that are at most ``max_tokens`` tokens long."""

    kinds: tuple[str, ...]
    max_tokens: int
    weights: Weights

    @classmethod
    def fit(
        cls, examples: Sequence[Example], max_tokens: int = 16, epochs: int = 4
    ) -> SpanTagger:
        """Train by maximising the conditional likelihood of short annotated passages. Spans must not overlap."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        shapes = {
            "feature": (1 << FEATURE_BITS, len(kinds)),
            "transition": (len(kinds), len(kinds)),
        }
        tagger = cls(
            kinds,
            max_tokens,
            {name: np.zeros(shape, np.float32) for name, shape in shapes.items()},
        )
        # Sort by length to minimise padding, since the longest example determines a batch's cost.
        examples = sorted(examples, key=lambda example: len(example[0]))
        starts = range(0, len(examples), _BATCH_SIZE)
        batches = [
            Lattice(tagger, examples[start : start + _BATCH_SIZE]) for start in starts
        ]
        optimiser = Adam(tagger.weights, _LEARNING_RATE)
        steps = epochs * len(batches)
        for step, shuffled_idx in enumerate(
            np.random.default_rng(0).permutation(steps)
        ):
            optimiser.learning_rate = _LEARNING_RATE * (1 - step / steps)
            optimiser.descend(
                batches[shuffled_idx % len(batches)].loss_and_gradients()[1]
            )
        return tagger

    def tag(
        self, texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return each text's highest-scoring entities, subject to not overlapping its ``excluded_spans``."""
        tokens = TokenBatch(texts)
        skip_first, skip_last = tokens.covering(*_span_positions(excluded_spans))
        # An entity adds its score and at most two transitions, so candidates at or below this threshold can be pruned.
        min_score = -2 * self.weights["transition"].max(initial=0)
        entities = []
        for first, last, features in tokens.candidates(
            self.max_tokens, concat_ranges(skip_first, skip_last - skip_first + 1)
        ):
            scores = self.scores(features)
            segment, kind = np.nonzero(scores > min_score)
            entities += zip(
                *(
                    field.tolist()
                    for field in (
                        last[segment],
                        first[segment],
                        kind,
                        scores[segment, kind],
                    )
                )
            )

        predictions: list[list[Span]] = [[] for _ in texts]
        for last, first, kind, _ in best_segmentation(
            entities, self.weights["transition"].tolist()
        ):
            text_idx = tokens.text_of(first)
            start, end = (
                int(offset - tokens.origins[text_idx])
                for offset in (tokens.start[first], tokens.end[last])
            )
            predictions[text_idx].append(Span(self.kinds[kind], start, end))
        return predictions

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each entity kind."""
        return sum(
            self.weights["feature"].take(column, axis=0) for column in features.T
        )


def best_segmentation(
    entities: Sequence[Entity], transitions: Sequence[Sequence[float]]
) -> list[Entity]:
    """Return the non-overlapping entities with the highest total score, in text order (Viterbi decoding)."""
    entities = sorted(entities)
    last_tokens = [entity[0] for entity in entities]
    # (score, backpointer) of the best segmentation ending at each entity, and of the best over the first n entities.
    best_ending: list[tuple[float, int]] = []
    best_prefix = [(0.0, -1)]
    for idx, (_, first, kind, score) in enumerate(entities):
        adjacent = range(
            bisect_left(last_tokens, first - 1), bisect_left(last_tokens, first)
        )
        adjacent_paths = (
            (best_ending[prev][0] + transitions[entities[prev][2]][kind], prev)
            for prev in adjacent
        )
        total, backpointer = max([best_prefix[adjacent.start], *adjacent_paths])
        best_ending.append((total + score, backpointer))
        best_prefix.append(
            (total + score, idx)
            if total + score > best_prefix[-1][0]
            else best_prefix[-1]
        )

    path, idx = [], best_prefix[-1][1]
    while idx >= 0:
        path.append(entities[idx])
        idx = best_ending[idx][1]
    return path[::-1]


class Lattice:
    """All segmentations of a batch of examples. Label 0 marks non-entity tokens; entity kinds start at 1."""

    def __init__(self, tagger: SpanTagger, examples: Sequence[Example]) -> None:
        texts, spans = zip(*examples)
        tokens = TokenBatch(texts)
        first, last, self._features = map(
            np.concatenate, zip(*tokens.candidates(tagger.max_tokens, np.empty(0, int)))
        )
        text_idx = tokens.text_of(first)
        text_starts = np.searchsorted(tokens.start, tokens.origins)
        self._tagger = tagger
        self._shape = (
            np.diff(text_starts).max(),
            tagger.max_tokens,
            len(texts),
            1 + len(tagger.kinds),
        )
        self._cells = (
            first - text_starts[text_idx],
            last - first,
            text_idx,
            slice(1, None),
        )

        # An annotation that matches no candidate segment cannot be learnt and is treated as non-entity tokens.
        kinds = [
            tagger.kinds.index(span.kind) for text_spans in spans for span in text_spans
        ]
        self._true_entities = np.zeros((len(first), len(tagger.kinds)))
        for true_first, true_last, kind in zip(
            *tokens.covering(*_span_positions(spans)), kinds
        ):
            self._true_entities[(first == true_first) & (last == true_last), kind] = 1
        segment, kind = np.nonzero(self._true_entities)
        is_adjacent = first[segment[1:]] == last[segment[:-1]] + 1
        self._true_transitions = np.zeros_like(tagger.weights["transition"])
        np.add.at(
            self._true_transitions, (kind[:-1][is_adjacent], kind[1:][is_adjacent]), 1
        )

    def loss_and_gradients(self) -> tuple[float, Weights]:
        """Return the negative log-likelihood of the annotations and its gradients (expected minus observed counts)."""
        weights = self._tagger.weights
        entity_scores = self._tagger.scores(self._features)
        scores = np.full(self._shape, _IMPOSSIBLE_SCORE)
        scores[:, 0, :, 0] = 0
        scores[self._cells] = entity_scores
        log_z, marginals, transitions = _forward_backward(
            scores, np.pad(weights["transition"], (1, 0))
        )

        true_score = (entity_scores * self._true_entities).sum()
        true_score += (weights["transition"] * self._true_transitions).sum()
        errors = np.repeat(
            marginals[self._cells] - self._true_entities,
            self._features.shape[1],
            axis=0,
        )
        feature_grads = [
            np.bincount(self._features.ravel(), error, len(weights["feature"]))
            for error in errors.T
        ]
        gradients = {
            "feature": np.array(feature_grads).T,
            "transition": transitions[1:, 1:] - self._true_transitions,
        }
        return log_z.sum() - true_score, gradients


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on ``scores`` indexed by (first token, length - 1, text, label).

    Returns each text's log partition function, the segment marginals and the expected transition counts.
    """
    n_tokens, max_length, *state_shape = scores.shape
    logsumexp = np.logaddexp.reduce
    # Forward (alpha) and backward (beta) scores by token boundary, text and label of the segment ending or starting there.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, n_tokens + max_length, *state_shape), _IMPOSSIBLE_SCORE
    )
    alpha_end[0, :, 0] = beta_end[n_tokens] = 0
    for token in range(n_tokens):
        segment_ends = slice(token + 1, token + 1 + max_length)
        alpha_start[token] = logsumexp(
            alpha_end[token, :, :, None] + transitions, axis=1
        )
        alpha_end[segment_ends] = np.logaddexp(
            alpha_end[segment_ends], alpha_start[token] + scores[token]
        )
    log_z = logsumexp(alpha_end[n_tokens], axis=1)

    marginals = np.empty_like(scores)
    for token in reversed(range(n_tokens)):
        suffix_scores = scores[token] + beta_end[token + 1 : token + 1 + max_length]
        beta_start[token] = logsumexp(suffix_scores, axis=0)
        beta_end[token] = logsumexp(beta_start[token, :, None, :] + transitions, axis=2)
        marginals[token] = np.exp(alpha_start[token] + suffix_scores - log_z[:, None])
    pair_marginals = np.exp(
        alpha_end[..., None]
        + transitions
        + beta_start[..., None, :]
        - log_z[:, None, None]
    )
    return log_z, marginals, pair_marginals.sum(axis=(0, 1))


def _span_positions(spans: Sequence[Sequence[Span]]) -> np.ndarray:
    """Flatten per-text spans into arrays of text indices, start offsets and end offsets."""
    positions = [
        (text_idx, span.start, span.end)
        for text_idx, text_spans in enumerate(spans)
        for span in text_spans
    ]
    return np.array(positions, int).reshape(-1, 3).T
