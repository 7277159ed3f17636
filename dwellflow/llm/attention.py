"""A single causal self-attention layer in NumPy that predicts the class of each next token.

It processes a batch of windows at once. Only the last ``stride`` positions of a window produce predictions;
earlier positions overlap with the previous window and provide context.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dwellflow.llm.adam import Weights

# Clipping scores prevents overflow in exp, and is several times cheaper than subtracting each row's maximum.
_SCORE_LIMIT = 30


class _Activations(NamedTuple):
    tokens: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    features: np.ndarray
    odds: np.ndarray


class CausalAttention:
    """Single-head attention over the current and preceding tokens, based on content and relative position.

    Keys and values are the embeddings themselves: with one head, their projections fold into ``query`` and ``output``.
    """

    def __init__(self, weights: Weights, stride: int) -> None:
        self.weights, self.stride = weights, stride
        self.window = len(weights["distance"])
        self._distances = np.arange(self.window - stride, self.window)[
            :, None
        ] - np.arange(self.window)

    @classmethod
    def untrained(
        cls,
        num_embeddings: int,
        embed_dim: int,
        window: int,
        stride: int,
        class_shares: np.ndarray,
    ) -> CausalAttention:
        """Initialize a model that always predicts the priors ``class_shares`` and attends mostly to recent tokens."""
        rng = np.random.default_rng(0)
        weights = {
            "embedding": rng.normal(0, 0.3, (num_embeddings, embed_dim)),
            "query": rng.normal(0, 0.1, (embed_dim, embed_dim)),
            "distance": -np.abs(np.arange(window) - 1.0).clip(max=4),
            "output": np.zeros((len(class_shares), 2 * embed_dim)),
            "bias": np.log(class_shares),
        }
        return cls(
            {name: value.astype(np.float32) for name, value in weights.items()}, stride
        )

    def probabilities(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the probabilities of each window's ``stride`` target classes.

        ``contexts`` holds embedding indices with shape (num_windows, window).
        """
        exp_logits = self._forward(contexts).odds
        prior = np.exp(self.weights["bias"])
        return (
            exp_logits.take(_flat_target_indices(targets))
            * prior.take(targets)
            / (prior @ exp_logits)
        )

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> Weights:
        """Return the gradients of the mean negative log-likelihood of the ``targets`` selected by ``loss_mask``."""
        tokens, queries, attention, features, d_logits = self._forward(contexts)
        embed_dim = tokens.shape[2]
        prior = np.exp(self.weights["bias"])
        # Convert the exponentiated logits to logit gradients in place. The prior is applied to smaller arrays below.
        normalizers = prior @ d_logits
        np.subtract.at(
            d_logits.ravel(),
            _flat_target_indices(targets),
            normalizers / prior.take(targets),
        )
        d_logits *= loss_mask / (normalizers * int(loss_mask.sum()))
        d_features = d_logits.T @ (self.weights["output"] * prior[:, None])
        d_skip, d_attended = np.split(
            d_features.reshape(len(tokens), self.stride, -1), 2, axis=2
        )

        d_scores = d_attended @ tokens.swapaxes(1, 2)
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        d_queries = (d_scores @ tokens).reshape(-1, embed_dim)
        d_tokens = attention.swapaxes(1, 2) @ d_attended
        d_tokens += d_scores.swapaxes(1, 2) @ queries
        d_tokens[:, -self.stride :] += d_skip + (
            d_queries @ self.weights["query"].T
        ).reshape(d_skip.shape)

        d_embedding = np.zeros_like(self.weights["embedding"])
        for column, d_column in zip(d_embedding.T, d_tokens.reshape(-1, embed_dim).T):
            np.add.at(column, contexts.ravel(), d_column)
        causal_mask = self._distances >= 0
        return {
            "embedding": d_embedding,
            "query": features[:, :embed_dim].T @ d_queries,
            "distance": np.bincount(
                self._distances[causal_mask],
                d_scores.sum(axis=0)[causal_mask],
                self.window,
            ),
            "output": d_logits @ features * prior[:, None],
            "bias": _row_sums(d_logits).ravel() * prior,
        }

    def _forward(self, contexts: np.ndarray) -> _Activations:
        """Run the forward pass. ``odds`` holds the exponentiated logits, before prior weighting and normalization.

        It is the largest array, so it has shape (num_classes, num_predictions), as NumPy is faster on long rows,
        and is traversed as few times as possible.
        """
        embedding = self.weights["embedding"]
        tokens = embedding.take(contexts, axis=0)
        embed_dim = embedding.shape[1]
        # Gather each query token's embedding twice. The second copy is overwritten with the attention output.
        features = embedding.take(
            contexts[:, -self.stride :].repeat(2), axis=0
        ).reshape(-1, 2 * embed_dim)
        queries = (features[:, :embed_dim] @ self.weights["query"]).reshape(
            len(tokens), self.stride, embed_dim
        )

        attention = _clipped_exp(queries @ tokens.swapaxes(1, 2))
        attention *= np.where(
            self._distances >= 0, np.exp(self.weights["distance"][self._distances]), 0
        )
        attention *= 1 / _row_sums(attention)
        np.matmul(
            attention,
            tokens,
            out=features.reshape(len(tokens), self.stride, -1)[:, :, embed_dim:],
        )
        return _Activations(
            tokens,
            queries,
            attention,
            features,
            _clipped_exp(self.weights["output"] @ features.T),
        )


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    """Clip and exponentiate ``scores`` in place. Checking the range first is cheaper than always clipping."""
    if max(scores.max(), -scores.min()) > _SCORE_LIMIT:
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    return np.exp(scores, out=scores)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each prediction's target class in the flattened ``odds`` array."""
    return targets * len(targets) + np.arange(len(targets))


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis using a matrix product, which is much faster than ``sum``."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *values.shape[:-1], 1
    )
