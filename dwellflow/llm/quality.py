"""A supervised quality classifier on subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is represented by the mean
of its embeddings, which a softmax layer maps to label probabilities. The model is trained with stochastic gradient
descent (SGD) on a bounded sample of the labelled documents, and then scores all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from dwellflow.llm.batches import apply_chunked_udf, code_points, release_memory
from dwellflow.llm.corpus import sanitize_text

QUALITY_THRESHOLD = 0.3
# Fibonacci hashing: multiplying by an odd number near 2^32 / golden ratio mixes a value into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E37_79B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training uses at most ``max_examples`` labelled texts and ``max_bytes`` in total, sampled by text hash.
    """

    max_examples: int = 6000
    max_bytes: int = 24 * 1024 * 1024
    hash_bits: int = 18
    dimensions: int = 8
    longest_gram: int = 4
    epochs: int = 3
    least_steps: int = 6000
    learning_rate: float = 1.0


def hash_features(text: str, config: TrainingConfig) -> np.ndarray:
    """Return the embedding index of each word, word bigram and character n-gram. Even empty text has one feature.

    Case and punctuation are preserved and n-grams cross word boundaries, since these often signal low quality.
    A bigram is hashed as the difference of its word hashes, so all immediate repetitions share one embedding.
    """
    word_hashes = np.fromiter(map(xxh32_intdigest, text.encode().split()), np.uint32)
    codes = code_points(f"\n{text}\n")
    hashes = [word_hashes, np.diff(word_hashes)]
    ngram_hashes = codes * _HASH_MULTIPLIER
    for offset in range(1, config.longest_gram):
        ngram_hashes = (ngram_hashes[:-1] ^ codes[offset:]) * _HASH_MULTIPLIER
        hashes.append(ngram_hashes)
    return np.concatenate(hashes) >> (32 - config.hash_bits)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier made of hashed feature ``embeddings`` and a softmax layer (``output``, ``bias``)."""

    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[int],
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train with per-example SGD, decaying the learning rate to zero. With no examples, every score is 0.5."""
        rng = np.random.default_rng(0)
        embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
        output_weights = rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, 2)
        ).astype(np.float32)
        bias = np.log(
            np.bincount(np.array(labels, int), minlength=2) + 1, dtype=np.float32
        )
        examples = [_feature_frequencies(hash_features(text, config)) for text in texts]
        num_steps = (
            max(config.epochs * len(examples), config.least_steps) if examples else 0
        )
        for step, sample_idx in enumerate(rng.permutation(num_steps)):
            feature_ids, frequencies = examples[sample_idx % len(examples)]
            vectors = embeddings.take(feature_ids, axis=0)
            doc_vector = frequencies @ vectors
            error = _softmax(doc_vector @ output_weights + bias)
            error[labels[sample_idx % len(examples)]] -= 1
            error *= config.learning_rate * (1 - step / num_steps)
            # Normalise the update so that the document vector's step size is independent of the number of features.
            embeddings[feature_ids] = vectors - np.outer(
                frequencies / (frequencies @ frequencies), output_weights @ error
            )
            output_weights -= np.outer(doc_vector, error) / (
                1 + doc_vector @ doc_vector
            )
        return cls(config, embeddings, output_weights, bias)

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text column."""
        # The output layer is linear, so tasks only need each feature's contribution to the log-odds.
        feature_weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])
        config = self.training

        def predict_batch(texts: pa.Array) -> pa.Array:
            logits = [
                feature_weights.take(hash_features(text, config)).mean(dtype=float)
                + intercept
                for text in texts.to_pylist()
            ]
            return pa.array(np.exp(-np.logaddexp(0, -np.array(logits))))

        return apply_chunked_udf(predict_batch, text, "double")


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the texts of ``docs`` that have a ``label`` of 0 or 1 in ``labels`` (doc_id, label).

    Other labels and null IDs are ignored, and null text is treated as empty. Examples are deduplicated by text and
    label. Texts are never truncated; any text larger than a tenth of ``max_bytes`` is excluded.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    labelled_df = (
        texts_df.select("doc_id", "text_hash", F.octet_length("text").alias("size"))
        .join(
            labels.filter(F.col("label").isin(0, 1)).select(
                "doc_id", F.col("label").cast("int")
            ),
            "doc_id",
        )
        .filter(F.col("size") <= config.max_bytes // 10)
        .select("text_hash", "label", "size")
    )
    candidates = (
        labelled_df.distinct()
        .orderBy("text_hash", "label")
        .limit(config.max_examples)
        .toArrow()
    )
    # Spark reads an Arrow table natively. A list of rows would start a second pool of Python workers and keep it alive.
    sampled_keys = candidates.filter(
        candidates["size"].to_numpy().cumsum() <= config.max_bytes
    )
    sample_df = texts_df.join(
        F.broadcast(
            docs.sparkSession.createDataFrame(sampled_keys, labelled_df.schema)
        ),
        "text_hash",
    )
    examples = sorted(sample_df.select("text", "label").distinct().collect())
    model = QualityModel.fit(
        [text for text, _ in examples], [label for _, label in examples], config
    )
    del examples
    release_memory()
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full text, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The score depends only on the text, so duplicates get the same score. Null text is scored as an empty string.
    Other columns pass through, but existing ``score`` and ``predicted`` columns are overwritten. Empty input returns
    no rows.
    """
    scored_df = docs.withColumn("score", model.probability(sanitize_text()))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows for which ``score_quality`` predicts 1, leaving the columns unchanged."""
    return docs.filter(model.probability(sanitize_text()) >= threshold)


def _feature_frequencies(feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, counts = np.unique(feature_ids, return_counts=True)
    return unique_ids, (counts / len(feature_ids)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
