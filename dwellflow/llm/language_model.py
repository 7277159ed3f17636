"""Score texts with a small causal self-attention model trained on the corpus itself.

Texts are encoded as subword ids once, and every training token is then counted and trained on. Each task trains
a model replica on its partition, and the replicas are averaged (McDonald, Hall and Mann, 2010). The network predicts
a subword's class, and corpus counts give its probability within that class (Goodman, 2001), so the cost per token
is independent of the vocabulary size. The classes are also learnt from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.llm.adam import Adam
from dwellflow.llm.attention import CausalAttention
from dwellflow.llm.batches import (
    apply_chunked_udf,
    lengths_to_offsets,
    concat_ranges,
    rechunk,
    small_arrow_batches,
)
from dwellflow.llm.corpus import document_join_keys, sanitize_text
from dwellflow.llm.piece_classes import group_by_frequency_rank, fit_exchange_clusters
from dwellflow.llm.subwords import SubwordVocabulary
from dwellflow.sources.scratch import ScratchFolder, materialize

_SCORING_BATCH_WINDOWS = 512
_BIGRAM_BATCH_SIZE = 65_536
_SMOOTHING = 0.1


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. With the defaults, one core trains on or scores a few million tokens per second.

    Windows of ``window`` tokens advance by ``stride``, so each token has at least ``window - stride + 1`` tokens of
    context. The embedding table has ``embedding_rows`` rows of dimension ``width``. The most frequent subwords get a
    row each, and the rest share the last quarter of the table. The top ``classed_pieces`` subwords are clustered into
    ``classes`` classes by how often they follow the top ``context_pieces`` subwords.
    """

    width: int = 8
    window: int = 16
    stride: int = 12
    classes: int = 32
    embedding_rows: int = 4096
    classed_pieces: int = 2048
    context_pieces: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window or self.classes < 3:
            raise ValueError(
                f"the stride must fit the window, and there must be 3 classes at least: {self}"
            )
        if min(self.embedding_rows, self.classed_pieces, self.context_pieces) < 4:
            raise ValueError(
                f"there must be 4 embedding rows, classed pieces and context pieces at least: {self}"
            )


class _TrainingPhase(NamedTuple):
    """A pass over a share of the training texts, after which the replicas are averaged.

    Early phases are short to keep the replicas from diverging.
    """

    share: int
    batch_windows: int
    learning_rate: float


_TRAINING_PHASES = (
    _TrainingPhase(1, 32, 0.02),
    _TrainingPhase(3, 64, 0.02),
    _TrainingPhase(12, 256, 0.015),
    _TrainingPhase(48, 512, 0.008),
)


@dataclass(frozen=True)
class LanguageModel:
    """A ``network`` with lookup tables from subword id to embedding row, class and within-class log probability."""

    network: CausalAttention
    id_type: np.dtype
    row_of: np.ndarray
    class_of: np.ndarray
    log_share_of: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the log10 probability of each encoded text, predicting every token exactly once."""
        scores = np.zeros(len(texts))
        for text_indices, contexts, targets, mask in self._batches(
            texts, _SCORING_BATCH_WINDOWS
        ):
            class_probs = self.network.probabilities(
                contexts, self.class_of.take(targets)
            )
            log_probs = (np.log(class_probs) + self.log_share_of.take(targets)) * mask
            np.add.at(
                scores,
                text_indices,
                log_probs.reshape(len(text_indices), -1) @ np.ones(self.network.stride),
            )
        return pa.array(scores / np.log(10))

    def learn(self, texts: pa.Array, optimiser: Adam, batch_size: int) -> None:
        """Train once on every token of the encoded texts, in shuffled batches of ``batch_size`` windows."""
        for _, contexts, targets, mask in self._batches(
            texts, batch_size, shuffled=True
        ):
            optimiser.descend(
                self.network.gradients(contexts, self.class_of[targets], mask)
            )

    def flat_weights(self) -> np.ndarray:
        """Return all network weights flattened into one vector."""
        return np.concatenate(
            [value.ravel() for value in self.network.weights.values()]
        )

    def with_weights(self, weight_vector: np.ndarray) -> LanguageModel:
        """Return a new model with weights copied from ``weight_vector``, laid out as in ``flat_weights``."""
        current_weights = self.network.weights
        parts = np.split(
            weight_vector.astype(np.float32),
            np.cumsum([value.size for value in current_weights.values()]),
        )
        weights = {
            name: part.reshape(current_weights[name].shape)
            for name, part in zip(current_weights, parts)
        }
        return replace(self, network=CausalAttention(weights, self.network.stride))

    def _batches(
        self, texts: pa.Array, batch_size: int, shuffled: bool = False
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text indices, context embedding rows, target ids, mask) for each batch of ``batch_size`` windows.

        Each text is padded on both sides with end tokens, so no window crosses into another text. The mask is false
        for targets that are padding.
        """
        window = self.network.window
        stride = self.network.stride
        end_id = len(self.row_of) - 1
        lengths = pc.binary_length(texts).to_numpy() // self.id_type.itemsize
        left_pad = window - stride + 1
        n_windows = -(-lengths // stride)
        text_offsets = lengths_to_offsets(left_pad + n_windows * stride)
        pad_token = np.array(end_id, self.id_type).tobytes()
        right_pads = (n_windows * stride - lengths).tolist()
        padded = b"".join(
            pad_token * left_pad + ids + pad_token * right_pad
            for ids, right_pad in zip(texts.to_pylist(), right_pads)
        )

        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        window_offsets = concat_ranges(0, n_windows) * stride
        windows = sliding_window_view(np.frombuffer(padded, self.id_type), window + 1)[
            text_offsets[text_indices] + window_offsets
        ]
        n_targets = np.minimum(lengths[text_indices] - window_offsets, stride)
        prefix_masks = np.tri(stride + 1, stride, -1, dtype=bool)
        order = (
            np.random.default_rng(0).permutation(len(text_indices))
            if shuffled
            else np.arange(len(text_indices))
        )
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            ids, mask = windows.take(batch, axis=0).astype(np.intp), prefix_masks.take(
                n_targets[batch], axis=0
            )
            yield text_indices[batch], self.row_of.take(ids[:, :-1]), ids[
                :, -stride:
            ].ravel(), mask.ravel()


def score_documents(
    docs: DataFrame,
    is_training: Column,
    vocab: SubwordVocabulary,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Train a model on the rows selected by ``is_training`` and return (doc_id, text_hash, score) for all ``docs``.

    ``score`` is the log10 probability of the text's subword ids and end token; a null or empty text has only the end
    token. Rows with null or duplicate ids are scored and trained on like any others. With no training texts, all
    subwords are equally likely. Other columns are ignored, and empty input yields no rows.

    The weights, and therefore the scores, depend slightly on how ``docs`` is partitioned.
    """
    join_keys = document_join_keys()
    with ScratchFolder(
        docs.sparkSession, "language-model"
    ) as scratch, small_arrow_batches(docs.sparkSession):
        phase = F.when(is_training, training_phase(join_keys["text_hash"]))
        encoded = docs.select(
            *join_keys.values(), encode(sanitize_text(), vocab), phase
        ).toDF(*join_keys, "ids", "phase")
        encoded_uri = (scratch / "encoded").uri
        encoded.write.partitionBy("phase").parquet(encoded_uri)
        encoded = docs.sparkSession.read.schema(encoded.schema).parquet(encoded_uri)
        model = train_model(encoded.filter(F.col("phase").isNotNull()), vocab, config)
        return materialize(
            encoded.select(
                *join_keys, log_probability(F.col("ids"), model).alias("score")
            )
        )


def encode(text: Column, vocab: SubwordVocabulary) -> Column:
    """Encode non-null text as subword ids packed into a binary column."""
    return apply_chunked_udf(vocab.encode, text, "binary")


def log_probability(ids: Column, model: LanguageModel) -> Column:
    """Return the log10 probability of an encoded text under ``model``."""
    return apply_chunked_udf(model.score, ids, "double")


def training_phase(text_hash: Column) -> Column:
    """Assign a text to a training phase by its hash, in proportion to each phase's share."""
    phase_by_bucket = [
        phase_id
        for phase_id, phase in enumerate(_TRAINING_PHASES)
        for _ in range(phase.share)
    ]
    return F.get(
        F.lit(phase_by_bucket), F.pmod(text_hash, len(phase_by_bucket)).cast("int")
    )


def train_model(
    encoded: DataFrame,
    vocab: SubwordVocabulary,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
) -> LanguageModel:
    """Train on all rows of ``encoded`` (ids, phase), which is best stored partitioned by its ``training_phase``."""
    model = _initialize_model(encoded, vocab, config)
    for phase_id, phase in list(enumerate(_TRAINING_PHASES)) * epochs:
        model = _train_and_average_replicas(
            model, encoded.filter(F.col("phase") == phase_id), phase
        )
    return model


def _count_subwords(encoded: DataFrame, vocab: SubwordVocabulary) -> np.ndarray:
    id_type, vocab_size = vocab.id_type, vocab.size

    def count_partition(partition: Iterable[pa.Array]) -> np.ndarray:
        return sum(
            (
                np.bincount(_unpack_token_ids(texts, id_type), minlength=vocab_size)
                for texts in partition
            ),
            np.zeros(vocab_size),
        )

    return _sum_over_partitions(encoded, count_partition, vocab_size)


def _count_bigrams(
    encoded: DataFrame,
    vocab: SubwordVocabulary,
    id_to_group: np.ndarray,
    id_to_context: np.ndarray,
) -> np.ndarray:
    """Count how often each subword group follows each context. A text's first subword follows the end token."""
    id_type, end_id = vocab.id_type, vocab.end
    n_groups = int(id_to_group.max()) + 1
    n_contexts = int(id_to_context.max()) + 1

    def count_partition(partition: Iterable[pa.Array]) -> np.ndarray:
        bigram_counts = np.zeros(n_groups * n_contexts)
        row_offsets = id_to_group * n_contexts
        for texts in partition:
            ids = np.insert(_unpack_token_ids(texts, id_type), 0, end_id)
            for start in range(0, len(ids), _BIGRAM_BATCH_SIZE):
                batch = ids[start : start + _BIGRAM_BATCH_SIZE + 1]
                np.add.at(
                    bigram_counts,
                    row_offsets.take(batch[1:]) + id_to_context.take(batch[:-1]),
                    1.0,
                )
        return bigram_counts

    return _sum_over_partitions(
        encoded, count_partition, n_groups * n_contexts
    ).reshape(n_groups, n_contexts)


def _train_and_average_replicas(
    model: LanguageModel, encoded: DataFrame, phase: _TrainingPhase
) -> LanguageModel:
    """Train one replica per partition and return their average, weighted by the number of tokens each has seen."""

    def train_replica(partition: Iterable[pa.Array]) -> np.ndarray:
        replica = model.with_weights(model.flat_weights())
        bytes_seen = 0
        optimiser = Adam(replica.network.weights, phase.learning_rate)
        for texts in partition:
            replica.learn(texts, optimiser, phase.batch_windows)
            bytes_seen += pc.sum(pc.binary_length(texts)).as_py()
        return np.append(replica.flat_weights(), 1).astype(np.float64) * bytes_seen

    sums = _sum_over_partitions(encoded, train_replica, len(model.flat_weights()) + 1)
    return model.with_weights(sums[:-1] / sums[-1]) if sums[-1] else model


def _sum_over_partitions(
    encoded: DataFrame,
    partition_fn: Callable[[Iterable[pa.Array]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors that ``partition_fn`` computes from each partition's ``ids``.

    The aggregation runs on the executors, so at most ``size`` sums are collected to the driver.
    """

    def emit_nonzero_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(rechunk(batch["ids"] for batch in batches))
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    sums = (
        encoded.select("ids")
        .mapInArrow(emit_nonzero_entries, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _initialize_model(
    encoded: DataFrame, vocab: SubwordVocabulary, config: ModelConfig
) -> LanguageModel:
    """Fit subword classes to ``encoded`` and return an untrained model that predicts its smoothed unigram distribution."""
    counts = _count_subwords(encoded, vocab) + _SMOOTHING
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    n_rows = config.embedding_rows
    id_to_row = np.where(rank < n_rows, rank, n_rows - 1 - rank % (n_rows // 4))

    id_to_group = group_by_frequency_rank(
        rank, vocab.begins_word, config.classed_pieces
    )
    id_to_context = group_by_frequency_rank(
        rank, vocab.begins_word, config.context_pieces
    )
    group_to_class = fit_exchange_clusters(
        _count_bigrams(encoded, vocab, id_to_group, id_to_context), config.classes
    )
    id_to_class = np.unique(group_to_class[id_to_group], return_inverse=True)[1]

    class_counts = np.bincount(id_to_class, counts)
    shape = (n_rows, config.width, config.window, config.stride)
    network = CausalAttention.untrained(
        *shape, class_shares=class_counts / class_counts.sum()
    )
    return LanguageModel(
        network,
        vocab.id_type,
        id_to_row,
        id_to_class,
        np.log(counts / class_counts[id_to_class]),
    )


def _unpack_token_ids(texts: pa.Array, id_type: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(texts.to_pylist()), id_type)
