from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwellflow.llm import queries
from dwellflow.llm.attention import CausalAttention
from dwellflow.llm.corpus import resolve_tokenizer_path
from dwellflow.llm.language_model import (
    ModelConfig,
    LanguageModel,
    score_documents,
    train_model,
    training_phase,
)
from dwellflow.llm.subwords import SubwordVocabulary
from dwellflow.llm.unigram import compute_unigram_scores
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support import sort_rows, rows

ANIMALS = ("cat", "dog", "bird", "fish")


def make_repeated_animal_text(seed: int) -> str:
    """Generate synthetic text that repeats each animal after "and", so predicting the repeat requires attention."""
    return " ".join(
        f"{animal} and {animal} then"
        for animal in random.Random(seed).choices(ANIMALS, k=40)
    )


def reference_tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_base_score(text: str | None, counts: Counter) -> tuple:
    tokens = reference_tokens(text)
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), counts.total(), score


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-10)) for row in sort_rows(expected)
    ]


@pytest.fixture(scope="module")
def subwords() -> SubwordVocabulary:
    return SubwordVocabulary(resolve_tokenizer_path(queries.SUBWORD_RANKS))


@pytest.fixture(scope="module")
def model(frames, subwords) -> LanguageModel:
    encoded = subwords.encode(
        pa.array([make_repeated_animal_text(seed) for seed in range(15_000)])
    )
    train_df = frames.of([(ids,) for ids in encoded.to_pylist()], "ids binary")
    return train_model(
        train_df.withColumn("phase", training_phase(F.xxhash64("ids"))), subwords
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = CausalAttention.untrained(6, 3, 5, 2, np.ones(4) / 4).weights
    network = CausalAttention(
        {
            name: rng.normal(0, 0.7, value.shape)
            for name, value in initial_weights.items()
        },
        2,
    )
    contexts = rng.integers(0, 6, (4, 5))
    targets = rng.integers(0, 4, 8)
    loss_mask = np.arange(8) < 7

    def compute_loss() -> float:
        return -np.log(network.probabilities(contexts, targets)[loss_mask]).mean()

    for name, gradient in network.gradients(contexts, targets, loss_mask).items():
        for index in np.ndindex(gradient.shape):
            network.weights[name][index] += 1e-7
            perturbed_loss = compute_loss()
            network.weights[name][index] -= 1e-7
            assert (perturbed_loss - compute_loss()) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_encode_concatenates_word_token_ids_and_appends_one_end_token(subwords):
    texts = ["The\tCAT  ñu\n", "", " ", "the", "cat", "ñu", "x" * 1000]
    ids = [
        np.frombuffer(encoded, subwords.id_type).tolist()
        for encoded in subwords.encode(pa.array(texts)).to_pylist()
    ]
    assert ids[1] == ids[2] == [subwords.end]
    assert ids[0] == ids[3][:-1] + ids[4][:-1] + ids[5]
    assert all(text_ids.index(subwords.end) == len(text_ids) - 1 for text_ids in ids)


@pytest.mark.parametrize("length", [1, 11, 12, 13, 30])
def test_next_token_probabilities_sum_to_one_across_window_positions(
    model, subwords, length
):
    """Fails if a token is scored twice or skipped, or if a prediction attends to future tokens."""
    prefix = subwords.encode(pa.array([make_repeated_animal_text(-1)]))[0].as_py()[
        : length * subwords.id_type.itemsize
    ]
    continuations = [
        prefix + token_id.tobytes()
        for token_id in np.arange(subwords.size, dtype=subwords.id_type)
    ]
    prefix_score, *continuation_scores = model.score(
        pa.array([prefix, *continuations])
    ).to_pylist()
    assert sum(
        10 ** (score - prefix_score) for score in continuation_scores
    ) == pytest.approx(1, abs=1e-4)


def test_model_learns_context_beyond_previous_token(model, subwords):
    scores = model.score(
        subwords.encode(
            pa.array(
                [make_repeated_animal_text(seed) for seed in range(20_000, 20_020)]
            )
        )
    )
    normalized_loss_per_phrase = -np.mean(scores) / 40 / math.log10(len(ANIMALS))
    assert 1 < normalized_loss_per_phrase < 1.5


def test_few_classes_still_separate_tokens_with_different_contexts(frames, subwords):
    encoded = subwords.encode(
        pa.array([make_repeated_animal_text(seed) for seed in range(1000)])
    )
    train_df = frames.of(
        [(ids,) for ids in encoded.to_pylist()], "ids binary"
    ).withColumn("phase", F.lit(0))
    token_classes = train_model(train_df, subwords, ModelConfig(classes=3)).class_of
    encoded_words = subwords.encode(pa.array([" ".join([*ANIMALS, "and", "then"])]))[
        0
    ].as_py()
    *animal_classes, and_class, then_class, _ = token_classes[
        np.frombuffer(encoded_words, subwords.id_type)
    ]
    assert not set(animal_classes) & {and_class, then_class}


def test_query_handles_edge_case_rows(spark, tmp_path):
    docs = [(doc_id, prose(doc_id)) for doc_id in range(60)] + EDGE_CASE_DOCS
    held_out_ids = {
        doc_id
        for doc_id, _ in docs
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, text in docs
        if doc_id not in held_out_ids
        for token in reference_tokens(text)
    )
    result = rows(
        queries.language_model_scores(
            spark, write_corpus(tmp_path, {"documents": docs})
        )
    )
    expected = [
        (doc_id, doc_id in held_out_ids, *reference_base_score(text, counts))
        for doc_id, text in docs
    ]
    assert_close([row[:-1] for row in result], expected)
    assert held_out_ids and all(-math.inf < row[-1] < 0 for row in result)


@pytest.mark.parametrize("common_bytes", [0, 300])
def test_unigram_scores_are_independent_of_common_word_budget(frames, common_bytes):
    docs = [(doc_id, prose(doc_id)) for doc_id in range(20)]
    docs_df = with_extra_columns(
        frames.of(docs, DOCS_SCHEMA), "row", "sums", "term", "count"
    )
    counts = Counter(token for _, text in docs[:10] for token in reference_tokens(text))
    scores = compute_unigram_scores(
        docs_df, docs_df.filter("doc_id < 10"), common_bytes=common_bytes
    ).drop("text_hash")
    assert_close(
        rows(scores),
        [(doc_id, *reference_base_score(text, counts)) for doc_id, text in docs],
    )


def test_token_distribution_is_uniform_without_training_data(frames, subwords):
    docs = with_extra_columns(
        frames.of([(1, "the cat"), (2, None)], DOCS_SCHEMA),
        "ids",
        "score",
        "is_training",
    )
    scores = score_documents(docs, F.lit(False), subwords).orderBy("doc_id").collect()
    token_log_prob = -math.log10(subwords.size)
    assert [row["score"] for row in scores] == pytest.approx(
        [3 * token_log_prob, token_log_prob], rel=1e-5
    )


def test_empty_table_and_invalid_config(spark, tmp_path):
    assert queries.language_model_scores(spark, write_corpus(tmp_path, {})).isEmpty()
    with pytest.raises(ValueError, match="stride"):
        ModelConfig(window=8, stride=9)
