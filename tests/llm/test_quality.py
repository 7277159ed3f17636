from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellflow.llm import queries
from dwellflow.llm.corpus import read_table
from dwellflow.llm.quality import (
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    hash_features,
    score_quality,
    train_classifier,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support import sort_rows, rows

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING = TrainingConfig(least_steps=600)


def shouted(seed: int, words: int = 80) -> str:
    """Generate deliberately corrupted text to simulate a low-quality document."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model() -> QualityModel:
    return QualityModel.fit(
        [*map(prose, range(30)), *map(shouted, range(10))],
        [1] * 30 + [0] * 10,
        FAST_TRAINING,
    )


@pytest.fixture
def fitted_to(monkeypatch) -> list[tuple]:
    """Stub ``QualityModel.fit`` and capture the (text, label) pairs passed to it."""
    examples = []
    monkeypatch.setattr(
        QualityModel,
        "fit",
        lambda texts, labels, _: examples.extend(zip(texts, labels)),
    )
    return examples


def test_accuracy_on_held_out_documents(spark, medium_archive):
    scored_df = queries.quality_scores(spark, medium_archive).join(
        read_table(spark, medium_archive, "labels"), "doc_id"
    )
    positive_rate = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate[1] >= 0.98 and positive_rate[0] <= 0.15


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, fitted_to):
    ids = range(12)
    tables = {
        "documents": [(doc_id, str(doc_id)) for doc_id in ids],
        "labels": [(doc_id, 1) for doc_id in ids],
    }
    queries.quality_model(spark, write_corpus(tmp_path, tables))
    train_ids = {doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 5}
    assert {int(text) for text, _ in fitted_to} == train_ids != set(ids)


def test_training_ignores_invalid_labels_and_deduplicates_examples(frames, fitted_to):
    docs = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "b"),
        (5, "c"),
        (None, "d"),
        (6, "unlabelled"),
    ]
    labels = [(1, 1), (1, 1), (2, 1), (3, 0), (4, None), (5, 7), (None, 1), (99, 0)]
    train_classifier(
        with_extra_columns(frames.of(docs, DOCS_SCHEMA), "label"),
        with_extra_columns(frames.of(labels, LABELS_SCHEMA), "text"),
    )
    assert fitted_to == [("", 0), ("a", 1)]


@pytest.mark.parametrize(
    ("training", "picked"),
    [(TrainingConfig(max_examples=5), 5), (TrainingConfig(max_bytes=1200), 12)],
)
def test_training_sample_respects_row_and_byte_limits(
    frames, fitted_to, training, picked
):
    docs_df = frames.of(
        [(doc_id, str(doc_id).ljust(100)) for doc_id in range(40)], DOCS_SCHEMA
    )
    train_classifier(docs_df, docs_df.withColumn("label", F.lit(1)), training)
    assert len(fitted_to) == picked


def test_edge_case_scores_depend_only_on_full_text(frames, model):
    text_with_junk_suffix = f"{prose(1, 3000)} {shouted(1, 30_000)}"
    docs_df = with_extra_columns(
        frames.of(
            [*EDGE_CASE_DOCS, (1, text_with_junk_suffix), (2, prose(906))], DOCS_SCHEMA
        ),
        "score",
        "predicted",
    )
    scored = (
        score_quality(docs_df, model)
        .select("doc_id", "text", "score", "predicted")
        .collect()
    )
    assert len(scored) == len(EDGE_CASE_DOCS) + 2
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    assert {row.doc_id: row.predicted for row in scored}.items() >= {
        1: 0,
        2: 1,
        904: 1,
    }.items()
    expected = sort_rows(
        (row.doc_id, row.text, *["extra"] * 3) for row in scored if row.predicted
    )
    assert rows(drop_low_quality(docs_df, model)) == expected


def test_score_is_softmax_of_projected_mean_embedding(frames, model):
    text = f"{prose(50, 20)} {shouted(50, 12)}"
    exp_logits = np.exp(
        model.embeddings[hash_features(text, FAST_TRAINING)].mean(axis=0) @ model.output
        + model.bias
    )
    score = score_quality(frames.of([(1, text)], DOCS_SCHEMA), model).first()["score"]
    assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-3)


def test_empty_tables(frames):
    untrained_model = train_classifier(
        frames.of([], DOCS_SCHEMA), frames.of([], LABELS_SCHEMA)
    )
    assert rows(score_quality(frames.of([(1, "a")], DOCS_SCHEMA), untrained_model)) == [
        (1, "a", 0.5, 1)
    ]
    assert score_quality(frames.of([], DOCS_SCHEMA), untrained_model).isEmpty()
