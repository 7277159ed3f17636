"""All documents in these tests, including the low-quality text and PII, are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from dwellflow.llm.corpus import read_table
from dwellflow.sources.scratch import materialize
from tests.llm.support import (
    CORPUS_SCHEMAS,
    EDGE_CASE_DOCS,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support import rows

CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(40)}
JUNK_DOCS = {
    doc_id: prose(doc_id).upper().replace(" ", "!! ") for doc_id in range(40, 56)
}
LONG_TEXT, ITEM = prose(100, 3000), prose(101, 20)
INJECTED_DOCS = {
    100: LONG_TEXT,
    101: LONG_TEXT,
    102: f"{LONG_TEXT} more",
    103: f"{prose(103)} {ITEM} {prose(104)}",
    104: f"{prose(105)} ann@mail.example {prose(106)}",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in (CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items()
        ],
        "labels": [
            (doc_id, int(doc_id in CLEAN_DOCS), 0) for doc_id in range(0, 56, 2)
        ],
        "benchmark": [(1, ITEM)],
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), tables)


def test_each_stage_removes_only_expected_content(spark, corpus, tmp_path):
    batches_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    *stage_dfs, _ = (
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        df.schema == read_table(spark, corpus, "documents").schema for df in stage_dfs
    )
    remaining_injected_ids = [
        {row.doc_id for row in df.collect()} ^ set(CLEAN_DOCS)
        for df in (*stage_dfs, batches_df)
    ]
    assert remaining_injected_ids == [
        set(INJECTED_DOCS),
        {100, 103, 104},
        {100, 104},
        {100, 104},
        {100, 104},
    ]
    expected_texts = CLEAN_DOCS | {
        100: LONG_TEXT,
        104: INJECTED_DOCS[104].replace("ann@mail.example", "[EMAIL]"),
    }
    assert rows(stage_dfs[-1]) == [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in expected_texts.items()
    ]


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, frames, corpus):
    conflicting_columns = (
        "score",
        "fingerprint",
        "text_hash",
        "words",
        "spans",
        "n_tokens",
        "bucket",
        "label",
    )
    docs_df = materialize(
        with_extra_columns(
            frames.of(EDGE_CASE_DOCS, CORPUS_SCHEMAS["documents"]), *conflicting_columns
        )
    )
    input_rows = rows(docs_df)
    filtered, deduplicated, decontaminated, redacted, packed = (
        rows(stage(spark, docs_df, corpus)) for _, stage in corpus_pipeline.STAGES
    )
    assert {904, 906, None} <= {row[0] for row in filtered} and set(filtered) <= set(
        input_rows
    )
    assert [row[0] for row in deduplicated] == [
        None,
        -5,
        901,
        904,
        905,
        906,
        906,
    ] and set(deduplicated) <= set(input_rows)
    assert decontaminated == redacted == input_rows
    assert [row[0] for row in packed if row[1] == 0] == [row[0] for row in input_rows]


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).isEmpty()
