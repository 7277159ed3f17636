from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwellflow.llm.batches import (
    apply_chunked_udf,
    split_into_chunks,
    enable_small_arrow_batches,
    rechunk,
    small_arrow_batches,
)
from dwellflow.session import session_settings
from tests.llm.support import DOCS_SCHEMA
from tests.support import rows


def test_split_into_chunks_bounds_size_and_preserves_values():
    chunks = split_into_chunks(
        pa.array(["aaa", None, "bb", "c" * 20, "", "d"]), chunk_bytes=4
    )
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["aaa", None, "bb"],
        ["c" * 20],
        ["", "d"],
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.none() | st.binary(max_size=40), max_size=12), max_size=8),
    st.integers(1, 200),
)
def test_rechunk_preserves_order_and_bounds_size(batches, chunk_bytes):
    chunks = [
        chunk.to_pylist()
        for chunk in rechunk(
            (pa.array(batch, pa.binary()) for batch in batches), chunk_bytes
        )
    ]
    assert [value for chunk in chunks for value in chunk] == [
        value for batch in batches for value in batch
    ]
    assert all(
        chunk and sum(len(value or b"") for value in chunk[:-1]) <= chunk_bytes
        for chunk in chunks
    )


def test_rechunk_coalesces_small_batches():
    assert [
        len(chunk) for chunk in rechunk([pa.array(["a" * 1000])] * 7, chunk_bytes=3500)
    ] == [3, 3, 1]


@pytest.mark.parametrize("chunk_bytes", [1, 300, 1_000_000])
def test_chunked_udf_preserves_row_alignment_across_chunk_and_batch_boundaries(
    spark, frames, chunk_bytes
):
    docs = frames.of([(length, "a" * length) for length in range(60)], DOCS_SCHEMA)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        lengths = apply_chunked_udf(
            lambda texts: pc.binary_length(texts), F.col("text"), "int", chunk_bytes
        )
        assert rows(docs.select("doc_id", lengths)) == [
            (length, length) for length in range(60)
        ]


def test_small_arrow_batches_restores_original_batch_size(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: "12345678"}):
        with small_arrow_batches(spark):
            enable_small_arrow_batches(spark)
        assert spark.conf.get(config_key) == "12345678"
