from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellflow.llm import packing, queries
from dwellflow.llm.packing import BatchingConfig, optimal_boundaries, plan_batches
from tests.llm.support import with_extra_columns
from tests.support import sort_rows, get_query_plan, rows

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def padded_size(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, max_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*subset, max_length]
        for count in range(max_buckets)
        for subset in combinations(shorter_lengths, count)
    )
    boundaries = optimal_boundaries(histogram, max_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= max_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_batches_are_full_within_budget_and_independent_of_partitioning(
    frames, monkeypatch
):
    rng = random.Random(0)
    lengths = [
        (doc_id, 17 if doc_id % 3 == 0 else int(rng.lognormvariate(3, 1)) + 1)
        for doc_id in range(3000)
    ]
    lengths_df = frames.of(lengths, LENGTHS_SCHEMA)
    config = BatchingConfig(max_length=128, buckets=5, token_budget=1000)
    plan = plan_batches(lengths_df, config)
    assignments = plan.collect()

    batches = defaultdict(list)
    for row in assignments:
        batches[row.batch_id].append(row)
    last_batch_ids = {
        row.bucket: batch_id
        for batch_id in sorted(batches)
        for row in batches[batch_id]
    }.values()
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert (
            all(row.n_tokens <= padded_length for row in batch_rows)
            and len(batch_rows) * padded_length <= 1000
        )
        assert (
            batch_id in last_batch_ids or (len(batch_rows) + 1) * padded_length > 1000
        )
    histogram = Counter(row.n_tokens for row in assignments)
    assert sum(row.padded_length for row in assignments) == padded_size(
        histogram, optimal_boundaries(histogram, 5)
    )
    assert sum(row.n_tokens for row in assignments) == sum(
        length for _, length in lengths
    )
    assert "SinglePartition" not in get_query_plan(plan)

    monkeypatch.setattr(packing, "_LEAST_BLOCKS", 4)
    assert rows(plan_batches(lengths_df.repartition(5), config)) == sort_rows(
        assignments
    )


def test_all_edge_case_rows_are_assigned_to_batches(frames):
    lengths = [(1, None), (2, 0), (3, -4), (4, 8), (4, 8), (None, 3), (5, 19)]
    lengths_df = with_extra_columns(
        frames.of(lengths, LENGTHS_SCHEMA), "bucket", "block", "order", "token_start"
    )
    plan = plan_batches(
        lengths_df, BatchingConfig(max_length=8, buckets=2, token_budget=16)
    )
    assert rows(plan.select("doc_id", "token_start", "n_tokens", "padded_length")) == [
        (None, 0, 3, 3),
        *[(doc_id, 0, 0, 3) for doc_id in (1, 2, 3)],
        *[(4, 0, 8, 8)] * 2,
        *[(5, 0, 8, 8), (5, 8, 8, 8), (5, 16, 3, 3)],
    ]
    assert rows(plan.select("batch_id", "slot")) == [
        *((0, slot) for slot in range(5)),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_empty_table_and_invalid_config(frames):
    assert plan_batches(frames.of([], LENGTHS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        BatchingConfig(max_length=10, token_budget=9)


def test_query_batches_all_tokens_with_low_padding_overhead(spark, small_archive):
    plan = queries.length_bucket_batches(spark, small_archive)
    token_counts = queries.document_token_counts(spark, small_archive)
    assert rows(plan.groupBy("doc_id").sum("n_tokens")) == rows(
        token_counts.select("doc_id", "n_tokens")
    )
    total_tokens, total_padded_length = (
        plan.groupBy().sum("n_tokens", "padded_length").first()
    )
    assert total_padded_length < 1.12 * total_tokens
