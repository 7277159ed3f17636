from __future__ import annotations

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from dwellflow.llm import queries
from dwellflow.llm.corpus import read_table
from dwellflow.llm.neighbours import build_index, recall, search
from dwellflow.llm.vantage_tree import TreeSearch, build_tree
from tests.llm.support import with_extra_columns, write_corpus
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        candidate_ids = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        ranked = sorted(
            (-reduce(add, map(mul, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_relaxation_of_one_is_exact_with_varied_norms_and_ties(frames):
    rng = np.random.default_rng(0)
    varied_norm_vectors = (
        rng.normal(size=(500, 4)) * rng.lognormal(size=(500, 1))
    ).tolist()
    tied_vectors = [
        row for row in rng.integers(-1, 2, (200, 4)).astype(float).tolist() if any(row)
    ]
    vectors = dict(
        enumerate(
            varied_norm_vectors + [[9.0, -9.0, 0.1, 9.0]] * 350 + tied_vectors, -100
        )
    )
    query_ids = list(vectors)[::15]
    index = build_index(
        frames.of(vectors.items(), VECTORS_SCHEMA), shard_rows=300, leaf_size=4
    )
    neighbours = search(
        index,
        frames.of([(vec_id, vectors[vec_id]) for vec_id in query_ids], VECTORS_SCHEMA),
        7,
        relaxation=1,
        block_rows=30,
    )
    assert index.shards == 4
    assert rows(neighbours) == brute_force_neighbours(vectors, query_ids, 7)


def test_pruning_reduces_comparisons_and_relaxation_reduces_them_further():
    rng = np.random.default_rng(1)
    vectors, query_vectors = rng.normal(size=(4000, 6)), rng.normal(size=(50, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, radii = build_tree(vectors, leaf_size=16)
    ground_truth = {
        (query, row)
        for query, ranked in enumerate(np.argsort(-query_vectors @ vectors.T))
        for row in ranked[:5]
    }

    def measure_search(relaxation: float) -> tuple[int, float]:
        tree_search = TreeSearch(vectors[order], radii, 5, relaxation)
        query_indices, row_indices, _ = tree_search.nearest(query_vectors, order)
        return tree_search.comparisons, len(
            ground_truth & set(zip(query_indices, order[row_indices]))
        ) / len(ground_truth)

    (exact_comparisons, exact_recall), (relaxed_comparisons, relaxed_recall) = (
        measure_search(1),
        measure_search(2),
    )
    assert (
        relaxed_comparisons < exact_comparisons / 1.5
        and exact_comparisons < 50 * 4000 / 2
    )
    assert exact_recall == 1 and relaxed_recall >= 0.9


def test_invalid_and_duplicate_rows_are_ignored(frames):
    valid_vectors = {1: [1.0, 0.0], 2: [2.0, 1.0], 3: [-1.0, 5.0], 4: [1.0, 2.0, 3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    duplicate_or_null_id_rows = [(1, [1.0, 0.0]), (2, [1.0, 9.0]), (None, [1.0, 1.0])]
    df = frames.of(
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            *duplicate_or_null_id_rows,
        ],
        VECTORS_SCHEMA,
    )
    df = with_extra_columns(df, "shard", "block", "vector", "score")
    assert rows(search(build_index(df, shard_rows=4), df)) == brute_force_neighbours(
        valid_vectors, list(valid_vectors), 20
    )


def test_empty_tables_and_invalid_config(frames):
    df = frames.of([(1, [1.0]), (2, [2.0])], VECTORS_SCHEMA)
    index = build_index(df)
    assert search(build_index(df.limit(0)), df).isEmpty()
    assert search(index, df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="relaxation"):
        search(index, df, relaxation=0.5)


def test_query_has_high_recall_against_brute_force(spark, frames, medium_archive):
    vectors = dict(
        read_table(spark, medium_archive, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    neighbours = queries.nearest_embeddings(spark, medium_archive)
    assert recall(neighbours, frames.of(ground_truth, neighbours.schema)) >= 0.95
    assert (
        recall(
            frames.of(ground_truth[::2], neighbours.schema),
            frames.of(ground_truth, neighbours.schema),
        )
        == 0.5
    )


@pytest.mark.parametrize("spread, stretch", [(0, 3), (0, 10), (0.5, 1), (1, 1)])
def test_query_is_exact_with_outlier_or_log_normal_norms(
    spark, tmp_path, spread, stretch
):
    # The embeddings are synthetic.
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1000, 64))
    matrix *= rng.lognormal(sigma=spread, size=(1000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix[1] *= stretch
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    neighbours = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, {"embeddings": vectors.items()})
    )
    assert rows(neighbours) == brute_force_neighbours(vectors, list(vectors)[::20], 20)
