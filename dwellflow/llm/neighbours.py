"""Nearest-neighbour search by inner product, exact by default, using one vantage-point tree per shard.

Indexed rows are hash-partitioned by id into shards, and queries into blocks, so the vector distribution cannot skew
the partitions. Every block is searched against every shard, and the top results for each query are kept.

Both inputs have the columns (vec_id, embedding), with integer ids. A row is dropped if its id is null, or if its vector
is null, empty or zero or has a null or non-finite component. Duplicate ids resolve to the lexicographically greatest
vector. Only vectors of the same dimension are compared. Other columns are ignored, and either input may be empty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dwellflow.llm.batches import lengths_to_offsets
from dwellflow.llm.vantage_tree import TreeSearch, build_tree
from dwellflow.sources.scratch import materialize

_TREE_SCHEMA = "dimension int, shard int, place int, radius double, vector array<double>, vec_ids array<long>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_ids": pa.list_(pa.int64()), "score": pa.float64()}
)
# Bounds memory: even if all vectors tie, a tree traversal holds at most this many times the shard's row count.
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vantage-point tree index. ``trees`` has one row per distinct vector in each of the ``shards``."""

    trees: DataFrame
    shards: int


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, leaf_size: int = 256
) -> VectorIndex:
    """Index all valid rows in shards of about ``shard_rows`` rows. The index is materialized for repeated searches."""
    n_shards = _num_shards(embeddings, shard_rows)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vectors, first_indices, inverse = np.unique(
            _to_matrix(shard), axis=0, return_index=True, return_inverse=True
        )
        ids = shard["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")]
        order, radii = build_tree(vectors, leaf_size)
        rows = shard.take(first_indices[order])
        return pa.table(
            {
                "dimension": rows["dimension"],
                "shard": rows["shard"],
                "place": np.arange(len(order), dtype=np.int32),
                "radius": radii,
                "vector": rows["vector"],
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(inverse)), ids
                ).take(order),
            }
        )

    sharded = _clean_embeddings(embeddings).withColumn("shard", _shard_id(n_shards))
    return VectorIndex(
        materialize(
            sharded.groupBy("dimension", "shard").applyInArrow(
                build_shard_tree, _TREE_SCHEMA
            )
        ),
        n_shards,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.0,
    block_rows: int = 2048,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the ``k`` nearest neighbours of each query, excluding its own id.

    ``score`` is the exact inner product in double precision, and ties are broken by ascending ``vec_id``. A query
    gets fewer than ``k`` results, possibly none, if the index has too few rows.

    A ``relaxation`` of 1 gives exact results. Larger values give a faster, approximate search in which a result is at
    most ``relaxation`` times as far on the tree's sphere as the true neighbour. This does not bound recall: a single
    large-norm vector makes all others in its shard almost equidistant from every query, so most true neighbours in
    that shard are pruned. Measure ``recall`` on your data before increasing ``relaxation``.
    """
    if k < 1 or relaxation < 1:
        raise ValueError(
            f"count and relaxation must be at least 1, not {k} and {relaxation}"
        )
    n_blocks = _num_shards(queries, block_rows)
    # Fetch one extra candidate, since the results may include the query itself.
    n_candidates = k + 1

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not tree.num_rows or not block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        tree = tree.sort_by("place")
        ids = pc.list_slice(tree["vec_ids"], 0, n_candidates)
        min_ids = pc.list_element(ids, 0).to_numpy()
        searcher = TreeSearch(
            _to_matrix(tree), tree["radius"].to_numpy(), n_candidates, relaxation
        )
        results = []
        for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            query_indices, row_indices, scores = searcher.nearest(
                _to_matrix(batch), min_ids
            )
            results.append(
                pa.table(
                    [
                        batch["vec_id"].take(query_indices),
                        ids.take(row_indices),
                        scores,
                    ],
                    schema=_RESULT_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    cogroup_keys = ("dimension", "shard", "block")
    grouped_trees = index.trees.withColumn(
        "block", _explode_shard_ids(n_blocks)
    ).groupBy(*cogroup_keys)
    replicated_queries = (
        _clean_embeddings(queries)
        .withColumn("block", _shard_id(n_blocks))
        .withColumn("shard", _explode_shard_ids(index.shards))
    )
    candidates = grouped_trees.cogroup(
        replicated_queries.groupBy(*cogroup_keys)
    ).applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.select("query_id", F.explode("vec_ids").alias("vec_id"), "score")
        .where(F.col("vec_id") != F.col("query_id"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or None if ``exact`` is empty.

    Use this to tune ``relaxation``.
    """
    joined = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(F.avg(F.zeroifnull("hit"))).first()[0]


def _clean_embeddings(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this comparison rules out both.
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    return (
        df.where(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )


def _num_shards(df: DataFrame, rows_per_shard: int) -> int:
    return max(math.ceil(df.count() / rows_per_shard), 1)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_shards).cast("int")


def _explode_shard_ids(n_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)
