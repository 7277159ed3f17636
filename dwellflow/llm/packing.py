"""Build training batches using length buckets that minimize padding.

Each sequence is padded to the upper boundary of its bucket. The boundaries are exactly optimal for the full
length histogram, and every batch in a bucket except the last is as full as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.columns import integer_divide
from dwellflow.operators.running import (
    RunningAggregate,
    with_blockwise_running_aggregates,
)

# A bucket's sequences are numbered blockwise. These set the minimum block count and approximate maximum block size.
_LEAST_BLOCKS = 256
_BLOCK_ROWS = 250_000


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: at most ``max_length`` tokens per sequence and ``token_budget`` tokens per padded batch."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                f"there must be a bucket, and the longest sequence must fit the budget: {self}"
            )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending upper boundaries that minimize padding for a {length: count} histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.append(
        0, np.cumsum([histogram[length] for length in lengths], dtype=np.int64)
    )
    buckets = min(buckets, len(lengths))
    # Dynamic programming: min_cost[b, n] is the minimum padded size of the first n lengths in b buckets,
    # and split_points[b, n] is the index where the last of those buckets starts.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    split_points = np.zeros_like(min_cost)
    for end, padded_length in enumerate(lengths, 1):
        candidate_costs = (
            min_cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * padded_length
        )
        split_points[1:, end] = candidate_costs.argmin(axis=1)
        min_cost[1:, end] = candidate_costs[np.arange(buckets), split_points[1:, end]]

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = split_points[bucket, end]
    return boundaries[::-1]


def plan_batches(
    doc_lengths: DataFrame, config: BatchingConfig = BatchingConfig(), seed: int = 0
) -> DataFrame:
    """Assign every token of the documents in ``doc_lengths`` (doc_id, n_tokens) to a batch.

    Documents longer than ``max_length`` are split into multiple sequences. Returns one row per sequence (doc_id,
    token_start, n_tokens, bucket, padded_length, batch_id, slot). Batch ids are consecutive from 0 in bucket order,
    and batches are filled in an order determined only by the document ids and ``seed``.

    No rows are dropped: a null or non-positive length yields one empty sequence in the first bucket, and rows with
    null or duplicate ids are assigned like any others. Other columns are ignored, and empty input yields no
    batches. ``doc_lengths`` is scanned three times, so persist it if it is expensive to compute.
    """
    sequences = _split_into_sequences(doc_lengths, config.max_length)
    required_length = F.greatest("n_tokens", F.lit(1))
    histogram = dict(sequences.groupBy(required_length).count().collect())
    buckets = F.array(
        *_buckets(
            histogram, optimal_boundaries(histogram, config.buckets) or [1], config
        )
    )

    # Blocks are ranges of the sort hash, so the number of blocks does not affect the result.
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "token_start")
    block_bits = (
        max(sum(histogram.values()) // _BLOCK_ROWS, _LEAST_BLOCKS) - 1
    ).bit_length()
    bucketed = sequences.select(
        "*",
        F.get(
            F.filter(
                buckets, lambda bucket: bucket["padded_length"] >= required_length
            ),
            0,
        )["number"].alias("bucket"),
        F.shiftright(sort_hash, 64 - block_bits).alias("block"),
        F.struct(sort_hash, *sequences.columns).alias("order"),
    )
    numbered = with_blockwise_running_aggregates(
        bucketed, ["bucket"], "order", {"place": RunningAggregate.sum(F.lit(1))}
    )
    bucket = F.get(buckets, "bucket")
    return numbered.select(
        *sequences.columns,
        "bucket",
        bucket["padded_length"].alias("padded_length"),
        (bucket["first_batch"] + integer_divide("place", bucket["batch_size"])).alias(
            "batch_id"
        ),
        (F.col("place") % bucket["batch_size"]).cast("int").alias("slot"),
    )


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    doc_length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(doc_length - 1, F.lit(0)), F.lit(max_length)
    )
    exploded = doc_lengths.select(
        "doc_id", "n_tokens", F.explode(starts).alias("token_start")
    )
    sequence_length = F.least(doc_length - F.col("token_start"), F.lit(max_length))
    return exploded.select("doc_id", "token_start", sequence_length.alias("n_tokens"))


def _buckets(
    histogram: Mapping[int, int], boundaries: Sequence[int], config: BatchingConfig
) -> Iterator[Column]:
    """Yield a literal struct (number, padded_length, batch_size, first_batch) for each bucket."""
    first_batch = 0
    for bucket_id, (lower_bound, upper_bound) in enumerate(pairwise([0, *boundaries])):
        batch_size = config.token_budget // upper_bound
        yield F.struct(
            F.lit(bucket_id).alias("number"),
            F.lit(upper_bound).alias("padded_length"),
            F.lit(batch_size).alias("batch_size"),
            F.lit(first_batch).cast("long").alias("first_batch"),
        )
        n_sequences = sum(
            count
            for length, count in histogram.items()
            if lower_bound < length <= upper_bound
        )
        first_batch += -(-n_sequences // batch_size)
