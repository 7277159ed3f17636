"""Time-ordered device histories, partitioned so that a high-volume device is spread over many tasks.

Rows are first reduced to one per device and second, with partial aggregation before the shuffle,
and then split into one-day blocks. Always-on fixed equipment uses the same code path as a phone.
When rows are only counted, daily counts identify the devices that need pre-aggregation; the rest skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY
from dwellflow.functions.columns import integer_divide
from dwellflow.operators.running import (
    Aggregate,
    RunningAggregate,
    with_blockwise_running_aggregates,
)
from dwellflow.operators.tally import union_by_name

# Hot devices are tracked by hash bucket, which bounds the size of the list regardless of how many there are.
_DEVICE_BUCKETS = 256


def build_device_history(
    df: DataFrame, time: str, **aggregates: Aggregate
) -> DataFrame:
    """Aggregate to one row per device and second, with columns (mac, block, time, ...).

    ``aggregates`` maps each additional column to keep to the function that aggregates it within a
    second. The ``mac`` and ``time`` columns of ``df`` must not contain nulls.
    """
    per_second = df.groupBy("mac", time).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )
    return per_second.select("mac", time_block(time).alias("block"), time, *aggregates)


def build_history_with_counts(
    df: DataFrame, time: str, count_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return a device history with per-second row counts, and its block totals as (mac, block, ``count_col``).

    A block with no more rows than there are seconds in a day needs no pre-aggregation. Its rows are shuffled once
    and deduplicated in the sort order that ``with_following_aggregates`` already requires.
    """
    df = df.select(
        "mac", time_block(time).alias("block"), time, F.lit(1).alias(count_col)
    )
    totals = df.groupBy("mac", "block").agg(F.sum(count_col).alias(count_col))
    bucket = F.pmod(F.xxhash64("mac"), F.lit(_DEVICE_BUCKETS))
    hot_buckets = (
        totals.filter(F.col(count_col) > DAY).agg(F.collect_set(bucket)).scalar()
    )
    # With a nullable predicate, Spark would infer a filter on the totals and then compute them twice.
    is_hot = F.array_contains(hot_buckets, bucket).eqNullSafe(True)

    desc_window = Window.partitionBy("mac", "block").orderBy(F.desc(time))
    same_second_window = desc_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_duplicate = F.col(time).eqNullSafe(F.lag(time).over(desc_window))
    history = (
        union_by_name(
            build_device_history(df.filter(is_hot), time, **{count_col: F.sum}),
            df.filter(~is_hot),
        )
        .withColumns(
            {
                count_col: F.sum(count_col).over(same_second_window),
                "is_repeat": is_duplicate,
            }
        )
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )
    return history, totals


def with_preceding_aggregates(
    history: DataFrame, time: str, **measures: RunningAggregate
) -> DataFrame:
    """Add one column per measure to a device history, aggregated over the device's preceding rows."""
    return with_blockwise_running_aggregates(history, ["mac"], time, measures)


def with_following_aggregates(
    history: DataFrame,
    time: str,
    totals: DataFrame | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure to a device history, aggregated over the device's following rows."""
    return with_blockwise_running_aggregates(
        history, ["mac"], time, measures, descending=True, totals=totals
    )


def time_block(time: str) -> Column:
    """Return the index of the one-day block that contains ``time``."""
    return integer_divide(time, DAY)
