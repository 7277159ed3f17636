"""Merging of per-device visit intervals, and concurrent device counts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, day_start
from dwellflow.operators.history import (
    time_block,
    build_device_history,
    with_preceding_aggregates,
)
from dwellflow.operators.running import RunningAggregate, with_running_aggregates


def with_preceding_max_end(intervals: DataFrame) -> DataFrame:
    """Build a device history of interval starts, each with its maximum ``out_time`` and its ``row_count``.

    The added ``reach`` column is the maximum out_time of the device's intervals that started earlier.
    """
    starts = build_device_history(
        intervals.withColumn("row_count", F.lit(1)),
        "in_time",
        out_time=F.max,
        row_count=F.sum,
    )
    return with_preceding_aggregates(
        starts, "in_time", reach=RunningAggregate.max("out_time")
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each device's chains of overlapping or adjacent intervals into (mac, in_time, out_time, row_count)."""
    is_chain_start = F.col("reach").isNull() | (F.col("in_time") > F.col("reach"))
    flagged = with_preceding_max_end(intervals).withColumn(
        "chain_start", F.when(is_chain_start, F.col("in_time"))
    )
    partial_chains = _merge_interval_chains(flagged, "block")
    # Only a device's first and last partial chain in a block can belong to a longer chain. These share
    # a null ``lane`` key; all others are already complete and stay partitioned by block.
    block = F.col("block")
    is_complete = F.col("chain_start").isNotNull() & (time_block("out_time") == block)
    chains = _merge_interval_chains(
        partial_chains.withColumn("lane", F.when(is_complete, block)), "lane"
    )
    return chains.select("mac", "in_time", "out_time", "row_count")


def count_concurrent_devices(intervals: DataFrame) -> DataFrame:
    """Return (since, until, device_num) for each interval [since, until) with a constant device count.

    A device's overlapping intervals count once. Intervals with no devices are omitted, and the
    rest are split at midnight.
    """
    non_overlapping = with_preceding_max_end(intervals).select(
        F.greatest("in_time", "reach").alias("in_time"), "out_time"
    )
    arrival_event = F.struct(F.col("in_time").alias("time"), F.lit(1).alias("change"))
    departure_event = F.struct(
        F.col("out_time").alias("time"), F.lit(-1).alias("change")
    )
    deltas = (
        non_overlapping.filter(F.col("in_time") < F.col("out_time"))
        .select(F.inline(F.array(arrival_event, departure_event)))
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
    )
    running_counts = with_running_aggregates(
        deltas,
        [],
        "time",
        since=RunningAggregate.max("time"),
        device_num=RunningAggregate.sum("change"),
    )
    days = F.sequence(day_start("since"), F.col("time") - 1, F.lit(DAY))
    return (
        running_counts.filter(F.col("device_num") > 0)
        .withColumn("day", F.explode(days))
        .select(
            F.greatest("since", "day").alias("since"),
            F.least("time", F.col("day") + DAY).alias("until"),
            "device_num",
        )
    )


def _merge_interval_chains(df: DataFrame, group_col: str) -> DataFrame:
    """Forward-fill ``chain_start`` within each device and ``group_col``, and aggregate to one row per chain."""
    running_window = Window.partitionBy("mac", group_col).orderBy("in_time")
    return (
        df.withColumn("chain_start", F.max("chain_start").over(running_window))
        .groupBy("mac", group_col, "chain_start")
        .agg(
            F.min("in_time").alias("in_time"),
            F.max("out_time").alias("out_time"),
            F.sum("row_count").alias("row_count"),
        )
    )
