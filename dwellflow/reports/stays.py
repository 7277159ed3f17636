"""Exact stay duration distributions, computed from histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import day_start
from dwellflow.operators.histogram import length_distribution
from dwellflow.operators.joins import join_back
from dwellflow.operators.records import filter_not_null
from dwellflow.operators.running import RunningAggregate, with_running_aggregates

PERCENTILES = (50, 90, 99)


def stay_distribution(visits: DataFrame) -> DataFrame:
    """Count visits and devices by stay duration in minutes, rounded up.

    ``cumulative_share`` is the bounce rate that a threshold of that many minutes would give.
    """
    return length_distribution(visits, "stay_time").withColumnsRenamed(
        {"minutes": "stay_minutes", "num": "visit_num"}
    )


def daily_stay_percentiles(
    visits: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute nearest-rank percentiles of ``stay_time`` per UTC day, as columns ``p50`` and so on."""
    histogram = (
        filter_not_null(visits, "in_time", "stay_time")
        .groupBy(day_start("in_time").alias("day_start"), "stay_time")
        .agg(F.count("*").alias("equal_num"))
    )
    totals = histogram.groupBy("day_start").agg(F.sum("equal_num").alias("visit_num"))
    rank = F.col("shorter_num") + F.col("equal_num")
    return (
        with_running_aggregates(
            histogram,
            ["day_start"],
            "stay_time",
            shorter_num=RunningAggregate.sum("equal_num"),
        )
        .transform(join_back, totals, "day_start")
        .groupBy("day_start", "visit_num")
        .agg(
            *(
                F.min(
                    F.when(
                        rank * 100 >= F.col("visit_num") * percentile,
                        F.col("stay_time"),
                    )
                ).alias(f"p{percentile}")
                for percentile in percentiles
            )
        )
    )
