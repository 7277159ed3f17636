"""Exact duration histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import MINUTE
from dwellflow.functions.columns import total, integer_divide
from dwellflow.operators.records import filter_not_null
from dwellflow.operators.running import RunningAggregate, with_running_aggregates
from dwellflow.sources.scratch import materialize_with_metrics


def length_distribution(df: DataFrame, seconds_col: str) -> DataFrame:
    """Return a histogram of ``seconds_col``, rounded up to whole minutes with a lower bound of 0.

    Output columns: (minutes, num, device_num, cumulative_share).
    """
    duration = F.col(seconds_col)
    minutes = F.when(duration > 0, integer_divide(duration - 1, MINUTE) + 1).otherwise(
        0
    )
    histogram, metrics = materialize_with_metrics(
        filter_not_null(df, seconds_col)
        .groupBy(minutes.alias("minutes"))
        .agg(F.count("*").alias("num"), F.count_distinct("mac").alias("device_num")),
        row_num=total("num"),
    )
    cumulative_share = (F.col("shorter_num") + F.col("num")) / metrics["row_num"]
    return with_running_aggregates(
        histogram, [], "minutes", shorter_num=RunningAggregate.sum("num")
    ).select(*histogram.columns, cumulative_share.alias("cumulative_share"))
