"""Predict which known devices will return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, day_start
from dwellflow.models.holdout import holdout_start
from dwellflow.models.regression import fit_logistic
from dwellflow.operators.records import filter_device_visits, deduplicate_device_visits
from dwellflow.sources.scratch import materialize


def return_prediction(visits: DataFrame, days: int = 14) -> DataFrame:
    """Predict the ``probability`` that each device seen before the last ``days`` days returns during them.

    The model is a logistic regression on recency and frequency. Its training features and labels are shifted
    back one period, so the holdout period never leaks into training; ``returned`` is the actual holdout outcome.
    """
    period = days * DAY
    cutoff = holdout_start(filter_device_visits(visits), days) or 0
    is_before_cutoff = F.col("in_time") < cutoff
    devices = materialize(
        deduplicate_device_visits(visits)
        .groupBy("mac")
        .agg(
            F.count_if(is_before_cutoff).alias("visit_num"),
            F.bool_or(~is_before_cutoff).alias("returned"),
            F.collect_set(F.when(is_before_cutoff, day_start("in_time"))).alias("days"),
        )
        .filter(F.col("visit_num") > 0)
    )
    train_df = _device_features_as_of(devices, cutoff - period, days)
    probability = fit_logistic(
        train_df, _features(), F.array_max("days") >= cutoff - period
    )
    return _device_features_as_of(devices, cutoff, days).select(
        "mac", "visit_num", "returned", probability.alias("probability")
    )


def _device_features_as_of(
    devices: DataFrame, as_of_time: int, lookback_days: int
) -> DataFrame:
    """Return the devices seen before ``as_of_time``, with point-in-time recency and frequency features."""
    ages = F.filter(
        F.transform("days", lambda day: (as_of_time - day) / DAY), lambda age: age > 0
    )
    return (
        devices.filter(F.array_min("days") < as_of_time)
        .withColumn("ages", ages)
        .withColumns(
            {
                "days_away": F.array_min("ages"),
                "days_known": F.array_max("ages"),
                "day_num": F.size("ages"),
                "recent_day_num": F.size(
                    F.filter("ages", lambda age: age <= lookback_days)
                ),
            }
        )
    )


def _features() -> list[Column]:
    is_repeat_visitor = (F.col("day_num") > 1).cast("int")
    # Round to keep cardinality low, so that training examples still aggregate when the history is long.
    recency, tenure, frequency, recent_frequency = (
        F.round(F.log1p(name), 1)
        for name in ("days_away", "days_known", "day_num", "recent_day_num")
    )
    return [
        recency,
        tenure,
        frequency,
        recent_frequency,
        is_repeat_visitor,
        is_repeat_visitor * recency,
    ]
