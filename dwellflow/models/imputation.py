"""Impute people flow for minutes with no counter reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dwellflow.functions.clock import (
    DAY,
    MINUTE,
    day_start,
    floor_to,
    hour_start,
    is_weekend,
)
from dwellflow.models.regression import fit_linear
from dwellflow.operators.grid import Grid
from dwellflow.operators.records import flow_lookup, filter_not_null
from dwellflow.operators.tally import union_and_sum
from dwellflow.reports.traffic import count_per_bucket
from dwellflow.sources.scratch import materialize

# Pseudo-count added to a period's observed and baseline flow so that a few readings cannot skew their ratio.
_PRIOR_FLOW_COUNT = 20
_FEATURES = ("usual", "at_day_level", "at_hour_level", "visit_num", "hour_visits")


def people_flow_imputation(
    visits: DataFrame, people_flow: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return each minute of the come-in report with its arrivals, flow reading (if any) and flow ``estimate``.

    The estimate is a linear regression on the baseline flow for that time of day, the baseline scaled to
    the other readings in the same day and in the same hour, and the arrivals. Readings from ``held_out``
    minutes are excluded from both features and training, so they give an out-of-sample error.
    """
    minute_grid = Grid.covering(visits, "in_time", MINUTE)
    arrivals = count_per_bucket(visits, "in_time", minute_grid).withColumnRenamed(
        "num", "visit_num"
    )
    is_held_out = floor_to(
        "time", hold_out_every * MINUTE, minute_grid.origin
    ) == F.col("time")
    features_df = materialize(
        union_and_sum(["time"], minute_grid.starts(visits.sparkSession), arrivals)
        .join(flow_lookup(people_flow), "time", "left")
        .withColumns(
            {
                "held_out": is_held_out,
                "reading": F.when(~is_held_out, F.col("flow_num").cast("double")),
            }
        )
        .transform(_with_features)
    )
    prediction = fit_linear(
        filter_not_null(features_df, "reading"),
        [F.col(name) for name in _FEATURES],
        F.col("reading"),
    )
    estimate = F.greatest(prediction, F.lit(0.0))
    return features_df.select(
        "time", "visit_num", "flow_num", "held_out", estimate.alias("estimate")
    )


def _with_features(minutes: DataFrame) -> DataFrame:
    quarter_hour_window = Window.partitionBy(
        is_weekend("time"), floor_to(F.pmod("time", F.lit(DAY)), 15 * MINUTE)
    )
    day_window = Window.partitionBy("day")
    hour_window = Window.partitionBy("day", "hour")
    baseline = F.try_divide(
        _leave_one_out_sum(F.col("reading"), quarter_hour_window),
        _leave_one_out_sum(F.lit(1), quarter_hour_window),
    )
    baseline_df = minutes.withColumns(
        {
            "usual": F.zeroifnull(baseline),
            "day": day_start("time"),
            "hour": hour_start("time"),
        }
    )
    return baseline_df.withColumns(
        {
            "at_day_level": F.col("usual") * _relative_flow_level(day_window),
            "at_hour_level": F.col("usual") * _relative_flow_level(hour_window),
            "hour_visits": F.avg("visit_num").over(hour_window),
        }
    )


def _leave_one_out_sum(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the rows in ``window`` that have a reading, excluding the current row."""
    masked_value = F.when(F.col("reading").isNotNull(), value).otherwise(0)
    return F.sum(masked_value).over(window) - masked_value


def _relative_flow_level(window: WindowSpec) -> Column:
    return (_leave_one_out_sum(F.col("reading"), window) + _PRIOR_FLOW_COUNT) / (
        _leave_one_out_sum(F.col("usual"), window) + _PRIOR_FLOW_COUNT
    )
