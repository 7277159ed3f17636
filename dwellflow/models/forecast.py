"""Week-ahead forecast of hourly arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, HOUR, WEEK, day_start, hour_of_day, weekday
from dwellflow.models.holdout import holdout_start
from dwellflow.operators.grid import Grid
from dwellflow.operators.tally import union_and_sum
from dwellflow.reports.periods import count_hourly_arrivals

_HALF_LIFE = 4 * WEEK
# Weight of the hour's all-days mean when blended with same-weekday history, where an undecayed day has weight 1.
_POOLED_WEIGHT = 0.5


def hourly_arrivals_forecast(visits: DataFrame, days: int = 7) -> DataFrame:
    """Return actual arrivals for each hour of the last ``days`` days, with a ``forecast`` based on earlier data."""
    cutoff = holdout_start(visits, days)
    horizon = Grid(cutoff or 0, 0 if cutoff is None else days * 24, HOUR)
    hourly_counts = count_hourly_arrivals(visits)
    return (
        forecast_arrivals(hourly_counts, horizon)
        .join(hourly_counts, "hour_start", "left")
        .select("hour_start", F.zeroifnull("visit_num").alias("visit_num"), "forecast")
    )


def forecast_arrivals(hourly_counts: DataFrame, horizon: Grid) -> DataFrame:
    """Return (hour_start, forecast) for each hour in ``horizon``, using earlier ``count_hourly_arrivals`` rows.

    The forecast is the exponentially weighted mean for the same hour and weekday, shrunk slightly towards
    that hour's mean over all days. Days with no visits are treated as missing data and excluded.
    """
    history = hourly_counts.filter(F.col("hour_start") < horizon.origin)
    day = day_start("hour_start")
    hour_spine = history.select(
        F.explode(F.sequence(day, day + DAY - 1, F.lit(HOUR))).alias("hour_start")
    )
    seasonal_keys = {
        "weekday": weekday("hour_start"),
        "hour_of_day": hour_of_day("hour_start"),
    }
    weight = F.pow(0.5, (horizon.origin - day) / _HALF_LIFE)
    by_weekday = (
        union_and_sum(
            ["hour_start"],
            history,
            hour_spine.filter(F.col("hour_start") < horizon.origin),
        )
        .withColumns(seasonal_keys)
        .groupBy(*seasonal_keys)
        .agg(
            F.sum(weight * F.col("visit_num")).alias("weighted_visits"),
            F.sum(weight).alias("weight"),
        )
    )
    weighted_mean = F.try_divide(F.sum("weighted_visits"), F.sum("weight"))
    pooled_means = by_weekday.groupBy("hour_of_day").agg(weighted_mean.alias("pooled"))
    weighted_visits = F.zeroifnull("weighted_visits") + _POOLED_WEIGHT * F.zeroifnull(
        "pooled"
    )
    forecast = weighted_visits / (F.zeroifnull("weight") + _POOLED_WEIGHT)
    return (
        horizon.starts(hourly_counts.sparkSession, "hour_start")
        .withColumns(seasonal_keys)
        .join(by_weekday, list(seasonal_keys), "left")
        .join(pooled_means, "hour_of_day", "left")
        .select("hour_start", forecast.alias("forecast"))
    )
