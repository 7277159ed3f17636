"""Reports by UTC calendar period. A period includes its start and excludes its end."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    day_start,
    hour_of_day,
    hour_start,
    month_start,
    week_start,
    weekday,
)
from dwellflow.functions.columns import total
from dwellflow.functions.measures import (
    STAY_COUNTERS,
    daily_rates,
    mean_stay,
    rounded_ratio,
    stay_counters,
)
from dwellflow.operators.grid import Grid
from dwellflow.operators.joins import broadcast_if_small
from dwellflow.operators.records import (
    active_periods,
    arrivals,
    filter_device_visits,
    filter_not_null,
)
from dwellflow.operators.tally import union_and_sum
from dwellflow.rules import STAY_LIMITS, StayLimits

GRAINS = {
    "hour": hour_start,
    "day": day_start,
    "week": week_start,
    "month": month_start,
}
TRAILING_SPANS = (1, 7, 28)
# Inclusive (min, max) range of days since a device's latest visit.
ACTIVITY_LEVELS = {
    "active": (0, 6),
    "cooling": (7, 13),
    "fading": (14, 27),
    "dormant": (28, math.inf),
}


def calendar_kpi_rollup(
    visits: DataFrame, limits: StayLimits = STAY_LIMITS
) -> DataFrame:
    """Roll up visits, bounces, stays and distinct devices by hour, day, week and month."""
    hourly = _aggregate_hourly_counters(visits, limits).withColumn(
        "periods", F.array("hour_start")
    )
    device_periods = _explode_grains(
        active_periods(filter_device_visits(visits), hour_start("in_time"))
    )
    group_keys = ["grain", "period_start"]
    return union_and_sum(
        group_keys,
        _explode_grains(hourly, *STAY_COUNTERS),
        device_periods.groupBy(*group_keys).agg(F.count("*").alias("device_num")),
    ).select(
        *group_keys, "visit_num", "jump_num", "deep_num", mean_stay(), "device_num"
    )


def trailing_period_kpis(
    visits: DataFrame, spans: Sequence[int] = TRAILING_SPANS
) -> DataFrame:
    """Count visits, exact distinct devices and previous-window visits for trailing windows of ``spans`` days.

    A device is counted once per window, on its last visit day within it. Each visit day therefore contributes
    until it leaves the window or the device visits again, which avoids building a distinct set per window.
    """
    days = Grid.covering(visits, day_start("in_time"), DAY)
    day = F.col("day_start")
    span_seconds = F.col("span_days").cast("long") * DAY

    def explode_spans(df: DataFrame) -> DataFrame:
        return df.withColumn("span_days", F.explode(F.lit(list(spans))))

    def explode_day_range(
        df: DataFrame, start: Column, end: Column, count_col: Column | str
    ) -> DataFrame:
        as_of = F.explode(F.sequence(start, end - DAY, F.lit(DAY)))
        return explode_spans(df).select(
            as_of.alias("day_start"), "span_days", count_col
        )

    daily = (
        arrivals(visits)
        .groupBy(day_start("in_time").alias("day_start"))
        .agg(F.count("*").alias("visit_num"))
    )
    return union_and_sum(
        ["day_start", "span_days"],
        explode_spans(days.starts(visits.sparkSession, "day_start")),
        explode_day_range(daily, day, day + span_seconds, "visit_num"),
        explode_day_range(
            _count_by_next_visit_day(visits),
            day,
            F.least("comes_again", day + span_seconds),
            "device_num",
        ),
        explode_day_range(
            daily,
            day + span_seconds,
            day + 2 * span_seconds,
            F.col("visit_num").alias("previous_visit_num"),
        ),
    ).filter(day <= days.last_start)


def daily_activity_levels(visits: DataFrame) -> DataFrame:
    """For each day, segment all devices that have visited so far by the days since their latest visit.

    There is one column per entry in ``ACTIVITY_LEVELS``, and the columns sum to the total customer base.
    """
    days = Grid.covering(filter_device_visits(visits), day_start("in_time"), DAY)
    last_idle_day = F.coalesce(F.col("comes_again") - DAY, F.lit(days.last_start))
    idle_days = F.col("idle_days")
    level_counts = (
        total(F.when(idle_days.between(min_days, max_days), F.col("device_num"))).alias(
            f"{level}_num"
        )
        for level, (min_days, max_days) in ACTIVITY_LEVELS.items()
    )
    exploded_days = F.posexplode(
        F.sequence("day_start", last_idle_day, F.lit(DAY))
    ).alias("idle_days", "day_start")
    return (
        _count_by_next_visit_day(visits)
        .select(exploded_days, "device_num")
        .groupBy("day_start")
        .agg(*level_counts)
    )


def weekday_hour_profile(
    visits: DataFrame, limits: StayLimits = STAY_LIMITS
) -> DataFrame:
    """Aggregate visits by weekday and hour. ``avg_visit_num`` averages over that weekday's dates with any visit."""
    hourly = _aggregate_hourly_counters(visits, limits).withColumns(
        {"weekday": weekday("hour_start"), "hour_of_day": hour_of_day("hour_start")}
    )
    date_counts = hourly.groupBy("weekday").agg(
        F.count_distinct(day_start("hour_start")).alias("date_num")
    )
    return (
        union_and_sum(["weekday", "hour_of_day"], hourly.drop("hour_start"))
        .join(date_counts, "weekday")
        .select(
            "weekday",
            "hour_of_day",
            "visit_num",
            (F.col("visit_num") / F.col("date_num")).alias("avg_visit_num"),
            rounded_ratio("jump_num", "visit_num").alias("jump_rate"),
            mean_stay(),
        )
    )


def unusual_hours(visits: DataFrame, tolerance: float = 5) -> DataFrame:
    """Flag hours more than ``tolerance`` median absolute deviations from the median for that hour of the week."""
    hours = Grid.covering(visits, hour_start("in_time"), HOUR).starts(
        visits.sparkSession, "hour_start"
    )
    hour_of_week_window = Window.partitionBy(F.pmod("hour_start", F.lit(WEEK)))
    deviation = F.abs(F.col("visit_num") - F.col("usual_num"))
    return (
        union_and_sum(["hour_start"], hours, count_hourly_arrivals(visits))
        .withColumn("usual_num", F.median("visit_num").over(hour_of_week_window))
        .withColumn("spread", F.median(deviation).over(hour_of_week_window))
        .withColumn(
            "is_unusual", deviation > tolerance * F.greatest("spread", F.lit(1.0))
        )
    )


def count_hourly_arrivals(visits: DataFrame) -> DataFrame:
    """Return (hour_start, visit_num) for each clock hour with arrivals."""
    return (
        arrivals(visits)
        .groupBy(hour_start("in_time").alias("hour_start"))
        .agg(F.count("*").alias("visit_num"))
    )


def daily_kpis_without_residents(
    visits: DataFrame,
    min_stay: int = 4 * HOUR,
    min_days: int = 5,
    limits: StayLimits = STAY_LIMITS,
) -> DataFrame:
    """Compute daily KPIs, excluding devices that stayed at least ``min_stay`` on ``min_days`` or more days."""
    residents = (
        filter_not_null(visits, "mac", "in_time")
        .filter(F.col("stay_time") >= min_stay)
        .transform(active_periods, day_start("in_time"))
        .filter(F.size("periods") >= min_days)
        .select("mac", F.lit(True).alias("is_resident"))
    )
    is_resident = F.col("is_resident").isNotNull()
    counters = (
        arrivals(visits)
        .join(broadcast_if_small(residents), "mac", "left")
        .groupBy(day_start("in_time").alias("day_start"), "is_resident")
        .agg(*stay_counters(limits))
        .select(
            "day_start",
            F.when(is_resident, F.col("visit_num")).alias("resident_num"),
            *(F.when(~is_resident, F.col(name)).alias(name) for name in STAY_COUNTERS),
        )
    )
    return union_and_sum(["day_start"], counters).select(
        "day_start",
        "resident_num",
        F.col("visit_num").alias("customer_num"),
        *daily_rates(),
    )


def _count_by_next_visit_day(visits: DataFrame) -> DataFrame:
    """Count each day's devices by next visit day (null if none), as (day_start, comes_again, device_num)."""
    return (
        active_periods(filter_device_visits(visits), day_start("in_time"))
        .select("periods", F.posexplode("periods").alias("position", "day_start"))
        .groupBy(
            "day_start", F.get("periods", F.col("position") + 1).alias("comes_again")
        )
        .agg(F.count("*").alias("device_num"))
    )


def _aggregate_hourly_counters(visits: DataFrame, limits: StayLimits) -> DataFrame:
    return (
        arrivals(visits)
        .groupBy(hour_start("in_time").alias("hour_start"))
        .agg(*stay_counters(limits))
    )


def _explode_grains(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the hours in each row's ``periods`` into one row per distinct (grain, period_start)."""
    grains = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.array_distinct(F.transform("periods", truncate_fn)).alias("starts"),
        )
        for grain, truncate_fn in GRAINS.items()
    ]
    by_grain = df.select(F.inline(F.array(*grains)), *passthrough_cols)
    return by_grain.select(
        "grain", F.explode("starts").alias("period_start"), *passthrough_cols
    )
