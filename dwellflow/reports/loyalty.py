"""Customer loyalty reports: visit frequency, retention and churn of devices.

Days and weeks are in UTC, and weeks start on Monday. Only visits with a known device and a positive
duration are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, WEEK, day_start, week_start, weekday
from dwellflow.functions.columns import integer_divide
from dwellflow.functions.measures import (
    STAY_COUNTERS,
    count_distinct_small,
    stay_counters,
    stay_rates,
)
from dwellflow.operators.grid import Grid
from dwellflow.operators.records import (
    active_periods,
    filter_device_visits,
    deduplicate_device_visits,
)
from dwellflow.operators.running import cumulative_window
from dwellflow.operators.tally import union_and_sum
from dwellflow.rules import STAY_LIMITS, StayLimits


def device_visit_profile(
    visits: DataFrame, limits: StayLimits = STAY_LIMITS
) -> DataFrame:
    """Compute recency, frequency and total stay per device. ``idle_days`` is as of the last day in the data."""
    last_day = filter_device_visits(visits).agg(day_start(F.max("in_time"))).scalar()
    return (
        deduplicate_device_visits(visits)
        .groupBy("mac")
        .agg(
            F.min("in_time").alias("first_in"),
            F.max("in_time").alias("last_in"),
            F.size(F.collect_set(day_start("in_time"))).cast("long").alias("day_num"),
            F.sum("stay_time").alias("total_stay"),
            *stay_counters(limits),
        )
        .select(
            "mac",
            "first_in",
            "last_in",
            "visit_num",
            "day_num",
            "jump_num",
            "deep_num",
            "total_stay",
        )
        .withColumn("idle_days", integer_divide(last_day - day_start("last_in"), DAY))
    )


def return_gaps(visits: DataFrame) -> DataFrame:
    """Count returns and distinct devices by ``gap_days``, the gap between a device's consecutive visit days."""
    days = F.col("periods")
    gaps = F.transform(
        F.slice(days, 2, F.size(days)),
        lambda day, prev_index: integer_divide(day - days[prev_index], DAY),
    )
    is_first_occurrence = (
        F.array_position("gaps", F.col("gap_days")) == F.col("position") + 1
    )
    return (
        _get_visit_periods(visits, day_start("in_time"))
        .filter(F.size(days) > 1)
        .select(gaps.alias("gaps"))
        .select("gaps", F.posexplode("gaps").alias("position", "gap_days"))
        .groupBy("gap_days")
        .agg(
            F.count("*").alias("return_num"),
            F.count_if(is_first_occurrence).alias("device_num"),
        )
    )


def first_versus_repeat_visits(
    visits: DataFrame, limits: StayLimits = STAY_LIMITS
) -> DataFrame:
    """Compute weekly rates and mean stay separately for first visits and repeat visits.

    Repeat visits are computed as all visits minus first visits, which avoids joining visits to devices.
    """

    def aggregate_weekly(df: DataFrame, is_first: bool) -> DataFrame:
        counters = df.groupBy(week_start("in_time").alias("week_start")).agg(
            *stay_counters(limits)
        )
        return counters.withColumn("is_first", F.lit(is_first))

    distinct_visits = deduplicate_device_visits(visits)
    first_visits = distinct_visits.groupBy("mac").agg(
        F.min("in_time").alias("in_time"),
        F.min_by("stay_time", "in_time").alias("stay_time"),
    )
    negated_first_counters = aggregate_weekly(first_visits, False).withColumns(
        {name: -F.col(name) for name in STAY_COUNTERS}
    )
    return (
        union_and_sum(
            ["week_start", "is_first"],
            aggregate_weekly(first_visits, True),
            aggregate_weekly(distinct_visits, False),
            negated_first_counters,
        )
        .filter(F.col("visit_num") > 0)
        .select("week_start", "is_first", "visit_num", *stay_rates())
    )


def weekly_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new devices, from its first week to the last week in the data."""
    last_week = filter_device_visits(visits).agg(week_start(F.max("in_time"))).scalar()
    active_counts = (
        _get_visit_periods(visits, week_start("in_time"))
        .select(
            F.element_at("periods", 1).alias("cohort_week"),
            F.explode("periods").alias("week"),
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_num"))
    )
    cohorts = (
        active_counts.groupBy("cohort_week")
        .agg(F.max("active_num").alias("cohort_num"))
        .withColumn("last_week", last_week)
        .withColumn(
            "week", F.explode(F.sequence("cohort_week", "last_week", F.lit(WEEK)))
        )
        .drop("last_week")
    )
    return union_and_sum(["cohort_week", "week"], cohorts, active_counts).select(
        "cohort_week",
        integer_divide(F.col("week") - F.col("cohort_week"), WEEK).alias("weeks_later"),
        "cohort_num",
        "active_num",
        (F.col("active_num") / F.col("cohort_num")).alias("retention"),
    )


def weekly_device_lifecycle(visits: DataFrame) -> DataFrame:
    """Count the devices per week that are new, retained from the previous week, reactivated, and churned."""
    weeks = Grid.covering(filter_device_visits(visits), week_start("in_time"), WEEK)
    activity_gap = F.col("week_start") - F.get("periods", F.col("position") - 1)
    active_counts = (
        _get_visit_periods(visits, week_start("in_time"))
        .select("periods", F.posexplode("periods").alias("position", "week_start"))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_num"),
            F.count_if(activity_gap.isNull()).alias("new_num"),
            F.count_if(activity_gap == WEEK).alias("retained_num"),
            F.count_if(activity_gap > WEEK).alias("revived_num"),
        )
    )
    active_last_week = F.lag("active_num", default=0).over(Window.orderBy("week_start"))
    return (
        union_and_sum(
            ["week_start"],
            active_counts,
            weeks.starts(visits.sparkSession, "week_start"),
        )
        .withColumn("lapsed_num", active_last_week - F.col("retained_num"))
        .drop("active_num")
    )


def weekly_top_devices(visits: DataFrame, places: int = 20) -> DataFrame:
    """Return each week's top devices, ranked by days visited, then visit count, then MAC address.

    Spark limits each task's rows to the top ``places`` per week before shuffling by week.
    """
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("day_num"), F.desc("visit_num"), "mac"
    )
    return (
        deduplicate_device_visits(visits)
        .groupBy(week_start("in_time").alias("week_start"), "mac")
        .agg(
            count_distinct_small(weekday("in_time")).alias("day_num"),
            F.count("*").alias("visit_num"),
            F.sum("stay_time").alias("total_stay"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("week_start", "place", "mac", "day_num", "visit_num", "total_stay")
    )


def return_curve(visits: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of devices that return on a later day within ``wait_days``.

    Devices that have not returned are right-censored at the last day in the data.
    """
    last_day = filter_device_visits(visits).agg(day_start(F.max("in_time"))).scalar()
    first_day = F.get("periods", 0)
    second_day = F.get("periods", 1)
    wait_counts = (
        _get_visit_periods(visits, day_start("in_time"))
        .withColumn(
            "wait_days",
            integer_divide(F.coalesce(second_day, last_day) - first_day, DAY),
        )
        .filter(F.col("wait_days") > 0)
        .groupBy("wait_days")
        .agg(F.count("*").alias("ending_num"), F.count(second_day).alias("return_num"))
    )
    wait_window = Window.orderBy("wait_days")
    at_risk_count = F.sum("ending_num").over(
        wait_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    days_since_previous = F.sequence(
        F.lag("wait_days", default=0).over(wait_window) + 1, "wait_days"
    )
    survival_probability = F.product(
        1 - F.col("return_num") / F.col("waiting_num")
    ).over(cumulative_window("wait_days"))
    return (
        wait_counts.withColumns(
            {"waiting_num": at_risk_count, "days": days_since_previous}
        )
        .withColumn("day", F.explode("days"))
        .select(
            F.col("day").alias("wait_days"),
            "waiting_num",
            F.when(F.col("day") == F.col("wait_days"), F.col("return_num"))
            .otherwise(0)
            .alias("return_num"),
        )
        .withColumn("returned_share", 1 - survival_probability)
    )


def _get_visit_periods(visits: DataFrame, period: Column) -> DataFrame:
    return active_periods(filter_device_visits(visits), period)
