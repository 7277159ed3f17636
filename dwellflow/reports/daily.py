"""Daily KPIs: visits, bounces, deep visits, mean stay time, and new and returning devices.

Day buckets are aligned to the first arrival rather than midnight, and include both endpoints by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY
from dwellflow.functions.measures import daily_rates, stay_counters
from dwellflow.operators.grid import Grid, TimeRange
from dwellflow.operators.records import active_periods, filter_device_visits
from dwellflow.operators.running import cumulative_window
from dwellflow.operators.tally import union_and_sum
from dwellflow.rules import STAY_LIMITS, StayLimits


def daily_kpis(
    visits: DataFrame,
    step: int = DAY,
    limits: StayLimits = STAY_LIMITS,
    closed: bool = True,
    emit_empty: bool = False,
    span: TimeRange | None = None,
) -> DataFrame:
    """Return one row of KPIs per day with visits, or for every day in the span if ``emit_empty`` is set.

    ``customer_num`` counts visits, not devices. A device is new on the first day it has a visit of
    positive duration, and returning (``old_num``) on each later such day.
    """
    day_grid = Grid.covering(visits, "in_time", step, closed, span)
    partial_counts = [
        day_grid.assign(visits, "in_time").groupBy("time").agg(*stay_counters(limits)),
        _count_devices_by_day(visits, day_grid),
    ]
    if emit_empty:
        partial_counts.append(day_grid.starts(visits.sparkSession))
    return format_daily_report(union_and_sum(["time"], *partial_counts))


def format_daily_report(counters: DataFrame) -> DataFrame:
    """Derive the report's output columns from each day's stay counters, ``device_num`` and ``new_num``."""
    return counters.select(
        "time",
        *daily_rates(),
        "new_num",
        (F.col("device_num") - F.col("new_num")).alias("old_num"),
        F.col("visit_num").alias("customer_num"),
    )


def cumulative_devices(
    visits: DataFrame, step: int = DAY, closed: bool = True
) -> DataFrame:
    """Return each day's distinct device count and the cumulative distinct count through the end of that day."""
    day_grid = Grid.covering(visits, "in_time", step, closed)
    counts = union_and_sum(
        ["time"],
        _count_devices_by_day(visits, day_grid),
        day_grid.starts(visits.sparkSession),
    )
    return counts.select(
        "time",
        "device_num",
        F.sum("new_num").over(cumulative_window("time")).alias("total_num"),
    )


def count_daily_devices(active_days: DataFrame) -> DataFrame:
    """Return (time, device_num, new_num) for each day, given the output of ``active_periods``."""
    return (
        active_days.select(F.posexplode("periods").alias("earlier_days", "time"))
        .groupBy("time")
        .agg(
            F.count("*").alias("device_num"),
            F.count_if(F.col("earlier_days") == 0).alias("new_num"),
        )
    )


def _count_devices_by_day(visits: DataFrame, day_grid: Grid) -> DataFrame:
    return count_daily_devices(
        active_periods(
            day_grid.assign(filter_device_visits(visits), "in_time"), F.col("time")
        )
    )
