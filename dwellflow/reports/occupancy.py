"""Occupancy reports. A device is present during the half-open interval [in_time, out_time)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import MINUTE, ceil_to, day_start
from dwellflow.functions.measures import stay_counters, stay_rates
from dwellflow.operators.intervals import merge_intervals, count_concurrent_devices
from dwellflow.operators.presence import build_bucket_masks, count_devices_per_bucket
from dwellflow.operators.records import arrivals, visit_intervals
from dwellflow.operators.tally import union_and_sum
from dwellflow.rules import STAY_LIMITS, StayLimits


def occupancy_by_minute(visits: DataFrame) -> DataFrame:
    """Return (time, device_num) for each minute boundary with at least one device present."""
    aligned_visits = visits.withColumns(
        {name: ceil_to(name, MINUTE) for name in ("in_time", "out_time")}
    )
    masks = build_bucket_masks(
        visit_intervals(aligned_visits),
        F.col("in_time"),
        MINUTE,
        device_num=F.col("out_time") - MINUTE,
    )
    return count_devices_per_bucket(masks, MINUTE)


def daily_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Return the peak occupancy, the time it was first reached, and total device-seconds per UTC day."""
    return (
        count_concurrent_devices(visit_intervals(visits))
        .groupBy(day_start("since").alias("day_start"))
        .agg(
            F.max("device_num").alias("peak_num"),
            F.min_by("since", F.struct(-F.col("device_num"), "since")).alias(
                "peak_time"
            ),
            F.sum(F.col("device_num") * (F.col("until") - F.col("since"))).alias(
                "device_seconds"
            ),
        )
    )


def stay_by_crowding(visits: DataFrame, limits: StayLimits = STAY_LIMITS) -> DataFrame:
    """Compute rates and mean stay by occupancy on arrival, to show whether crowding shortens visits.

    ``device_num`` is the occupancy at the last minute boundary before the visit started.
    """
    previous_minute = ceil_to("in_time", MINUTE) - MINUTE
    arrival_counters = (
        arrivals(visits)
        .groupBy(previous_minute.alias("time"))
        .agg(*stay_counters(limits))
    )
    minute_counters = union_and_sum(
        ["time"], arrival_counters, occupancy_by_minute(visits)
    ).filter(F.col("visit_num") > 0)
    return union_and_sum(["device_num"], minute_counters.drop("time")).select(
        "device_num", "visit_num", *stay_rates()
    )


def merge_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Merge visits into one record per continuous stay, with the number of records merged."""
    stay_time = F.col("out_time") - F.col("in_time")
    return merge_intervals(visit_intervals(visits)).select(
        "mac", "in_time", "out_time", stay_time.alias("stay_time"), "row_count"
    )
