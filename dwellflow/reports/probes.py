"""Radio probe health reports derived from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import day_start, hour_of_day
from dwellflow.functions.columns import integer_divide
from dwellflow.functions.measures import count_distinct_small
from dwellflow.operators.records import sightings

# A timestamp before September 2001 indicates an unset clock. That date in epoch milliseconds is more
# than 30,000 years in the future when read as seconds, so the two units cannot be confused.
MIN_VALID_EPOCH_SECONDS = 10**9
MIN_VALID_EPOCH_MILLIS = 1000 * MIN_VALID_EPOCH_SECONDS


def probe_activity(detections: DataFrame) -> DataFrame:
    """Compute sightings, distinct devices, active clock hours and mean RSSI per ``probe`` and UTC day.

    A failed, obstructed or relocated probe shows up as a deviation from its other days. Sightings
    without a probe are grouped under null.
    """
    return (
        sightings(detections)
        .groupBy("probe", day_start("time").alias("day_start"))
        .agg(
            F.count("*").alias("sighting_num"),
            F.count_distinct("mac").alias("device_num"),
            count_distinct_small(hour_of_day("time")).alias("hour_num"),
            F.avg("rssi").alias("avg_rssi"),
        )
    )


def clock_faults(detections: DataFrame, source_col: str = "file_name") -> DataFrame:
    """Count unset-clock and millisecond timestamps per ``source_col``, and report the range of the valid ones.

    Report buckets are aligned to the earliest visit, so a single unset clock shifts all of them.
    """
    time = F.col("time")
    is_unset = time < MIN_VALID_EPOCH_SECONDS
    is_millis = time >= MIN_VALID_EPOCH_MILLIS
    valid_time = F.when(~is_unset & ~is_millis, time)
    return (
        sightings(detections)
        .groupBy(source_col)
        .agg(
            F.count("*").alias("sighting_num"),
            F.count_if(is_unset).alias("unset_num"),
            F.count_if(is_millis).alias("millisecond_num"),
            F.min(valid_time).alias("first_time"),
            F.max(valid_time).alias("last_time"),
        )
    )


def repair_timestamps(detections: DataFrame) -> DataFrame:
    """Convert millisecond timestamps to seconds and set ``time`` to null where the clock was unset."""
    time = F.col("time")
    repaired = F.when(time >= MIN_VALID_EPOCH_MILLIS, integer_divide(time, 1000)).when(
        time >= MIN_VALID_EPOCH_SECONDS, time
    )
    return detections.withColumn("time", repaired)
