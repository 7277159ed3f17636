"""Filters and projections that select valid input rows for the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.operators.time_packs import PACK_SCHEMA, pack_sightings


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    for column in columns:
        rows = rows.filter(F.col(column).isNotNull())
    return rows


def sightings(detections: DataFrame) -> DataFrame:
    """Return detections with a non-null ``mac`` and ``time``."""
    return filter_not_null(detections, "mac", "time")


def pack_sightings_by_device(detections: DataFrame) -> DataFrame:
    """Encode sightings as time packs, partitioned by device and sorted by (mac, page).

    Packing deduplicates timestamps before the shuffle, so even a hot device shuffles at most
    two bytes per distinct second in each chunk of the log.
    """
    sightings_df = sightings(detections).select("mac", F.col("time").cast("long"))
    return (
        sightings_df.mapInArrow(pack_sightings, PACK_SCHEMA)
        .repartition("mac")
        .sortWithinPartitions("mac", "page")
    )


def arrivals(visits: DataFrame) -> DataFrame:
    """Return visit records with a non-null ``in_time``."""
    return filter_not_null(visits, "in_time")


def filter_device_visits(visits: DataFrame) -> DataFrame:
    """Return visits that qualify a device as a customer: non-null ``mac`` and ``in_time``, positive ``stay_time``."""
    return filter_not_null(visits, "mac", "in_time").filter(F.col("stay_time") > 0)


def deduplicate_device_visits(visits: DataFrame) -> DataFrame:
    """Apply ``filter_device_visits`` and deduplicate on (mac, in_time), keeping the longest stay."""
    return (
        filter_device_visits(visits)
        .groupBy("mac", "in_time")
        .agg(F.max("stay_time").alias("stay_time"))
    )


def visit_intervals(visits: DataFrame) -> DataFrame:
    """Return (mac, in_time, out_time) for visits that have a ``mac`` and last at least one second."""
    intervals = filter_not_null(visits, "mac").select("mac", "in_time", "out_time")
    return intervals.filter(F.col("out_time") > F.col("in_time"))


def active_periods(rows: DataFrame, period: Column) -> DataFrame:
    """Return (mac, periods) with each device's distinct calendar periods in ascending order.

    The sets are partially aggregated before the shuffle and bounded by the number of calendar periods,
    so a hot device costs no more than one that appears once in every period.
    """
    return rows.groupBy("mac").agg(F.sort_array(F.collect_set(period)).alias("periods"))


def is_valid_reading() -> Column:
    """Return whether a people-flow row is valid. A negative count indicates a counter fault."""
    return F.col("time").isNotNull() & F.col("num").isNotNull() & (F.col("num") >= 0)


def flow_lookup(people_flow: DataFrame) -> DataFrame:
    """Return (time, flow_num) with the minimum valid reading for each timestamp."""
    return (
        people_flow.filter(is_valid_reading())
        .groupBy("time")
        .agg(F.min("num").alias("flow_num"))
    )
