"""Device-level reports built from the sighting log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.addresses import device_sample_hash, standard_mac
from dwellflow.functions.clock import day_start, hour_of_day
from dwellflow.functions.measures import count_distinct_small
from dwellflow.operators.histogram import length_distribution
from dwellflow.operators.history import (
    build_history_with_counts,
    with_following_aggregates,
)
from dwellflow.operators.joins import join_back
from dwellflow.operators.records import (
    pack_sightings_by_device,
    sightings,
    filter_not_null,
)
from dwellflow.operators.running import RunningAggregate
from dwellflow.operators.time_packs import SUMMARY_SCHEMA, summarise_devices
from dwellflow.sources.scratch import materialize


def device_timeline(detections: DataFrame) -> DataFrame:
    """Return (mac, day_start, times) with each device's sorted, distinct sighting times per UTC day."""
    return _group_by_device_day(detections).select("mac", "day_start", "times")


def device_directory(detections: DataFrame) -> DataFrame:
    """Return each device's first and last sighting time and its sighting count."""
    devices = pack_sightings_by_device(detections).mapInArrow(
        summarise_devices, SUMMARY_SCHEMA
    )
    return devices.withColumn("once_seen", F.col("first_time") == F.col("last_time"))


def next_detection(detections: DataFrame) -> DataFrame:
    """Return the device's next sighting time for each distinct sighting, or null for its last one."""
    device_days = device_timeline(detections)
    next_day_first_time = F.lead(F.element_at("times", 1)).over(
        Window.partitionBy("mac").orderBy("day_start")
    )
    next_day_times = filter_not_null(
        device_days.select("mac", "day_start", next_day_first_time.alias("resumes_at")),
        "resumes_at",
    )
    next_time = F.coalesce(F.get("times", F.col("position") + 1), "resumes_at")
    return (
        device_days.join(next_day_times, ["mac", "day_start"], "left")
        .select("*", F.posexplode_outer("times").alias("position", "time"))
        .select(
            "mac",
            "time",
            next_time.alias("next_time"),
            (next_time - F.col("time")).alias("gap"),
        )
    )


def sighting_gaps(detections: DataFrame) -> DataFrame:
    """Return the distribution of gaps between a device's consecutive sightings, in minutes rounded up.

    ``cumulative_share`` is the fraction of gaps that can never end a visit with a slot of that length.
    """
    gaps = length_distribution(next_detection(detections), "gap")
    return gaps.withColumnsRenamed({"minutes": "gap_minutes", "num": "gap_num"})


def remaining_detections(detections: DataFrame) -> DataFrame:
    """For each distinct sighting, count its rows and the device's rows with strictly later timestamps."""
    second_counts, day_counts = build_history_with_counts(
        sightings(detections), "time", "sighting_num"
    )
    return with_following_aggregates(
        second_counts,
        "time",
        day_counts,
        later_num=RunningAggregate.sum("sighting_num"),
    ).drop("block")


def resident_devices(
    detections: DataFrame, min_hours: int = 5, min_days: int = 5
) -> DataFrame:
    """Find staff and equipment: devices seen in at least ``min_hours`` clock hours on ``min_days`` or more days."""
    valid_sightings = sightings(detections)
    total_sightings = valid_sightings.agg(F.count("*")).scalar()
    return (
        valid_sightings.groupBy("mac", day_start("time"))
        .agg(
            F.count("*").alias("sighting_num"),
            count_distinct_small(hour_of_day("time")).alias("hour_num"),
        )
        .groupBy("mac")
        .agg(
            F.count_if(F.col("hour_num") >= min_hours).alias("long_day_num"),
            F.count("*").alias("day_num"),
            F.sum("sighting_num").alias("sighting_num"),
        )
        .filter(F.col("long_day_num") >= min_days)
        .withColumn("sighting_share", F.col("sighting_num") / total_sightings)
    )


def mac_spellings(detections: DataFrame) -> DataFrame:
    """Return each raw MAC address, its normalized form, and the number of variants sharing that form."""
    counts = (
        filter_not_null(detections, "mac")
        .groupBy("mac")
        .agg(F.count("*").alias("row_count"))
    )
    normalized = materialize(counts.withColumn("standard_mac", standard_mac("mac")))
    # Fall back to the raw value for invalid addresses to avoid skew on a single null key.
    variants = normalized.withColumn("device", F.coalesce("standard_mac", "mac"))
    multi_variant_devices = (
        variants.groupBy("device").count().filter(F.col("count") > 1)
    )
    variant_count = F.when(
        F.col("standard_mac").isNotNull(), F.coalesce("count", F.lit(1))
    )
    return join_back(variants, multi_variant_devices, "device", "left").select(
        "mac", "standard_mac", "row_count", variant_count.alias("spelling_num")
    )


def sample_devices(
    detections: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all sightings for about ``fraction`` of the devices. A seed selects the same devices in any log."""
    return sightings(detections).filter(device_sample_hash("mac", seed) < fraction)


def summarize_sightings(detections: DataFrame) -> DataFrame:
    """Return (mac, sighting_num, first_time, last_time) for each device."""
    return (
        sightings(detections)
        .groupBy("mac")
        .agg(
            F.count("*").alias("sighting_num"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def _group_by_device_day(detections: DataFrame) -> DataFrame:
    """Collect times per device and day. Each set holds at most 86,400 values and is deduplicated before the shuffle."""
    return (
        sightings(detections)
        .groupBy("mac", day_start("time").alias("day_start"))
        .agg(
            F.sort_array(F.collect_set("time")).alias("times"),
            F.count("*").alias("sighting_num"),
        )
    )
