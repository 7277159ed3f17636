"""Device and visit queries over the archived sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellflow.operators.visits import extract_visits, extract_visits_with_open
from dwellflow.plans import derived
from dwellflow.reports import devices, entries
from dwellflow.sources.archive import read_table
from dwellflow.sources.scratch import ScratchFolder


def device_directory(spark: SparkSession, archive: str) -> DataFrame:
    """Return each device with its first and last sighting times."""
    return devices.device_directory(read_table(spark, archive, "detections"))


def device_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Return the sorted sighting times per device and day."""
    return devices.device_timeline(read_table(spark, archive, "detections"))


def next_detection(spark: SparkSession, archive: str) -> DataFrame:
    """Return each sighting with the time of the same device's next sighting."""
    return devices.next_detection(read_table(spark, archive, "detections"))


def sighting_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distribution of gaps between a device's sightings, which the slot length must cover."""
    return devices.sighting_gaps(read_table(spark, archive, "detections"))


def remaining_detections(spark: SparkSession, archive: str) -> DataFrame:
    """Return each sighting with the number of later sightings of the same device."""
    return devices.remaining_detections(read_table(spark, archive, "detections"))


def resident_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Find devices detected for many hours on many days, such as staff phones and fixed equipment."""
    return devices.resident_devices(read_table(spark, archive, "detections"))


def sample_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Sample 10% of the devices and write their complete histories."""
    return derived.sample_devices_job(
        read_table(spark, archive, "detections"), ScratchFolder(spark, "output").uri
    )


def finished_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Extract finished visits from the typed sightings table."""
    return extract_visits(read_table(spark, archive, "detections"))


def visits_with_open(spark: SparkSession, archive: str) -> DataFrame:
    """Extract visits, including each device's last (open) visit."""
    return extract_visits_with_open(read_table(spark, archive, "detections"))


def measured_come_in_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Return arrivals per minute divided by the number of devices detected in that minute."""
    return entries.measured_come_in_rate(read_table(spark, archive, "detections"))


def slot_sensitivity(spark: SparkSession, archive: str) -> DataFrame:
    """Compare visit counts, bounces and stay times across visit extraction slot lengths."""
    return entries.slot_sensitivity(read_table(spark, archive, "detections"))


def daily_entry_funnel(spark: SparkSession, archive: str) -> DataFrame:
    """Count devices per day at each funnel stage: detected, entered, stayed and deep visit."""
    return entries.daily_entry_funnel(read_table(spark, archive, "detections"))


def new_returning_with_history(spark: SparkSession, archive: str) -> DataFrame:
    """Count new and returning devices in the current log, using all archived visits as history."""
    detections = read_table(spark, archive, "detections")
    visits = read_table(spark, archive, "visits")
    return entries.new_returning_with_history(detections, visits)
