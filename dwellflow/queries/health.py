"""Volume and data quality checks for the archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellflow.plans import derived
from dwellflow.reports import devices, probes, quality, views
from dwellflow.sources.archive import read_table
from dwellflow.sources.lines import PROBE_LINES, SIGHTING_LINES
from dwellflow.sources.scratch import ScratchFolder


def sql_views_overview(spark: SparkSession, archive: str) -> DataFrame:
    """Register the three inputs as SQL views and return each view's row count, device count and time range."""
    views.register_archive_views(spark, archive)
    return views.views_overview(spark)


def delivery_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Count incomplete, duplicate and late rows in each batch of sightings."""
    return quality.delivery_quality(read_table(spark, archive, "detections"))


def sighting_lateness(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distribution of sighting lateness, which shows how much a given watermark delay would drop."""
    return quality.sighting_lateness(read_table(spark, archive, "detections"))


def log_outages(spark: SparkSession, archive: str) -> DataFrame:
    """Find intervals in which no device was detected."""
    return quality.log_outages(read_table(spark, archive, "detections"))


def mac_spellings(spark: SparkSession, archive: str) -> DataFrame:
    """Map each raw MAC address to its normalized form."""
    return devices.mac_spellings(read_table(spark, archive, "detections"))


def visit_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count valid and invalid visits per batch and quarantine the invalid ones."""
    return derived.audit_visits_job(
        read_table(spark, archive, "visits"), ScratchFolder(spark, "output").uri
    )


def flow_coverage_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find intervals that have arrivals but no usable people-flow reading."""
    return quality.flow_coverage_gaps(
        read_table(spark, archive, "visits"), read_table(spark, archive, "people_flow")
    )


def probe_activity(spark: SparkSession, archive: str) -> DataFrame:
    """Return sighting and device counts, active hours and mean RSSI per probe and day."""
    return probes.probe_activity(
        PROBE_LINES.parse(read_table(spark, archive, "detection_lines"))
    )


def log_clock_faults(spark: SparkSession, archive: str) -> DataFrame:
    """Count the sightings in each log file whose timestamp comes from an unset clock or is in milliseconds."""
    return probes.clock_faults(
        SIGHTING_LINES.parse(read_table(spark, archive, "detection_lines"))
    )
