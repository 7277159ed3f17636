"""Zone movement queries over the archive's per-probe detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellflow.plans import derived
from dwellflow.reports import zones
from dwellflow.sources.archive import read_table
from dwellflow.sources.scratch import ScratchFolder


def zone_transitions(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate zone-to-zone transitions within visits."""
    return zones.zone_transitions(read_table(spark, archive, "probe_sightings"))


def zone_dwell_job(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily entries, dwell time and exits per zone."""
    return derived.zone_dwell_job(
        read_table(spark, archive, "probe_sightings"),
        ScratchFolder(spark, "output").uri,
    )


def frequent_routes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 200 most frequent sequences of three or more zones."""
    return zones.frequent_routes(read_table(spark, archive, "probe_sightings"))
