"""Loyalty and companion-device queries over the archive's visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellflow.reports import companions, loyalty
from dwellflow.sources.archive import read_table


def device_visit_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Return visit recency, frequency and duration for each device."""
    return loyalty.device_visit_profile(read_table(spark, archive, "visits"))


def return_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distribution of gaps, in days, between a device's consecutive visit days."""
    return loyalty.return_gaps(read_table(spark, archive, "visits"))


def first_versus_repeat_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Compare first and repeat visits by week."""
    return loyalty.first_versus_repeat_visits(read_table(spark, archive, "visits"))


def weekly_cohort_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Return the retention rate of each weekly cohort of new devices in each later week."""
    return loyalty.weekly_cohort_retention(read_table(spark, archive, "visits"))


def weekly_device_lifecycle(spark: SparkSession, archive: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed devices per week."""
    return loyalty.weekly_device_lifecycle(read_table(spark, archive, "visits"))


def weekly_top_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top 20 devices per week, ranked by active days and then visit count."""
    return loyalty.weekly_top_devices(read_table(spark, archive, "visits"))


def return_curve(spark: SparkSession, archive: str) -> DataFrame:
    """Return the cumulative share of new devices that revisit within N days, for each N."""
    return loyalty.return_curve(read_table(spark, archive, "visits"))


def companion_pairs(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of devices that repeatedly arrive and leave together."""
    return companions.companion_pairs(read_table(spark, archive, "visits"))


def companion_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group devices into households or parties: the connected components of the companion graph."""
    return companions.companion_groups(read_table(spark, archive, "visits"))


def daily_parties(spark: SparkSession, archive: str) -> DataFrame:
    """Count daily visits and devices, both with and without deduplicating by companion group."""
    return companions.daily_parties(read_table(spark, archive, "visits"))
