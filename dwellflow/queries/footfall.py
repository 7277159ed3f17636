"""Footfall time-series queries over the archive's visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellflow.reports import daily, occupancy, periods, stays, traffic
from dwellflow.sources.archive import read_table


def daily_kpis_all_days(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily KPIs as a gap-filled series that includes days without visits."""
    return daily.daily_kpis(read_table(spark, archive, "visits"), emit_empty=True)


def cumulative_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Count distinct devices per day and cumulatively."""
    return daily.cumulative_devices(read_table(spark, archive, "visits"))


def archived_come_in_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Compute arrivals per minute and their share of passers-by from the typed visits and people-flow tables."""
    return traffic.come_in_rate(
        read_table(spark, archive, "visits"), read_table(spark, archive, "people_flow")
    )


def archived_bounce_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the five-minute bounce report from the typed visits table."""
    return traffic.bounce_rate(read_table(spark, archive, "visits"))


def departures_all_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Count departures per five minutes over the full range of departure times."""
    return traffic.departures(read_table(spark, archive, "visits"), anchor="min_out")


def calendar_kpi_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up visits, devices, bounces and stay times by calendar hour, day, week and month."""
    return periods.calendar_kpi_rollup(read_table(spark, archive, "visits"))


def trailing_period_kpis(spark: SparkSession, archive: str) -> DataFrame:
    """Count active devices and visits over trailing 1-, 7- and 28-day windows as of each day."""
    return periods.trailing_period_kpis(read_table(spark, archive, "visits"))


def daily_activity_levels(spark: SparkSession, archive: str) -> DataFrame:
    """Segment the customer base into active, cooling, fading and dormant devices as of each day."""
    return periods.daily_activity_levels(read_table(spark, archive, "visits"))


def weekday_hour_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Compute arrivals, bounce rate and mean stay time by weekday and hour."""
    return periods.weekday_hour_profile(read_table(spark, archive, "visits"))


def unusual_hours(spark: SparkSession, archive: str) -> DataFrame:
    """Find hours whose arrival count is an outlier for that weekday and hour."""
    return periods.unusual_hours(read_table(spark, archive, "visits"))


def daily_kpis_without_residents(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily visits, rates and mean stay time, excluding staff and fixed equipment."""
    return periods.daily_kpis_without_residents(read_table(spark, archive, "visits"))


def occupancy_by_minute(spark: SparkSession, archive: str) -> DataFrame:
    """Count the devices present at each minute boundary."""
    return occupancy.occupancy_by_minute(read_table(spark, archive, "visits"))


def daily_peak_occupancy(spark: SparkSession, archive: str) -> DataFrame:
    """Compute peak concurrent devices and total dwell time per day."""
    return occupancy.daily_peak_occupancy(read_table(spark, archive, "visits"))


def stay_by_crowding(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate bounces and stay times by occupancy at arrival."""
    return occupancy.stay_by_crowding(read_table(spark, archive, "visits"))


def merge_overlapping_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Merge overlapping visits into one record per continuous stay."""
    return occupancy.merge_overlapping_visits(read_table(spark, archive, "visits"))


def stay_distribution(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a histogram of stay time in minutes, with the bounce rate at each threshold."""
    return stays.stay_distribution(read_table(spark, archive, "visits"))


def daily_stay_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the exact median and upper percentiles of stay time per day."""
    return stays.daily_stay_percentiles(read_table(spark, archive, "visits"))
