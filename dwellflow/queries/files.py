"""Queries that run the file-based jobs on the archive's raw lines."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from dwellflow.plans import chain, jobs, loads
from dwellflow.reports import quality
from dwellflow.sources.archive import read_table
from dwellflow.sources.lines import VISIT_LINES, read_lines
from dwellflow.sources.replay import restored_files
from dwellflow.sources.scratch import ScratchFolder


def extract_visits_job(spark: SparkSession, archive: str) -> DataFrame:
    """Extract finished visits from the raw detection log."""
    return _run_on_files(jobs.extract_visits_job, spark, archive, "detection_lines")


def daily_kpis_job(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily KPIs from the visit files."""
    return _run_on_files(jobs.daily_kpis_job, spark, archive, "visit_lines")


def come_in_rate_job(spark: SparkSession, archive: str) -> DataFrame:
    """Compute arrivals per minute and their share of passers-by."""
    return _run_on_files(
        jobs.come_in_rate_job, spark, archive, "visit_lines", "flow_lines"
    )


def bounce_rate_job(spark: SparkSession, archive: str) -> DataFrame:
    """Report bounces (arrivals that leave within three minutes) per five-minute bucket."""
    return _run_on_files(jobs.bounce_rate_job, spark, archive, "visit_lines")


def departures_job(spark: SparkSession, archive: str) -> DataFrame:
    """Count departures per five minutes, between the departure times of the first and last arrivals."""
    return _run_on_files(jobs.departures_job, spark, archive, "visit_lines")


def people_flow_job(spark: SparkSession, archive: str) -> DataFrame:
    """Count detected devices per minute, aligned with the come-in report's time buckets."""
    return _run_on_files(jobs.people_flow_job, spark, archive, "detection_lines")


def log_to_reports_job(spark: SparkSession, archive: str) -> DataFrame:
    """Run the full pipeline from the raw log to all four reports and return the daily report."""
    return _run_on_files(chain.log_to_reports_job, spark, archive, "detection_lines")


def load_detection_log(spark: SparkSession, archive: str) -> DataFrame:
    """Load the detection log and return each line's parsed fields and status."""
    result = loads.load_detection_log(
        read_table(spark, archive, "detection_lines"),
        ScratchFolder(spark, "output").uri,
    )
    return result.rows.select("line_id", "mac", "time", "status")


def load_visit_files(spark: SparkSession, archive: str) -> DataFrame:
    """Load the visit files into a typed table and return load statistics for each file."""
    with restored_files(read_table(spark, archive, "visit_lines")) as input_dir:
        lines = read_lines(spark, input_dir, VISIT_LINES.suffix)
        return loads.load_visit_files(lines, ScratchFolder(spark, "output").uri).rows


def load_people_flow(spark: SparkSession, archive: str) -> DataFrame:
    """Load the people-flow file into a lookup table with one reading per timestamp."""
    return loads.load_people_flow(
        read_table(spark, archive, "flow_lines"), ScratchFolder(spark, "output").uri
    ).rows


def log_schema_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the JSON fields in the raw inputs by name, type and frequency."""
    table_names = ("detection_lines", "visit_lines", "flow_lines")
    return quality.schema_profile(
        {name: read_table(spark, archive, name) for name in table_names}
    )


def export_visits_json(spark: SparkSession, archive: str) -> DataFrame:
    """Export the visits as JSON Lines and read them back."""
    return loads.export_visits_json(
        read_table(spark, archive, "visits"), ScratchFolder(spark, "output").uri
    )


def _run_on_files(
    job: Callable[..., jobs.JobResult], spark: SparkSession, archive: str, *tables: str
) -> DataFrame:
    with ExitStack() as stack:
        input_dirs = [
            stack.enter_context(restored_files(read_table(spark, archive, name)))
            for name in tables
        ]
        return job(spark, *input_dirs, ScratchFolder(spark, "output").uri).rows
