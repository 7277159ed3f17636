"""Jobs that convert between raw lines and typed tables, quarantining invalid records.

The load jobs take (file_name, line) rows, from ``read_lines`` or from an archive. Every line is
written to either the target table or its quarantine table, and a rerun overwrites both.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.operators.visits import VISIT_COLUMNS
from dwellflow.plans.jobs import VISITS, JobResult
from dwellflow.sources import schemas
from dwellflow.sources.lines import (
    BLANK,
    MALFORMED,
    OK,
    READING_LINES,
    SIGHTING_LINES,
    VISIT_LINES,
    LineFormat,
    is_ok,
    read_lines,
)
from dwellflow.sources.outputs import JobOutputs
from dwellflow.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)


def load_detection_log(lines: DataFrame, output: str) -> JobResult:
    """Write ``output/detections`` and its quarantine table. Return each line's parsed fields and ``status``."""
    outputs = JobOutputs(lines.sparkSession, output)
    with _parse_and_quarantine(
        lines, SIGHTING_LINES, outputs, "detections_quarantine"
    ) as (parsed_df, rejected_count):
        valid_df = outputs.write_table(
            "detections", parsed_df.filter(is_ok()).drop("status")
        )
        invalid_df = materialize(parsed_df.filter(~is_ok()))
    return JobResult(
        valid_df.withColumn("status", F.lit(OK)).unionByName(invalid_df),
        {"log": rejected_count},
    )


def load_visit_files(lines: DataFrame, output: str) -> JobResult:
    """Write ``output/visit_table`` and its quarantine table. Return load statistics for each file."""
    outputs = JobOutputs(lines.sparkSession, output)
    has_null_field = (
        F.col("mac").isNull() | F.col("out_time").isNull() | F.col("stay_time").isNull()
    )
    with _parse_and_quarantine(
        lines, VISIT_LINES, outputs, "visit_table_quarantine"
    ) as (parsed_df, rejected_count):
        outputs.write_table("visit_table", parsed_df.filter(is_ok()).drop("status"))
        file_stats = parsed_df.groupBy("file_name").agg(
            F.count("*").alias("line_num"),
            F.count_if(F.col("status").isin(BLANK, MALFORMED)).alias("malformed_num"),
            F.count_if(F.col("status") == "bad_in_time").alias("no_time_num"),
            F.count_if(is_ok()).alias("visit_num"),
            F.count_if(is_ok() & has_null_field).alias("partial_num"),
            F.min("in_time").alias("first_in"),
            F.max("in_time").alias("last_in"),
        )
        return JobResult(materialize(file_stats), {"visits": rejected_count})


def load_people_flow(lines: DataFrame, output: str) -> JobResult:
    """Write ``output/flow_lookup`` (the minimum reading per timestamp) and its quarantine table. Return the lookup."""
    outputs = JobOutputs(lines.sparkSession, output)
    with _parse_and_quarantine(
        lines, READING_LINES, outputs, "flow_lookup_quarantine"
    ) as (parsed_df, rejected_count):
        lookup = (
            parsed_df.filter(is_ok())
            .groupBy("time")
            .agg(
                F.min("num").alias("num"),
                F.count("*").alias("reading_num"),
                (F.min("num") != F.max("num")).alias("conflicting"),
            )
        )
        return JobResult(
            outputs.write_table("flow_lookup", lookup), {"people_flow": rejected_count}
        )


def export_visits_json(visits: DataFrame, output: str) -> DataFrame:
    """Write every visit row to ``output/visits`` as JSON. Return each written ``line`` with its parsed fields."""
    outputs = JobOutputs(visits.sparkSession, output)
    outputs.write_json_lines(VISITS, visits.select(*VISIT_COLUMNS))
    lines = read_lines(visits.sparkSession, outputs.path(VISITS))
    return lines.select(F.inline(F.array(F.from_json("line", schemas.VISIT))), "line")


@contextmanager
def _parse_and_quarantine(
    lines: DataFrame,
    line_format: LineFormat,
    outputs: JobOutputs,
    quarantine_table: str,
) -> Iterator[tuple[DataFrame, int]]:
    """Parse the lines once and write the rejected ones to ``quarantine_table``.

    Yields all parsed rows (without the raw text) and the rejected count. The rows are only available
    inside the ``with`` block.
    """
    parsed_df = line_format.parse(lines).withColumn(
        "line", F.when(~is_ok(), F.col("line"))
    )
    with ScratchFolder(lines.sparkSession, "lines") as scratch:
        materialized_df, metrics = materialize_with_metrics(
            parsed_df, scratch, rejected=F.count_if(~is_ok())
        )
        outputs.write_table(
            quarantine_table,
            materialized_df.filter(~is_ok()).select(*lines.columns, "status"),
        )
        logger.info(
            "set %d lines aside in %s",
            metrics["rejected"],
            outputs.path(quarantine_table),
        )
        yield materialized_df.drop("line"), metrics["rejected"]
