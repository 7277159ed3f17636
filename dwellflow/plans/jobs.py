"""Batch jobs over JSON Lines files: visit extraction, people flow and the four reports.

Each job takes input paths (a file, a directory or a glob) and an output path, under which it
writes one directory of JSON Lines files. Rerunning a job overwrites that directory.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, FIVE_MINUTES, MINUTE
from dwellflow.operators.visits import extract_visits
from dwellflow.reports import daily, traffic
from dwellflow.reports.probes import repair_timestamps
from dwellflow.rules import STAY_LIMITS, VISIT_RULE, StayLimits, VisitRule
from dwellflow.sources.lines import (
    DEPARTURE_LINES,
    READING_LINES,
    SIGHTING_LINES,
    VISIT_LINES,
    LineFormat,
    is_ok,
)
from dwellflow.sources.outputs import JobOutputs
from dwellflow.sources.scratch import ScratchFolder, materialize

logger = logging.getLogger(__name__)

VISITS = "visits"
PEOPLE_FLOW = "people_flow"
DAILY_KPIS = "daily_kpis"
COME_IN_RATE = "come_in_rate"
BOUNCE_RATE = "bounce_rate"
DEPARTURES = "departures"


@dataclass(frozen=True)
class JobResult:
    """A job's output, read back from storage, and its rejected row count per input."""

    rows: DataFrame
    rejected: dict[str, int] = field(default_factory=dict)


class JobInputs(ScratchFolder):
    """A job's JSON Lines inputs, each parsed once and materialized as a typed table for the duration of the job.

    Parsing is the most expensive step of every job. Materializing avoids repeating it on a second pass or
    after an executor failure, which also keeps the rejected line count exact.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, "inputs")
        self.rejected: dict[str, int] = {}

    def load(self, name: str, line_format: LineFormat, location: str) -> DataFrame:
        """Return the valid lines at ``location`` as typed rows and count the invalid ones in ``rejected[name]``."""
        observation = Observation()
        parsed_df = line_format.read(self.spark, location).observe(
            observation, F.count_if(~is_ok()).alias("rejected")
        )
        valid_df = materialize(
            parsed_df.filter(is_ok()).select(*line_format.schema.names), self
        )
        self.rejected[name] = observation.get["rejected"]
        logger.info(
            "rejected %d lines of %s at %s", self.rejected[name], name, location
        )
        return valid_df

    def load_log(self, log: str, repair_clocks: bool) -> DataFrame:
        """Load the detection log, correcting its timestamps only if ``repair_clocks`` is set."""
        detections = self.load("log", SIGHTING_LINES, log)
        return repair_timestamps(detections) if repair_clocks else detections


def extract_visits_job(
    spark: SparkSession,
    log: str,
    output: str,
    rule: VisitRule = VISIT_RULE,
    repair_clocks: bool = False,
) -> JobResult:
    """Extract finished visits from the detection log and write them to ``output/visits``."""
    with JobInputs(spark) as inputs:
        visits = extract_visits(inputs.load_log(log, repair_clocks), rule)
        return JobResult(
            JobOutputs(spark, output).write_json_lines(VISITS, visits), inputs.rejected
        )


def people_flow_job(
    spark: SparkSession,
    log: str,
    output: str,
    rule: VisitRule = VISIT_RULE,
    step: int = MINUTE,
    repair_clocks: bool = False,
) -> JobResult:
    """Write the number of devices detected in each minute of the come-in report to ``output/people_flow``."""
    with JobInputs(spark) as inputs:
        detections = inputs.load_log(log, repair_clocks)
        flow = traffic.passer_flow_for(
            detections, extract_visits(detections, rule), step
        )
        return JobResult(
            JobOutputs(spark, output).write_report(PEOPLE_FLOW, flow), inputs.rejected
        )


def daily_kpis_job(
    spark: SparkSession,
    visits: str,
    output: str,
    step: int = DAY,
    limits: StayLimits = STAY_LIMITS,
) -> JobResult:
    """Compute daily KPIs from the visit files and write them to ``output/daily_kpis``."""
    with JobInputs(spark) as inputs:
        visits_df = inputs.load(
            "visits", VISIT_LINES.narrowed("mac", "stay_time"), visits
        )
        report = daily.daily_kpis(visits_df, step, limits)
        return JobResult(
            JobOutputs(spark, output).write_report(DAILY_KPIS, report), inputs.rejected
        )


def come_in_rate_job(
    spark: SparkSession, visits: str, people_flow: str, output: str, step: int = MINUTE
) -> JobResult:
    """Write each minute's arrivals and their share of the passers-by to ``output/come_in_rate``."""
    with JobInputs(spark) as inputs:
        visits_df = inputs.load("visits", VISIT_LINES.narrowed(), visits)
        report = traffic.come_in_rate(
            visits_df, inputs.load("people_flow", READING_LINES, people_flow), step
        )
        return JobResult(
            JobOutputs(spark, output).write_report(COME_IN_RATE, report),
            inputs.rejected,
        )


def bounce_rate_job(
    spark: SparkSession,
    visits: str,
    output: str,
    step: int = FIVE_MINUTES,
    limits: StayLimits = STAY_LIMITS,
) -> JobResult:
    """Write the five-minute bounce report to ``output/bounce_rate``."""
    with JobInputs(spark) as inputs:
        report = traffic.bounce_rate(
            inputs.load("visits", VISIT_LINES.narrowed("stay_time"), visits),
            step,
            limits,
        )
        return JobResult(
            JobOutputs(spark, output).write_report(BOUNCE_RATE, report), inputs.rejected
        )


def departures_job(
    spark: SparkSession, visits: str, output: str, step: int = FIVE_MINUTES
) -> JobResult:
    """Write departure counts per five minutes to ``output/departures``.

    The range runs from the departure time of the first arrival to that of the last arrival.
    """
    with JobInputs(spark) as inputs:
        report = traffic.departures(
            inputs.load("visits", DEPARTURE_LINES.narrowed(), visits), step
        )
        return JobResult(
            JobOutputs(spark, output).write_report(DEPARTURES, report), inputs.rejected
        )
