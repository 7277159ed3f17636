"""End-to-end pipeline in a single job, from the raw log to visits, people flow and the four reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellflow.functions.clock import MINUTE
from dwellflow.operators.grid import Grid, TimeRange
from dwellflow.operators.visits import extract_visits
from dwellflow.plans import jobs
from dwellflow.reports import daily, traffic
from dwellflow.rules import STAY_LIMITS, VISIT_RULE, StayLimits, VisitRule
from dwellflow.sources.outputs import JobOutputs
from dwellflow.sources.scratch import ScratchFolder, materialize_with_metrics

logger = logging.getLogger(__name__)

_LINEAGE_FILE = "_made_from.json"


class _MaterializedVisits:
    """Visits materialized as Parquet (``rows``), with the reports' time ranges collected in the same pass."""

    def __init__(self, visits: DataFrame, scratch: ScratchFolder) -> None:
        visit = F.struct("in_time", "out_time")
        self.rows, bounds = materialize_with_metrics(
            visits, scratch, first=F.min(visit), last=F.max(visit)
        )
        first, last = (bounds[key] or (None, None) for key in ("first", "last"))
        self.arrivals: TimeRange = (first[0], last[0])
        self.departures: TimeRange = (first[1], last[1])


def log_to_reports_job(
    spark: SparkSession,
    log: str,
    output: str,
    rule: VisitRule = VISIT_RULE,
    limits: StayLimits = STAY_LIMITS,
    repair_clocks: bool = False,
) -> jobs.JobResult:
    """Write the outputs of all six standalone jobs under ``output``, and return the daily report.

    Each completed output records its lineage: the input log files and settings. On a rerun, the job
    reuses outputs whose lineage is unchanged and rebuilds the rest. The log is parsed, and
    rejected lines are reported, only if an output requires it.
    """
    outputs = JobOutputs(spark, output)
    lineage = {
        "log": _fingerprint(spark, log),
        "repair_clocks": repair_clocks,
        **asdict(rule),
        **asdict(limits),
    }

    def read_if_up_to_date(name: str) -> DataFrame | None:
        lineage_file = outputs.root / name / _LINEAGE_FILE
        metadata = lineage_file.read_json() if lineage_file.exists() else {}
        return (
            outputs.read_json_lines(name, metadata["schema"])
            if metadata.get("source") == lineage
            else None
        )

    with jobs.JobInputs(spark) as inputs:
        get_detections = cache(lambda: inputs.load_log(log, repair_clocks))
        get_visits = cache(
            lambda: _MaterializedVisits(
                read_if_up_to_date(jobs.VISITS)
                or extract_visits(get_detections(), rule),
                inputs,
            )
        )

        def run_step(
            name: str, build: Callable[[_MaterializedVisits], DataFrame]
        ) -> DataFrame:
            if df := read_if_up_to_date(name):
                logger.info("keeping finished output %s", outputs.path(name))
                return df
            write = (
                outputs.write_json_lines
                if name == jobs.VISITS
                else outputs.write_report
            )
            df = write(name, build(get_visits()))
            (outputs.root / name / _LINEAGE_FILE).write_json(
                {"source": lineage, "schema": df.schema.toDDL()}
            )
            return df

        run_step(jobs.VISITS, lambda v: v.rows)
        flow = run_step(
            jobs.PEOPLE_FLOW,
            lambda v: traffic.passer_flow(
                get_detections(), Grid.spanning(*v.arrivals, MINUTE)
            ),
        )
        kpis = run_step(
            jobs.DAILY_KPIS,
            lambda v: daily.daily_kpis(v.rows, limits=limits, span=v.arrivals),
        )
        run_step(
            jobs.COME_IN_RATE,
            lambda v: traffic.come_in_rate(v.rows, flow, span=v.arrivals),
        )
        run_step(
            jobs.BOUNCE_RATE,
            lambda v: traffic.bounce_rate(v.rows, limits=limits, span=v.arrivals),
        )
        run_step(
            jobs.DEPARTURES, lambda v: traffic.departures(v.rows, span=v.departures)
        )
        return jobs.JobResult(kpis, inputs.rejected)


def _fingerprint(spark: SparkSession, location: str) -> int | None:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
