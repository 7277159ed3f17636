"""Command-line interface with one subcommand per job, each taking input and output paths.

Each subcommand prints a single JSON summary, such as rejected records or job progress.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dwellflow.functions.clock import DAY, FIVE_MINUTES, MINUTE
from dwellflow.operators.lateness import ALLOWED_LATENESS
from dwellflow.plans import chain, derived, incremental, jobs, loads
from dwellflow.queries import archive_queries
from dwellflow.reports.views import register_archive_views
from dwellflow.rules import STAY_LIMITS, VISIT_RULE, StayLimits, VisitRule
from dwellflow.session import build_session
from dwellflow.sources.lines import (
    READING_LINES,
    SIGHTING_LINES,
    VISIT_LINES,
    LineFormat,
    read_lines,
)
from dwellflow.sources.outputs import JobOutputs
from dwellflow.sources.schemas import (
    DELIVERED_FRAME,
    DELIVERED_SIGHTING,
    DELIVERED_VISIT,
    READING,
    VISIT,
)
from dwellflow.sources.store import Store
from dwellflow.streaming import boards, ingest, new_returning, people_flow, visits
from dwellflow.streaming.runner import AVAILABLE_NOW, read_landing_stream

Summary = dict[str, Any]


@dataclass(frozen=True)
class JobOption:
    """Maps CLI ``flags`` to the job keyword argument ``name``. ``read`` builds its value from the parsed arguments."""

    name: str
    flags: Mapping[str, Mapping[str, Any]]
    read: Callable[[argparse.Namespace], Any]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. ``run`` receives the session, positional ``arguments`` and keyword ``options``."""

    help: str
    run: Callable[..., Summary]
    arguments: Sequence[str]
    options: Sequence[JobOption] = ()


def _seconds_argument(help_text: str, default: int | None = None) -> dict[str, Any]:
    default_suffix = "" if default is None else f" ({default})"
    return {
        "type": int,
        "default": default,
        "metavar": "SECONDS",
        "help": help_text + default_suffix,
    }


def _parse_visit_rule(given: argparse.Namespace) -> VisitRule:
    return (
        VisitRule.centred(given.slot)
        if given.back_off is None
        else VisitRule(given.slot, given.back_off)
    )


def _step_option(default: int) -> JobOption:
    return JobOption(
        "step",
        {"--step": _seconds_argument("length of a bucket", default)},
        lambda given: given.step,
    )


_VISIT_RULE_OPTION = JobOption(
    "rule",
    {
        "--slot": _seconds_argument("length of a visit's slots", VISIT_RULE.slot),
        "--back-off": _seconds_argument(
            "from the departure to the end of the silent slot (half a slot)"
        ),
    },
    _parse_visit_rule,
)
_STAY_LIMITS_OPTION = JobOption(
    "limits",
    {
        "--bounce": _seconds_argument("longest stay of a bounce", STAY_LIMITS.bounce),
        "--deep": _seconds_argument("shortest stay of a deep visit", STAY_LIMITS.deep),
    },
    lambda given: StayLimits(given.bounce, given.deep),
)
_REPAIR_CLOCKS_OPTION = JobOption(
    "repair_clocks",
    {
        "--repair-clocks": {
            "action": "store_true",
            "help": "convert milliseconds and ignore times from unset clocks",
        }
    },
    lambda given: given.repair_clocks,
)
_LATENESS_OPTION = JobOption(
    "allowed_lateness",
    {
        "--allowed-lateness": _seconds_argument(
            "how far a sighting may lie behind earlier deliveries", ALLOWED_LATENESS
        )
    },
    lambda given: given.allowed_lateness,
)
_TRIGGER_OPTION = JobOption(
    "trigger",
    {
        "--every": {
            "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
        }
    },
    lambda given: {"processingTime": given.every} if given.every else AVAILABLE_NOW,
)
_ATOMIC_DELIVERY_OPTION = JobOption(
    "land_whole",
    {
        "--land-whole": {
            "action": "store_true",
            "help": "each delivery lands all at once, so none need be held back",
        }
    },
    lambda given: given.land_whole,
)


def _run_file_job(
    job: Callable[..., jobs.JobResult], spark: SparkSession, *paths: str, **options: Any
) -> Summary:
    return {"rejected": job(spark, *paths, **options).rejected}


def _run_load(
    loader: Callable[[DataFrame, str], jobs.JobResult],
    lines: LineFormat,
    spark: SparkSession,
    source: str,
    output: str,
) -> Summary:
    return {
        "rejected": loader(read_lines(spark, source, lines.suffix), output).rejected
    }


def _run_export(spark: SparkSession, table: str, output: str) -> Summary:
    loads.export_visits_json(spark.read.schema(VISIT).parquet(table), output)
    return {"written": JobOutputs(spark, output).path(jobs.VISITS)}


def _run_zone_dwell(
    spark: SparkSession, table: str, output: str, **options: Any
) -> Summary:
    derived.zone_dwell_job(
        spark.read.schema(DELIVERED_FRAME).parquet(table), output, **options
    )
    return {"written": JobOutputs(spark, output).path(derived.ZONE_DWELL)}


def _run_update(
    job: Callable[..., jobs.JobResult],
    schema: StructType,
    spark: SparkSession,
    table: str,
    store: str,
    **options: Any,
) -> Summary:
    return {
        "rejected": job(
            spark.read.schema(schema).parquet(table), store, **options
        ).rejected
    }


def _run_stream(
    start: Callable[..., StreamingQuery],
    schemas: list[StructType],
    spark: SparkSession,
    *paths: str,
    **options: Any,
) -> Summary:
    *input_dirs, store = paths
    streams = [
        read_landing_stream(spark, path, schema)
        for path, schema in zip(input_dirs, schemas, strict=True)
    ]
    start(*streams, store, **options).awaitTermination()
    return Store(spark, store).progress


def _run_ingest(spark: SparkSession, log: str, store: str, **options: Any) -> Summary:
    ingest.start_log_ingest(spark, log, store, **options).awaitTermination()
    return Store(spark, store).progress


def _run_drain(
    drain: Callable[[SparkSession, str], None], spark: SparkSession, store: str
) -> Summary:
    drain(spark, store)
    return Store(spark, store).progress


def _get_status(spark: SparkSession, store_path: str) -> Summary:
    store = Store(spark, store_path)
    return {
        "settings": store.settings,
        "progress": store.progress,
        "unused_paths": store.unused_paths(),
    }


def _run_query(spark: SparkSession, name: str, archive: str, output: str) -> Summary:
    outputs = JobOutputs(spark, output)
    outputs.write_table(name, archive_queries()[name](spark, archive))
    return {"written": outputs.path(name)}


def _sql(spark: SparkSession, statement: str, archive: str, output: str) -> Summary:
    register_archive_views(spark, archive)
    outputs = JobOutputs(spark, output)
    outputs.write_json_lines("answer", spark.sql(statement))
    return {"written": outputs.path("answer")}


COMMANDS = {
    "extract-visits": Command(
        "turn the sighting log into finished visits",
        partial(_run_file_job, jobs.extract_visits_job),
        ["log", "output"],
        [_VISIT_RULE_OPTION, _REPAIR_CLOCKS_OPTION],
    ),
    "people-flow": Command(
        "count the devices heard per minute",
        partial(_run_file_job, jobs.people_flow_job),
        ["log", "output"],
        [_VISIT_RULE_OPTION, _step_option(MINUTE), _REPAIR_CLOCKS_OPTION],
    ),
    "daily-kpis": Command(
        "write the daily report",
        partial(_run_file_job, jobs.daily_kpis_job),
        ["visits", "output"],
        [_step_option(DAY), _STAY_LIMITS_OPTION],
    ),
    "come-in-rate": Command(
        "write arrivals per minute and their share of the passers-by",
        partial(_run_file_job, jobs.come_in_rate_job),
        ["visits", "people_flow", "output"],
        [_step_option(MINUTE)],
    ),
    "bounce-rate": Command(
        "write the five-minute bounce report",
        partial(_run_file_job, jobs.bounce_rate_job),
        ["visits", "output"],
        [_step_option(FIVE_MINUTES), _STAY_LIMITS_OPTION],
    ),
    "departures": Command(
        "write departures per five minutes",
        partial(_run_file_job, jobs.departures_job),
        ["visits", "output"],
        [_step_option(FIVE_MINUTES)],
    ),
    "log-to-reports": Command(
        "run all of the above, keeping outputs that are already finished",
        partial(_run_file_job, chain.log_to_reports_job),
        ["log", "output"],
        [_VISIT_RULE_OPTION, _STAY_LIMITS_OPTION, _REPAIR_CLOCKS_OPTION],
    ),
    "load-log": Command(
        "load the sighting log into a typed table and a quarantine",
        partial(_run_load, loads.load_detection_log, SIGHTING_LINES),
        ["log", "output"],
    ),
    "load-visits": Command(
        "load visit files into a typed table and a quarantine",
        partial(_run_load, loads.load_visit_files, VISIT_LINES),
        ["visits", "output"],
    ),
    "load-people-flow": Command(
        "load counter readings into a lookup table and a quarantine",
        partial(_run_load, loads.load_people_flow, READING_LINES),
        ["people_flow", "output"],
    ),
    "export-visits": Command(
        "write a Parquet table of visits as JSON lines",
        _run_export,
        ["table", "output"],
    ),
    "zone-dwell": Command(
        "write the stops in each zone and their daily report",
        _run_zone_dwell,
        ["probe_sightings", "output"],
        [_VISIT_RULE_OPTION],
    ),
    "upsert-visits": Command(
        "apply new deliveries of visits to the table of current visits",
        partial(_run_update, incremental.upsert_visits, DELIVERED_VISIT),
        ["deliveries", "store"],
    ),
    "update-visits": Command(
        "apply new deliveries of sightings to the extracted visits",
        partial(
            _run_update, incremental.incremental_visit_extraction, DELIVERED_SIGHTING
        ),
        ["deliveries", "store"],
        [_VISIT_RULE_OPTION],
    ),
    "update-daily-kpis": Command(
        "apply new deliveries of visits to the stored daily report",
        partial(_run_update, incremental.incremental_daily_kpis, DELIVERED_VISIT),
        ["deliveries", "store"],
        [_STAY_LIMITS_OPTION],
    ),
    "stream-log": Command(
        "keep each valid sighting of landing log files once",
        _run_ingest,
        ["log", "store"],
        [_TRIGGER_OPTION],
    ),
    "stream-visits": Command(
        "extract visits from a stream of sightings",
        partial(_run_stream, visits.start_visits, [DELIVERED_SIGHTING]),
        ["detections", "store"],
        [
            _VISIT_RULE_OPTION,
            _LATENESS_OPTION,
            _TRIGGER_OPTION,
            _ATOMIC_DELIVERY_OPTION,
        ],
    ),
    "stream-people-flow": Command(
        "count the devices heard per minute in a stream of sightings",
        partial(_run_stream, people_flow.start_people_flow, [DELIVERED_SIGHTING]),
        ["detections", "store"],
        [_LATENESS_OPTION, _TRIGGER_OPTION, _ATOMIC_DELIVERY_OPTION],
    ),
    "stream-bounce-rate": Command(
        "keep the bounce report current from a stream of visits",
        partial(_run_stream, boards.start_bounce_rate, [VISIT]),
        ["visits", "store"],
        [_STAY_LIMITS_OPTION, _TRIGGER_OPTION],
    ),
    "stream-come-in-rate": Command(
        "keep the come-in rate current from streams of visits and readings",
        partial(_run_stream, boards.start_come_in_rate, [VISIT, READING]),
        ["visits", "people_flow", "store"],
        [_TRIGGER_OPTION],
    ),
    "stream-arrivals-departures": Command(
        "keep the board of arrivals, departures and visits in progress current",
        partial(_run_stream, boards.start_arrivals_departures, [VISIT]),
        ["visits", "store"],
        [_TRIGGER_OPTION],
    ),
    "stream-new-returning": Command(
        "announce each day's devices as new or returning",
        partial(_run_stream, new_returning.start_new_returning, [DELIVERED_VISIT]),
        ["visits", "store"],
        [_TRIGGER_OPTION, _ATOMIC_DELIVERY_OPTION],
    ),
    "drain-visits": Command(
        "close stream-visits for good",
        partial(_run_drain, visits.drain_visits),
        ["store"],
    ),
    "drain-people-flow": Command(
        "close stream-people-flow for good",
        partial(_run_drain, people_flow.drain_people_flow),
        ["store"],
    ),
    "drain-new-returning": Command(
        "close stream-new-returning for good",
        partial(_run_drain, new_returning.drain_new_returning),
        ["store"],
    ),
    "status": Command(
        "show a store's settings and progress, and the paths that may be expired",
        _get_status,
        ["store"],
    ),
    "query": Command(
        "run a named query on an archive and write it as Parquet",
        _run_query,
        ["name", "archive", "output"],
    ),
    "sql": Command(
        "answer SQL over the views data, visit and people_flow",
        _sql,
        ["statement", "archive", "output"],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="dwellflow", description="Footfall analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        add_argument = subparsers.add_parser(
            name, help=command.help, description=command.help
        ).add_argument
        for argument in command.arguments:
            if argument == "name":
                add_argument(
                    argument,
                    choices=sorted(archive_queries()),
                    metavar=argument,
                    help="one of %(choices)s",
                )
            else:
                add_argument(argument)
        for option in command.options:
            for flag, flag_kwargs in option.flags.items():
                add_argument(flag, **flag_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session provided by spark-submit, falling back to a local session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    command = COMMANDS[args.command]
    try:
        options = {option.name: option.read(args) for option in command.options}
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("dwellflow").setLevel(logging.INFO)
    spark = build_session(f"dwellflow {args.command}")
    print(
        json.dumps(
            command.run(
                spark, *(getattr(args, name) for name in command.arguments), **options
            )
        )
    )
