"""Replay the full archive through the incremental and streaming jobs in a few successive runs.

Each run restarts the job from the state persisted by the previous run.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwellflow.plans import incremental
from dwellflow.plans.jobs import JobResult
from dwellflow.sources.archive import read_table
from dwellflow.sources.replay import REPLAY_RUNS, split_into_batches, landing_for
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Store
from dwellflow.streaming import boards, ingest, new_returning, people_flow, visits
from dwellflow.streaming.runner import read_landing_stream

_ORDER_OF_ARRIVAL = {
    "detections": "batch_no",
    "visits": "batch_no",
    "people_flow": "time",
}


def upsert_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert batches that contain duplicates and corrections, and return the current visits."""
    return _run_in_batches(
        incremental.upsert_visits, read_table(spark, archive, "visits")
    )


def incremental_visit_extraction(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stored visits, updated as late sightings extend, merge or shift them."""
    return _run_in_batches(
        incremental.incremental_visit_extraction,
        read_table(spark, archive, "detections"),
    )


def incremental_daily_kpis(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stored daily report, updated as late or corrected visits arrive."""
    return _run_in_batches(
        incremental.incremental_daily_kpis, read_table(spark, archive, "visits")
    )


def stream_log_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the log files and return their valid sightings, deduplicated."""
    store_uri = ScratchFolder(spark, "store").uri
    with landing_for(
        read_table(spark, archive, "detection_lines"), "line_id", as_text="line"
    ) as landing:
        for run_index in range(REPLAY_RUNS):
            landing.land(run_index)
            ingest.start_log_ingest(
                spark, landing.folder.uri, store_uri
            ).awaitTermination()
    return Store(spark, store_uri).read(ingest.SIGHTINGS)


def stream_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Return the finished visits emitted from a stream of out-of-order sightings."""
    store_uri = _stream_in_batches(visits.start_visits, spark, archive, "detections")
    visits.drain_visits(spark, store_uri)
    return Store(spark, store_uri).read(visits.VISITS)


def stream_people_flow(spark: SparkSession, archive: str) -> DataFrame:
    """Return distinct device counts per minute and per trailing five minutes, computed from a stream."""
    store_uri = _stream_in_batches(
        people_flow.start_people_flow, spark, archive, "detections"
    )
    people_flow.drain_people_flow(spark, store_uri)
    return Store(spark, store_uri).read(people_flow.MINUTE_COUNTS)


def stream_bounce_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Return the five-minute bounce report, updated from a stream of visits."""
    store_uri = _stream_in_batches(boards.start_bounce_rate, spark, archive, "visits")
    return Store(spark, store_uri).read(boards.BOUNCE_RATE)


def stream_come_in_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Return the come-in rate, updated from streams of visits and people-flow readings."""
    store_uri = _stream_in_batches(
        boards.start_come_in_rate, spark, archive, "visits", "people_flow"
    )
    return Store(spark, store_uri).read(boards.COME_IN_RATE)


def stream_arrivals_departures(spark: SparkSession, archive: str) -> DataFrame:
    """Return counts of arrivals, departures and visits in progress per five-minute bucket."""
    store_uri = _stream_in_batches(
        boards.start_arrivals_departures, spark, archive, "visits"
    )
    return Store(spark, store_uri).read(boards.MOVEMENTS)


def stream_new_returning(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each device as new or returning once per visit day, based on the batches received so far."""
    store_uri = _stream_in_batches(
        new_returning.start_new_returning, spark, archive, "visits"
    )
    new_returning.drain_new_returning(spark, store_uri)
    return Store(spark, store_uri).read(new_returning.DEVICE_CLASSIFICATIONS)


def _run_in_batches(
    job: Callable[[DataFrame, str], JobResult], deliveries: DataFrame
) -> DataFrame:
    store_uri = ScratchFolder(deliveries.sparkSession, "store").uri
    results = [job(batch_df, store_uri) for batch_df in split_into_batches(deliveries)]
    return results[-1].rows


def _stream_in_batches(
    start: Callable[..., StreamingQuery], spark: SparkSession, archive: str, *names: str
) -> str:
    """Write the tables to landing folders in batches, run the stream after each, and return its store URI."""
    store_uri = ScratchFolder(spark, "store").uri
    with ExitStack() as stack:
        landings, streams = [], []
        for table_name in names:
            table_df = read_table(spark, archive, table_name)
            landings.append(
                stack.enter_context(
                    landing_for(table_df, _ORDER_OF_ARRIVAL[table_name])
                )
            )
            streams.append(
                read_landing_stream(spark, landings[-1].folder.uri, table_df.schema)
            )
        for run_index in range(REPLAY_RUNS):
            for landing in landings:
                landing.land(run_index)
            start(*streams, store_uri).awaitTermination()
    return store_uri
