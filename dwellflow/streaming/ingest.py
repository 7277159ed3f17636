"""Streaming ingestion of raw sighting log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwellflow.functions.clock import HOUR
from dwellflow.operators.joins import broadcast_if_small
from dwellflow.sources.lines import SIGHTING_LINES, is_ok, strip_carriage_return
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Store, Table
from dwellflow.streaming.runner import (
    AVAILABLE_NOW,
    LANDING_OPTIONS,
    Trigger,
    start_stream,
    materialize_with_partitions,
)

SIGHTINGS = Table("sightings", "mac string, time long", time="time", period=HOUR)
QUARANTINE = Table("quarantine", "file_path string, line string, status string")


def start_log_ingest(
    spark: SparkSession, log: str, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream deduplicated sightings from the directory ``log`` to ``SIGHTINGS``, and invalid lines to ``QUARANTINE``.

    Each micro-batch is deduplicated against the hourly partitions it touches, and only stored rows with a matching
    timestamp are shuffled. Unlike stateful deduplication, this needs no watermark, so late sightings are never
    dropped and no state accumulates on the executors.
    """
    raw_df = spark.readStream.options(**LANDING_OPTIONS).text(log, lineSep="\n")
    parsed_df = SIGHTING_LINES.parse(
        raw_df.select("_metadata.file_path", strip_carriage_return("value"))
    )
    lines = parsed_df.withColumn("line", F.when(~is_ok(), F.col("line")))
    return start_stream(
        lines, location, {"job": "stream_log_ingest"}, _ingest_batch, trigger
    )


def _ingest_batch(batch_df: DataFrame, store: Store, scratch: ScratchFolder) -> None:
    lines, hour_partitions = materialize_with_partitions(batch_df, SIGHTINGS, scratch)
    batch_timestamps = broadcast_if_small(lines.select("time").distinct(), scratch)
    existing_sightings = store.read(SIGHTINGS, hour_partitions).join(
        batch_timestamps, "time", "left_semi"
    )
    new_sightings = (
        lines.filter(is_ok())
        .select("mac", "time", F.lit(False).alias("stored"))
        .unionByName(existing_sightings.withColumn("stored", F.lit(True)))
        .groupBy("mac", "time")
        .agg(F.bool_or("stored").alias("stored"))
        .filter(~F.col("stored"))
    )
    store.write(SIGHTINGS, new_sightings)
    store.write(QUARANTINE, lines.filter(~is_ok()))
