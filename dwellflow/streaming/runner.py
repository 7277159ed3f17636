"""Shared streaming helpers for reading a landing folder and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dwellflow.sources.location import Location
from dwellflow.sources.scratch import ScratchFolder, materialize_with_metrics
from dwellflow.sources.store import Settings, Store, Table

Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# By default Spark ignores files over a week older than the newest one, which can skip files moved into the folder.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

ApplyBatch = Callable[[DataFrame, Store, ScratchFolder], None]


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, regardless of modification time."""
    return spark.readStream.schema(schema).options(**LANDING_OPTIONS).parquet(folder)


def start_stream(
    stream: DataFrame,
    location: str,
    settings: Settings,
    apply: ApplyBatch,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``apply`` on each micro-batch, against the store at ``location``.

    The batch ID is committed atomically with the batch's writes, so replays after a restart are
    idempotent: a replayed batch either committed nothing, or is detected and skipped.
    """
    spark = stream.sparkSession
    store = Store(spark, location, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get("epoch", -1):
            # Upstream stateful operators only save their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchFolder(spark, "trigger") as scratch:
            apply(batch_df, store, scratch)
        store.commit(epoch=batch_id)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (Location(spark, location) / "checkpoint").uri)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def materialize_with_partitions(
    df: DataFrame, table: Table, scratch: ScratchFolder
) -> tuple[DataFrame, set[int]]:
    """Materialize ``df`` and return it with the set of ``table`` partitions its rows belong to."""
    materialized_df, metrics = materialize_with_metrics(
        df, scratch, partitions=F.collect_set(table.partition())
    )
    return materialized_df, set(metrics["partitions"])
