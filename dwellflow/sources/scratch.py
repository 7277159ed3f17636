"""Intermediate data in the cluster's shared checkpoint directory, where it survives executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dwellflow.session import session_settings
from dwellflow.sources.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOW_DISK_CONF = {
    # Otherwise shuffle files remain on disk until the driver JVM happens to run garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class ScratchFolder(Location):
    """A temporary directory, unique to this application, under the shared checkpoint directory.

    It is deleted when the application ends, or on exit if used as a context manager.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(
            spark, get_checkpoint_dir(spark).unique_child(f"dwellflow-{prefix}").uri
        )
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory. If unset, use a temp directory in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dwellflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables zstd Parquet compression and shuffle file cleanup after each query."""
    return session_settings(spark, _LOW_DISK_CONF)


def materialize(df: DataFrame, scratch: Location | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``scratch`` and read it back, so that it is computed only once."""
    spark = df.sparkSession
    table_dir = (scratch or ScratchFolder(spark, "table")).unique_child("rows")
    df.write.parquet(table_dir.uri)
    return spark.read.schema(df.schema).parquet(table_dir.uri)


def materialize_with_metrics(
    df: DataFrame, scratch: Location | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the values of the aggregate ``metrics``, collected in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, scratch), observation.get
