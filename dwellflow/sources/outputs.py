"""Atomic publishing of job outputs."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellflow.sources.location import Location


class JobOutputs:
    """The named outputs of a job, each a plain directory under the job's output location.

    An output is staged under ``_unfinished``, then moved to ``_ready`` and on to its final path when complete.
    A run that fails during staging leaves the previous output intact. A failure between the moves may leave the
    output missing, but the next job on this location completes the pending moves first. Nothing is ever deleted:
    an output replaced by a rerun is kept under ``_replaced`` for rollback or later cleanup.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Location(spark, location)
        self._ready = self.root / "_ready"
        for name in self._ready.names():
            self._move_into_place(name)

    def path(self, name: str) -> str:
        """Return the directory URI of the named output."""
        return (self.root / name).uri

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the published files."""
        with self._publishing(name) as staging_dir:
            df.write.parquet(staging_dir.uri)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as UTF-8 JSON Lines in ``*.txt`` files and return a DataFrame that reads them."""
        json_line = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        with self._publishing(name) as staging_dir:
            df.select(json_line.alias("line")).write.text(staging_dir.uri)
        return self.read_json_lines(name, df.schema)

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Publish ``report`` as JSON Lines, sorted by ascending ``time`` within and across files."""
        return self.write_json_lines(name, report.orderBy("time"))

    def read_json_lines(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an output published by ``write_json_lines``, failing on any malformed record."""
        reader = self.spark.read.schema(schema).options(
            encoding="UTF-8", mode="FAILFAST"
        )
        return reader.json(self.path(name))

    @contextmanager
    def _publishing(self, name: str) -> Iterator[Location]:
        staging_dir = (self.root / "_unfinished").unique_child(name)
        yield staging_dir
        staging_dir.move_to(self._ready / name)
        self._move_into_place(name)

    def _move_into_place(self, name: str) -> None:
        target = self.root / name
        if target.exists():
            replaced_at = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
            target.move_to(
                (self.root / "_replaced").unique_child(f"{name}-{replaced_at}")
            )
        (self._ready / name).move_to(target)
