"""Parquet tables that incremental and streaming jobs update with atomic commits.

Data files are append-only. A transaction ends by writing one small commit file, which lists the directories
that now make up each table together with the job's progress. A transaction that fails before its commit
has no effect, and readers never see partial writes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellflow.functions.clock import WEEK
from dwellflow.functions.columns import integer_divide
from dwellflow.sources.location import Location

# Timestamps before 1970 or after 2106 come from faulty clocks, and are assigned to the first or last partition.
_MAX_VALID_EPOCH_SECONDS = 2**32
# Every append adds a directory to each partition it writes. Partitions that exceed this limit are compacted.
MAX_FOLDERS_PER_PARTITION = 64

Settings = Mapping[str, str | int]


@dataclass(frozen=True)
class Table:
    """A table definition, partitioned by the SQL expression ``time`` into intervals of ``period`` seconds."""

    name: str
    schema: str
    time: str = "0"
    period: int = WEEK

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of column name to SQL data type."""
        return dict(column.split() for column in self.schema.split(", "))

    def partition(self, time_expr: str | None = None) -> Column:
        """Return the partition number for ``time_expr``, which defaults to the table's ``time`` expression."""
        clamped_time = F.least(
            F.greatest(F.expr(time_expr or self.time), F.lit(0)),
            F.lit(_MAX_VALID_EPOCH_SECONDS),
        )
        return integer_divide(clamped_time, self.period)

    def filed(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the table's schema, and add the partition column ``part``."""
        columns = (
            F.col(name).cast(data_type) for name, data_type in self.columns.items()
        )
        return df.select(*columns, self.partition().alias("part"))


class Store:
    """The tables and job ``progress`` under one location, as of the latest commit. Supports one writer at a time.

    Writers pass ``settings``: the ``job`` name and any other parameters that the stored data depends
    on. Opening an existing store with different settings raises ``ValueError``. Readers omit them.
    """

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, location)
        self._commits = self._root / "commits"
        commits = self._commit_files()
        initial_state = {
            "number": 0,
            "settings": settings,
            "progress": {},
            "tables": {},
        }
        self._state = commits[-1].read_json() if commits else initial_state
        if settings is not None and settings != self.settings:
            raise ValueError(
                f"{location} was built with {self.settings}, not {settings}"
            )

    @property
    def settings(self) -> Settings | None:
        """The settings that the store was built with."""
        return self._state["settings"]

    @property
    def progress(self) -> dict[str, Any]:
        """The job's progress metadata. Changes are persisted by the next commit."""
        return self._state["progress"]

    def partitions(self, table: Table) -> set[int]:
        """Return the non-empty partitions of ``table``."""
        return {partition for partition, _ in self._folders(table)}

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read ``table``, or only the given ``partitions``, including this instance's uncommitted writes."""
        paths = [
            (self._root / folder).uri
            for partition, folder in self._folders(table)
            if partitions is None or partition in partitions
        ]
        if not paths:
            null_columns = (
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in table.columns.items()
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def take(self, table: Table) -> DataFrame:
        """Truncate ``table`` and return its previous contents."""
        df = self.read(table)
        self._state["tables"][table.name] = []
        return df

    def write(
        self,
        table: Table,
        df: DataFrame,
        replacing: Collection[int] = (),
        keeping: DataFrame | None = None,
    ) -> set[int]:
        """Append ``df``, overwriting the partitions in ``replacing`` but retaining the rows in ``keeping``.

        New rows are rebalanced by partition, so that tasks do not each write a small file to every partition.
        Returns the partitions that were written to.
        """
        partitioned_df = table.filed(df).hint("rebalance", "part")
        written_partitions = self._add_folders(
            table,
            (
                partitioned_df
                if keeping is None
                else partitioned_df.union(table.filed(keeping))
            ),
            replacing,
        )
        folder_counts = Counter(partition for partition, _ in self._folders(table))
        if fragmented := {
            partition
            for partition in written_partitions
            if folder_counts[partition] > MAX_FOLDERS_PER_PARTITION
        }:
            self._add_folders(
                table,
                table.filed(self.read(table, fragmented)).hint("rebalance", "part"),
                fragmented,
            )
        return written_partitions

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.write(table, df, replacing=self.partitions(table))

    def commit(self, **progress: Any) -> None:
        """Atomically commit all pending writes together with the updated ``progress``."""
        self.progress.update(progress)
        self._state["number"] += 1
        (self._commits / f"{self._state['number']:012d}.json").write_json(self._state)

    def unused_paths(self) -> list[str]:
        """List old commit files, and data directories that are superseded or were never committed.

        They are safe to delete while no job is running.
        """
        referenced = {
            folder
            for folders in self._state["tables"].values()
            for _, folder in folders
        }
        step_dirs = [
            f"{table}/{step}"
            for table in self._state["tables"]
            for step in (self._root / table).names()
        ]
        folders = [
            f"{step}/{name}"
            for step in step_dirs
            for name in (self._root / step).names()
            if name != "_SUCCESS"
        ]
        unused = [
            self._root / folder for folder in folders if folder not in referenced
        ] + self._commit_files()[:-1]
        return [path.uri for path in unused]

    def _commit_files(self) -> list[Location]:
        return [
            self._commits / name
            for name in self._commits.names()
            if name.endswith(".json")
        ]

    def _add_folders(
        self, table: Table, partitioned_df: DataFrame, replacing: Collection[int]
    ) -> set[int]:
        target = (self._root / table.name).unique_child("step")
        partitioned_df.write.partitionBy("part").parquet(target.uri)
        added = {
            int(name.removeprefix("part=")): f"{table.name}/{target.name}/{name}"
            for name in target.names()
            if name.startswith("part=")
        }
        retained = [
            (partition, folder)
            for partition, folder in self._folders(table)
            if partition not in replacing
        ]
        self._state["tables"][table.name] = [*retained, *added.items()]
        return set(added)

    def _folders(self, table: Table) -> list[tuple[int, str]]:
        return self._state["tables"].get(table.name, [])
