"""Read and replace stored rows for only the devices affected by a batch."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.operators.joins import broadcast_if_small_with_metrics
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Store, Table

_DEVICE_BUCKET = "pmod(xxhash64(mac), 16)"


def device_state_table(name: str, schema: str) -> Table:
    """Define a table with one state row per device, hash-partitioned by ``mac``."""
    return Table(name, schema, time=_DEVICE_BUCKET, period=1)


class AffectedDevices:
    """The distinct ``devices`` (mac, ...) in an incremental batch.

    They are broadcast if their measured size is small enough. Rows of other devices are then neither shuffled
    nor processed, and are only copied when they share a partition with a changed row.
    """

    def __init__(
        self, store: Store, devices: DataFrame, scratch: ScratchFolder
    ) -> None:
        self._store = store
        self._devices, metrics = broadcast_if_small_with_metrics(
            devices, scratch, buckets=F.collect_set(F.expr(_DEVICE_BUCKET))
        )
        self._buckets = set(metrics["buckets"])

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the affected devices' rows from ``table``, joined with the other columns of ``devices``.

        Omit ``partitions`` only for a ``device_state_table``; it defaults to the devices' hash buckets.
        """
        return self._store.read(
            table, self._buckets if partitions is None else partitions
        ).join(self._devices, "mac")

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        where: Column | None = None,
    ) -> None:
        """Replace the rows that ``read`` returns with ``rows``. If ``where`` is given, replace only those matching it."""
        partitions = self._buckets if partitions is None else partitions
        devices = self._devices.withColumnRenamed("mac", "touched_mac")
        is_replaced = (F.col("mac") == F.col("touched_mac")) & (
            True if where is None else where
        )
        unchanged_df = self._store.read(table, partitions).join(
            devices, is_replaced, "left_anti"
        )
        self._store.write(table, rows, replacing=partitions, keeping=unchanged_df)
