"""Replay archived rows, unchanged, as input to file-based, incremental or streaming jobs.

Used to backfill a job's outputs from the archive, for example after its business rules change.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.sources.location import Location
from dwellflow.sources.scratch import ScratchFolder

REPLAY_RUNS = 3
# These rows compress to a few bytes each, so a default-sized row group would hold too many for one task.
_ROWS_PER_ROW_GROUP = 250_000


@contextmanager
def restored_files(lines: DataFrame) -> Iterator[str]:
    """Restore archived lines as text files in a scratch directory and yield its URI. It is deleted on exit.

    Each file becomes a partition directory ``file_name=NAME``, so that large files are written in parallel.
    """
    with ScratchFolder(lines.sparkSession, "files") as scratch:
        output_path = (scratch / "files").uri
        lines.select("file_name", "line").write.partitionBy("file_name").text(
            output_path
        )
        yield output_path


def split_into_batches(df: DataFrame, order_col: str = "batch_no") -> list[DataFrame]:
    """Split ``df`` into ``REPLAY_RUNS`` consecutive ranges of the integer column ``order_col``, nulls first."""
    return [
        df.filter(range_filter) for range_filter in _build_range_filters(df, order_col)
    ]


@dataclass(frozen=True)
class LandingZone:
    """A stream's source directory (``folder``) and the staging directory of its pending batches (``waiting``)."""

    folder: Location
    waiting: Location

    def land(self, batch_index: int) -> None:
        """Atomically move a staged batch into ``folder``."""
        batch_dir = self.waiting / f"instalment={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self.folder / str(batch_index))


@contextmanager
def landing_for(
    df: DataFrame, order_col: str, as_text: str | None = None
) -> Iterator[LandingZone]:
    """Yield a temporary ``LandingZone`` with ``df`` staged in the same batches as ``split_into_batches``.

    All batches are written up front in one pass: as Parquet or, if ``as_text`` names a column, that column as text.
    """
    batch_index = F.coalesce(
        *(
            F.when(range_filter, i)
            for i, range_filter in enumerate(_build_range_filters(df, order_col))
        )
    )
    with ScratchFolder(df.sparkSession, "landing") as scratch:
        landing_zone = LandingZone(scratch / "landed", scratch / "waiting")
        landing_zone.folder.make_folder()
        (
            df.select(as_text or "*", batch_index.alias("instalment"))
            .write.partitionBy("instalment")
            .option("parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP)
            .save(landing_zone.waiting.uri, "text" if as_text else "parquet")
        )
        yield landing_zone


def _build_range_filters(df: DataFrame, order_col: str) -> list[Column]:
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = [
        min_value + (max_value - min_value + 1) * i // REPLAY_RUNS
        for i in range(REPLAY_RUNS + 1)
    ]
    filters = [
        F.col(order_col).between(start, end - 1) for start, end in pairwise(boundaries)
    ]
    filters[0] |= F.col(order_col).isNull()
    return filters
