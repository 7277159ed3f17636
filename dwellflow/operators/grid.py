"""Fixed-width time buckets aligned to the earliest timestamp in the data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellflow.functions.clock import floor_to
from dwellflow.functions.columns import ColumnOrName, as_column

_MAX_TIME = 2**63 - 1

# The first and last timestamps a grid must cover; both are None for empty input.
TimeRange = tuple[int | None, int | None]


@dataclass(frozen=True)
class Grid:
    """A sequence of ``size`` buckets, each ``step`` seconds wide, starting at ``origin``.

    Closed buckets include both endpoints, so a timestamp on a shared boundary falls into two buckets.
    Otherwise buckets are half-open: the start is inclusive and the end is exclusive.
    """

    origin: int
    size: int
    step: int
    closed: bool = True

    @classmethod
    def spanning(
        cls, first: int | None, last: int | None, step: int, closed: bool = True
    ) -> Grid:
        """Build a grid with buckets starting at ``first``, ``first + step``, ... up to and including ``last``."""
        if step < 1:
            raise ValueError(f"step must be at least 1, got {step}")
        if first is None or last is None or last < first:
            return cls(0, 0, step, closed)
        return cls(first, (last - first) // step + 1, step, closed)

    @classmethod
    def covering(
        cls,
        df: DataFrame,
        time_col: ColumnOrName,
        step: int,
        closed: bool = True,
        span: TimeRange | None = None,
    ) -> Grid:
        """Build a grid from the minimum to the maximum ``time_col``. Runs one aggregation unless ``span`` is given."""
        first, last = span or df.agg(F.min(time_col), F.max(time_col)).first()
        return cls.spanning(first, last, step, closed)

    @property
    def last_start(self) -> int:
        """The start of the last bucket; less than ``origin`` if the grid is empty."""
        return self.origin + (self.size - 1) * self.step

    def start_of(self, time_col: ColumnOrName) -> Column:
        """Return the latest bucket start at or before ``time_col``."""
        return floor_to(time_col, self.step, self.origin)

    def is_start(self, time_col: ColumnOrName) -> Column:
        """Return whether ``time_col`` is the start of a bucket in this grid."""
        time_col = as_column(time_col)
        return time_col.between(self.origin, self.last_start) & (
            self.start_of(time_col) == time_col
        )

    def starts(self, spark: SparkSession, output_col: str = "time") -> DataFrame:
        """Return one row per bucket, for reports that include empty buckets."""
        return spark.range(self.origin, self.last_start + 1, self.step).toDF(output_col)

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Emit each row once per bucket containing its ``time_col``, with the bucket start in the ``time`` column.

        Buckets are computed arithmetically, so this needs neither a join nor a shuffle.
        """
        timestamp = F.col(time_col)
        bucket_start = self.start_of(time_col)
        grid_end = min(self.last_start + self.step, _MAX_TIME)
        is_on_boundary = (
            F.lit(self.closed) & (timestamp == bucket_start) & (timestamp > self.origin)
        )
        bucket_starts = F.when(
            is_on_boundary, F.array(bucket_start - self.step, bucket_start)
        ).otherwise(F.array(bucket_start))
        return (
            df.filter(timestamp.between(self.origin, grid_end))
            .withColumn("time", F.explode(bucket_starts))
            .filter(F.col("time") <= self.last_start)
        )
