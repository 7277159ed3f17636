"""Running aggregates that avoid processing an entire key or table in a single task.

The ordering column is split into blocks, and a window function runs within each block. The carry-over
from preceding blocks is computed from one summary row per block and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY
from dwellflow.functions.columns import ColumnOrName, as_column, integer_divide

Aggregate = Callable[[ColumnOrName], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value``, with a function that combines two partial results."""

    value: Column
    aggregate: Aggregate
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: ColumnOrName) -> RunningAggregate:
        """Create a running sum, which is 0 when there are no values."""
        return cls(
            as_column(value), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    @classmethod
    def max(cls, value: ColumnOrName) -> RunningAggregate:
        """Create a running maximum, which is null when there are no values."""
        return cls(as_column(value), F.max, F.greatest)

    @classmethod
    def min(cls, value: ColumnOrName) -> RunningAggregate:
        """Create a running minimum, which is null when there are no values."""
        return cls(as_column(value), F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    descending: bool = False,
    block_size: int = DAY,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated over the rows with the same key that precede in ``order_col``.

    ``df`` must be unique on ``keys`` and the integer ``order_col``, all non-null; ``keys`` may be empty. Each
    window partition holds at most ``block_size`` values of ``order_col`` on either side of zero.
    """
    blocked_df = df.withColumn("block", integer_divide(order_col, block_size))
    return with_blockwise_running_aggregates(
        blocked_df, keys, order_col, measures, descending
    ).drop("block")


def with_blockwise_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Mapping[str, RunningAggregate],
    descending: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Like ``with_running_aggregates``, for input that already has a ``block`` column increasing with ``order_col``.

    Pass ``totals``, with one pre-aggregated row per block, to avoid evaluating ``df`` twice.
    """

    def preceding_window(partition_cols: Sequence[str], sort_col: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(sort_col) if descending else sort_col
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_keys = [*keys, "block"]
    if totals is None:
        aggregates = (
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
        block_summaries = df.groupBy(*block_keys).agg(*aggregates)
    else:
        block_summaries = totals.select(
            *block_keys,
            *(measure.value.alias(name) for name, measure in measures.items()),
        )
    carryover_cols = {
        name: measure.aggregate(name).over(preceding_window(keys, "block"))
        for name, measure in measures.items()
    }
    carryover_df = block_summaries.withColumns(carryover_cols).dropna(
        "all", subset=list(measures)
    )
    running_cols = (
        measure.combine(
            F.col(name),
            measure.aggregate(measure.value).over(
                preceding_window(block_keys, order_col)
            ),
        ).alias(name)
        for name, measure in measures.items()
    )
    # A hash join on the window's partition keys avoids an extra shuffle and sort of the input.
    return df.join(carryover_df.hint("shuffle_hash"), block_keys, "left").select(
        *df.columns, *running_cols
    )


def cumulative_window(period_col: str) -> WindowSpec:
    """Return an unpartitioned window for running totals over a final report with one row per day or delivery."""
    return Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
