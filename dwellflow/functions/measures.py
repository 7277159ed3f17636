"""Rate and stay-time metrics used in the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellflow.functions.columns import ColumnOrName, as_column, total, integer_divide
from dwellflow.rules import STAY_LIMITS, StayLimits

STAY_COUNTERS = ("visit_num", "jump_num", "deep_num", "stay_sum", "stay_num")


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` rounded half-up to two decimals, or null if ``denominator`` is null or 0.

    Uses integer arithmetic because rounding the floating-point quotient gives the wrong result for ties
    such as 29/200.
    """
    numerator, denominator = (
        as_column(count).cast("decimal(20, 0)") for count in (numerator, denominator)
    )
    return F.when(
        denominator != 0,
        integer_divide(numerator * 200 + denominator, denominator * 2) / 100,
    )


def stay_counters(limits: StayLimits = STAY_LIMITS) -> list[Column]:
    """Return the ``STAY_COUNTERS`` aggregates of ``stay_time``, which add and subtract exactly across groups."""
    stay_time = F.col("stay_time")
    return [
        F.count("*").alias("visit_num"),
        F.count_if(stay_time <= limits.bounce).alias("jump_num"),
        F.count_if(stay_time >= limits.deep).alias("deep_num"),
        total(stay_time.cast("decimal(20, 0)")).alias("stay_sum"),
        F.count(stay_time).alias("stay_num"),
    ]


def mean_stay() -> Column:
    """Compute ``avg_stay_time`` from the stay counters, or null if there are no non-null stay times."""
    return F.try_divide(F.col("stay_sum").cast("double"), "stay_num").alias(
        "avg_stay_time"
    )


def stay_rates(
    bounce_alias: str = "jump_rate", deep_alias: str = "deep_rate"
) -> list[Column]:
    """Compute the bounce rate, deep-visit rate and mean stay time from the stay counters."""
    bounce_rate = rounded_ratio("jump_num", "visit_num")
    deep_rate = rounded_ratio("deep_num", "visit_num")
    return [bounce_rate.alias(bounce_alias), deep_rate.alias(deep_alias), mean_stay()]


def daily_rates() -> list[Column]:
    """Return ``stay_rates`` aliased to the daily report's column names."""
    return stay_rates("jump_out_rate", "deep_in_rate")


def count_distinct_small(value: Column) -> Column:
    """Count distinct integers from 0 to 63 using a bitmask, which avoids a second shuffle."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.cast("int"))
    return F.bit_count(F.bit_or(bit)).cast("long")
