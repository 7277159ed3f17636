"""One-minute and five-minute reports on foot traffic, arrivals, bounces and departures.

Buckets are aligned to the start of the data and include both endpoints by default. Empty buckets are
omitted. Callers that already know the buckets' time range can pass it as ``span`` to save a scan.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import FIVE_MINUTES, MINUTE
from dwellflow.functions.measures import rounded_ratio, stay_counters
from dwellflow.operators.grid import Grid, TimeRange
from dwellflow.operators.presence import build_bucket_masks, count_devices_per_bucket
from dwellflow.operators.records import flow_lookup, sightings, filter_not_null
from dwellflow.rules import STAY_LIMITS, StayLimits

DepartureAnchor = Literal["first_in", "min_out"]


def count_arrivals(
    visits: DataFrame,
    step: int = MINUTE,
    closed: bool = True,
    span: TimeRange | None = None,
) -> DataFrame:
    """Count the visits that start in each bucket, as (time, num)."""
    return count_per_bucket(
        visits, "in_time", Grid.covering(visits, "in_time", step, closed, span)
    )


def come_in_rate(
    visits: DataFrame,
    people_flow: DataFrame,
    step: int = MINUTE,
    closed: bool = True,
    span: TimeRange | None = None,
) -> DataFrame:
    """Count arrivals per bucket and compute ``in_rate``, their ratio to the people flow at the bucket's start.

    The rate is null where the people counter's reading is missing or 0.
    """
    return (
        count_arrivals(visits, step, closed, span)
        .join(flow_lookup(people_flow), "time", "left")
        .select("time", "num", rounded_ratio("num", "flow_num").alias("in_rate"))
    )


def bounce_rate(
    visits: DataFrame,
    step: int = FIVE_MINUTES,
    limits: StayLimits = STAY_LIMITS,
    closed: bool = True,
    span: TimeRange | None = None,
) -> DataFrame:
    """Compute the visit count, bounce count and bounce rate for the visits that start in each bucket."""
    buckets = Grid.covering(visits, "in_time", step, closed, span)
    return aggregate_bounces(buckets.assign(visits, "in_time"), F.col("time"), limits)


def aggregate_bounces(
    visits: DataFrame, bucket: Column, limits: StayLimits = STAY_LIMITS
) -> DataFrame:
    """Aggregate bounce metrics by any bucket expression. Also supports streaming DataFrames."""
    return (
        visits.groupBy(bucket.alias("time"))
        .agg(*stay_counters(limits))
        .select(
            "time",
            rounded_ratio("jump_num", "visit_num").alias("jump_rate"),
            "jump_num",
            "visit_num",
        )
    )


def departures(
    visits: DataFrame,
    step: int = FIVE_MINUTES,
    anchor: DepartureAnchor = "first_in",
    closed: bool = True,
    span: TimeRange | None = None,
) -> DataFrame:
    """Count the visits that end in each bucket, as (time, num).

    With ``first_in``, buckets run from the ``out_time`` of the earliest arrival to that of the latest, and
    departures outside them are not counted. With ``min_out``, buckets cover every departure.
    """
    if anchor == "first_in":
        visits = filter_not_null(visits, "in_time", "out_time")
        visit = F.struct("in_time", "out_time")
        first, last = (
            span
            or visits.agg(F.min(visit)["out_time"], F.max(visit)["out_time"]).first()
        )
        buckets = Grid.spanning(first, last, step, closed)
    elif anchor == "min_out":
        buckets = Grid.covering(visits, "out_time", step, closed, span)
    else:
        raise ValueError(f"anchor must be 'first_in' or 'min_out', got {anchor!r}")
    return count_per_bucket(visits, "out_time", buckets)


def passer_flow(detections: DataFrame, buckets: Grid) -> DataFrame:
    """Measure people flow as the number of distinct devices detected in each bucket, as (time, num)."""
    bucketed_sightings = buckets.assign(sightings(detections), "time")
    bucket = F.col("time")
    return count_devices_per_bucket(
        build_bucket_masks(
            bucketed_sightings, bucket, buckets.step, buckets.origin, num=bucket
        ),
        buckets.step,
    )


def passer_flow_for(
    detections: DataFrame, visits: DataFrame, step: int = MINUTE
) -> DataFrame:
    """Compute ``passer_flow`` on the same buckets that ``come_in_rate`` looks up for these visits."""
    return passer_flow(detections, Grid.covering(visits, "in_time", step))


def count_per_bucket(df: DataFrame, time: str, buckets: Grid) -> DataFrame:
    """Count the rows whose ``time`` column falls in each bucket, as (time, num)."""
    return buckets.assign(df, time).groupBy("time").agg(F.count("*").alias("num"))
