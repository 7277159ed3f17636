"""Dashboard tables updated from a stream of visits. Late visits are never dropped; their time bucket is updated."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwellflow.functions.clock import FIVE_MINUTES, MINUTE, WEEK, floor_to
from dwellflow.functions.columns import total
from dwellflow.functions.measures import rounded_ratio
from dwellflow.operators.records import arrivals, is_valid_reading, filter_not_null
from dwellflow.operators.running import RunningAggregate, with_running_aggregates
from dwellflow.operators.tally import union_by_name
from dwellflow.reports.traffic import aggregate_bounces
from dwellflow.rules import STAY_LIMITS, StayLimits
from dwellflow.session import session_settings
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Settings, Store, Table
from dwellflow.streaming.runner import (
    AVAILABLE_NOW,
    ApplyBatch,
    Trigger,
    start_stream,
    materialize_with_partitions,
)

BOUNCE_RATE = Table(
    "bounce_rate",
    "time long, jump_rate double, jump_num long, visit_num long",
    "time",
    4 * WEEK,
)
MOVEMENTS = Table(
    "movements",
    "time long, in_num long, out_num long, inside_num long",
    "time",
    4 * WEEK,
)
COME_IN_RATE = Table(
    "come_in_rate", "time long, num long, flow_num long, in_rate double", "time"
)
_PER_SECOND_COUNTS = Table(
    "seconds", "time long, arrival_num long, flow_num long", "time"
)

# The state store holds one row per five minutes, about 100,000 a year, regardless of visit volume. Each state
# partition writes a file per micro-batch, so use fewer partitions than a shuffle of the visits would.
_CORES_PER_STATE_PARTITION = 4


def start_bounce_rate(
    visits: DataFrame,
    location: str,
    limits: StayLimits = STAY_LIMITS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that maintains ``BOUNCE_RATE``, with one row per clock-aligned five-minute bucket."""
    report = aggregate_bounces(
        arrivals(visits), floor_to("in_time", FIVE_MINUTES), limits
    )
    return _start_dashboard_stream(
        report,
        location,
        {"job": "stream_bounce_rate", **asdict(limits)},
        _upsert_bounce_rate,
        trigger,
    )


def start_arrivals_departures(
    visits: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains ``MOVEMENTS``: arrivals, departures and ending occupancy per five-minute bucket."""
    movements = (
        visits.filter(F.col("out_time") >= F.col("in_time"))
        .select(F.posexplode(F.array("in_time", "out_time")).alias("leaves", "time"))
        .groupBy(floor_to("time", FIVE_MINUTES).alias("time"))
        .agg(
            F.count_if(F.col("leaves") == 0).alias("in_num"),
            F.count_if(F.col("leaves") == 1).alias("out_num"),
        )
    )
    return _start_dashboard_stream(
        movements,
        location,
        {"job": "stream_arrivals_departures"},
        _upsert_movements,
        trigger,
    )


def start_come_in_rate(
    visits: DataFrame,
    people_flow: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that maintains ``COME_IN_RATE``: arrivals in the minute from each reading, both ends inclusive.

    Either input may lag the other by any amount. A stream-stream join would have to keep every visit in state
    to allow that, so both inputs are instead aggregated to one stored row per second.
    """
    arrival_events = arrivals(visits).select(
        F.col("in_time").alias("time"), F.lit(1).alias("arrival_num")
    )
    readings = people_flow.filter(is_valid_reading()).select(
        "time", F.col("num").alias("flow_num")
    )
    return start_stream(
        union_by_name(arrival_events, readings),
        location,
        {"job": "stream_come_in_rate"},
        _update_come_in_rate,
        trigger,
    )


def _start_dashboard_stream(
    counts: DataFrame,
    location: str,
    settings: Settings,
    upsert_batch: ApplyBatch,
    trigger: Trigger,
) -> StreamingQuery:
    """Run the streaming aggregation ``counts`` in update mode, passing changed rows to ``upsert_batch``."""
    spark = counts.sparkSession
    state_partitions = math.ceil(
        spark.sparkContext.defaultParallelism / _CORES_PER_STATE_PARTITION
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return start_stream(counts, location, settings, upsert_batch, trigger, "update")


def _upsert_bounce_rate(
    batch_df: DataFrame, store: Store, scratch: ScratchFolder
) -> None:
    updates, partitions = materialize_with_partitions(batch_df, BOUNCE_RATE, scratch)
    store.write(
        BOUNCE_RATE,
        _upsert_by_time(store.read(BOUNCE_RATE, partitions), updates),
        replacing=partitions,
    )


def _upsert_movements(
    batch_df: DataFrame, store: Store, scratch: ScratchFolder
) -> None:
    """Upsert changed buckets and recompute occupancy. A visit only affects the buckets from arrival to departure."""
    updates, updated_partitions = materialize_with_partitions(
        batch_df, MOVEMENTS, scratch
    )
    if not updated_partitions:
        return
    partitions = range(min(updated_partitions), max(updated_partitions) + 1)
    net_change = F.col("in_num") - F.col("out_num")
    initial_occupancy = (
        store.read(MOVEMENTS, range(partitions.start)).agg(total(net_change)).scalar()
    )
    movements = _upsert_by_time(
        store.read(MOVEMENTS, partitions).drop("inside_num"), updates
    )
    movements = with_running_aggregates(
        movements, [], "time", came_since=RunningAggregate.sum(net_change)
    )
    store.write(
        MOVEMENTS,
        movements.withColumn(
            "inside_num", initial_occupancy + F.col("came_since") + net_change
        ),
        partitions,
    )


def _upsert_by_time(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return union_by_name(existing.join(updates, "time", "left_anti"), updates)


def _update_come_in_rate(
    batch_df: DataFrame, store: Store, scratch: ScratchFolder
) -> None:
    new_counts, weeks = materialize_with_partitions(
        _aggregate_per_second(batch_df), _PER_SECOND_COUNTS, scratch
    )
    store.write(
        _PER_SECOND_COUNTS,
        _aggregate_per_second(
            union_by_name(store.read(_PER_SECOND_COUNTS, weeks), new_counts)
        ),
        replacing=weeks,
    )

    # Readings at the end of a week count arrivals from the next week, so recompute the preceding weeks too.
    affected_weeks = weeks | {week - 1 for week in weeks}
    minute = floor_to("time", MINUTE)
    readings = filter_not_null(
        store.read(_PER_SECOND_COUNTS, affected_weeks), "flow_num"
    ).select(
        "time", "flow_num", F.explode(F.array(minute, minute + MINUTE)).alias("minute")
    )
    arrival_counts = filter_not_null(
        store.read(_PER_SECOND_COUNTS, affected_weeks | {week + 1 for week in weeks}),
        "arrival_num",
    ).select(F.col("time").alias("in_time"), "arrival_num", minute.alias("minute"))
    report = (
        readings.join(arrival_counts, "minute")
        .filter(F.col("in_time").between(F.col("time"), F.col("time") + MINUTE))
        .groupBy("time", "flow_num")
        .agg(F.sum("arrival_num").alias("num"))
        .withColumn("in_rate", rounded_ratio("num", "flow_num"))
    )
    store.write(COME_IN_RATE, report, replacing=affected_weeks)


def _aggregate_per_second(df: DataFrame) -> DataFrame:
    return df.groupBy("time").agg(
        F.sum("arrival_num").alias("arrival_num"), F.min("flow_num").alias("flow_num")
    )
