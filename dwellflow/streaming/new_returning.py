"""Streaming job that classifies each device as new or returning, once per day on which it visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwellflow.functions.clock import day_start
from dwellflow.operators.records import filter_device_visits
from dwellflow.operators.tally import union_by_name
from dwellflow.plans.touched import AffectedDevices, device_state_table
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Store, Table
from dwellflow.streaming.deliveries import buffer_until_complete, drain
from dwellflow.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start_stream,
    materialize_with_partitions,
)

DEVICE_CLASSIFICATIONS = Table(
    "announcements",
    "mac string, day_start long, batch_no long, is_new boolean",
    time="day_start",
)
FIRST_VISIT_DAYS = device_state_table("earliest_days", "mac string, day_start long")
_OPEN_DELIVERY = Table("open_delivery", "mac string, in_time long, batch_no long")
_JOB_NAME = "stream_new_returning"


def start_new_returning(
    visits: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW,
    land_whole: bool = False,
) -> StreamingQuery:
    """Append a row to ``DEVICE_CLASSIFICATIONS`` when a device and UTC day first appear in a completed delivery.

    The device is new unless that delivery or an earlier one has a visit from it on an earlier day. Rows are
    never updated, so a late-arriving visit can cause a device to be classified as new twice.
    """
    process_batch = buffer_until_complete(_classify_devices, _OPEN_DELIVERY, land_whole)
    return start_stream(
        filter_device_visits(visits),
        location,
        {"job": _JOB_NAME},
        process_batch,
        trigger,
    )


def drain_new_returning(spark: SparkSession, location: str) -> None:
    """Classify the devices in the final delivery. Call after the input has ended and the query has stopped."""
    drain(spark, location, _JOB_NAME, _classify_devices, _OPEN_DELIVERY)


def _classify_devices(visits: DataFrame, store: Store, scratch: ScratchFolder) -> None:
    day = F.col("day_start")
    batch_no = F.col("batch_no")
    device_days = visits.groupBy("mac", day_start("in_time").alias("day_start")).agg(
        F.min(batch_no).alias("batch_no")
    )
    incoming_days, week_partitions = materialize_with_partitions(
        device_days, DEVICE_CLASSIFICATIONS, scratch
    )
    affected_devices = AffectedDevices(
        store, incoming_days.select("mac").distinct(), scratch
    )
    # Outside the weekly partitions affected by these deliveries, only a device's first visit day is needed.
    first_visit_days = affected_devices.read(FIRST_VISIT_DAYS)
    existing_days = union_by_name(
        affected_devices.read(DEVICE_CLASSIFICATIONS, week_partitions), first_visit_days
    )

    device_window = Window.partitionBy("mac").orderBy(day)
    prior_days_window = device_window.rangeBetween(Window.unboundedPreceding, -1)
    is_returning = F.col("known_day").isNotNull() | (F.col("earlier_batch") <= batch_no)
    classifications = (
        union_by_name(
            existing_days.select("mac", day, day.alias("known_day")), incoming_days
        )
        .withColumn("known_day", F.max("known_day").over(device_window))
        .withColumn("earlier_batch", F.min(batch_no).over(prior_days_window))
        .filter(~F.col("known_day").eqNullSafe(day))
        .withColumn("is_new", ~F.coalesce(is_returning, F.lit(False)))
    )
    store.write(DEVICE_CLASSIFICATIONS, classifications)
    affected_devices.replace(
        FIRST_VISIT_DAYS,
        union_by_name(first_visit_days, incoming_days)
        .groupBy("mac")
        .agg(F.min(day).alias("day_start")),
    )
