"""Streaming job that computes exact distinct device counts per minute and over a sliding five-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwellflow.functions.clock import MINUTE, floor_to
from dwellflow.operators.lateness import ALLOWED_LATENESS
from dwellflow.operators.presence import (
    BUCKETS_PER_PAGE,
    build_bucket_masks,
    count_devices_per_bucket,
    merge_masks,
)
from dwellflow.operators.records import sightings
from dwellflow.operators.tally import union_by_name
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Store, Table
from dwellflow.streaming.deliveries import buffer_until_complete, drain
from dwellflow.streaming.horizon import OPEN_DELIVERY, apply_watermark
from dwellflow.streaming.runner import AVAILABLE_NOW, Trigger, start_stream

MINUTE_COUNTS = Table("minutes", "time long, num long, recent_num long", time="time")
RECENT_MINUTES = 5
# Per-device bitmasks for the pages that still contain unpublished minutes.
_OPEN_BITMAPS = Table("open_pages", "mac string, page long, num long, recent_num long")
_JOB_NAME = "stream_people_flow"


def start_people_flow(
    detections: DataFrame,
    location: str,
    allowed_lateness: int = ALLOWED_LATENESS,
    trigger: Trigger = AVAILABLE_NOW,
    land_whole: bool = False,
) -> StreamingQuery:
    """Append each minute to ``MINUTE_COUNTS`` as soon as the watermark reaches the end of that minute.

    ``num`` is the number of distinct devices detected in the minute; ``recent_num`` also covers the previous four.
    """
    process_batch = buffer_until_complete(
        _update_minute_counts, OPEN_DELIVERY, land_whole
    )
    settings = {"job": _JOB_NAME, "allowed_lateness": allowed_lateness}
    return start_stream(
        sightings(detections), location, settings, process_batch, trigger
    )


def drain_people_flow(spark: SparkSession, location: str) -> None:
    """Flush the minutes that are still open. Call after the input has ended and the query has stopped."""
    drain(
        spark,
        location,
        _JOB_NAME,
        _update_minute_counts,
        OPEN_DELIVERY,
        _flush_open_minutes,
    )


def _flush_open_minutes(store: Store) -> None:
    store.write(
        MINUTE_COUNTS, _get_unpublished_minutes(store.read(_OPEN_BITMAPS), store)
    )


def _update_minute_counts(
    deliveries: DataFrame, store: Store, scratch: ScratchFolder
) -> None:
    accepted_sightings, watermark = apply_watermark(deliveries, store, scratch)
    first_open_minute = watermark - watermark % MINUTE
    minute = floor_to("time", MINUTE)
    new_masks = build_bucket_masks(
        accepted_sightings,
        minute,
        MINUTE,
        num=minute,
        recent_num=minute + (RECENT_MINUTES - 1) * MINUTE,
    )
    masks = union_by_name(store.read(_OPEN_BITMAPS), new_masks)
    store.write(
        MINUTE_COUNTS,
        _get_unpublished_minutes(masks, store).filter(
            F.col("time") < first_open_minute
        ),
    )
    store.rewrite(
        _OPEN_BITMAPS,
        merge_masks(
            masks.filter(F.col("page") > first_open_minute - BUCKETS_PER_PAGE * MINUTE)
        ),
    )
    store.progress["first_open"] = first_open_minute


def _get_unpublished_minutes(masks: DataFrame, store: Store) -> DataFrame:
    minute_counts = count_devices_per_bucket(masks, MINUTE)
    first_open_minute = store.progress.get("first_open")
    return (
        minute_counts
        if first_open_minute is None
        else minute_counts.filter(F.col("time") >= first_open_minute)
    )
