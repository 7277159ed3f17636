"""Event-time watermarking for a stream of sighting deliveries.

Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on how files are grouped
into micro-batches. This watermark advances once per complete delivery instead, so processing a backlog in one
micro-batch gives the same result as the live stream.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.operators.joins import broadcast_if_small
from dwellflow.operators.lateness import compute_delivery_watermarks, is_late
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Store, Table

logger = logging.getLogger(__name__)

OPEN_DELIVERY = Table("open_delivery", "mac string, time long, batch_no long")


def apply_watermark(
    sightings: DataFrame, store: Store, scratch: ScratchFolder
) -> tuple[DataFrame, int]:
    """Drop late sightings from complete deliveries, and return the remaining rows and the new watermark.

    Reads ``allowed_lateness`` from the store's settings, and updates ``newest`` and ``late_rows`` in its progress.
    """
    progress = store.progress
    allowed_lateness = store.settings["allowed_lateness"]
    watermarked = sightings.join(
        broadcast_if_small(
            compute_delivery_watermarks(sightings, progress.get("newest")), scratch
        ),
        "batch_no",
    )
    max_event_time = F.greatest(
        F.max("time"), F.lit(progress.get("newest")).cast("long")
    )
    late_count, progress["newest"] = watermarked.agg(
        F.count_if(is_late(allowed_lateness)), max_event_time
    ).first()
    progress["late_rows"] = progress.get("late_rows", 0) + late_count
    logger.info(
        "dropped %d late sightings, %d since the start",
        late_count,
        progress["late_rows"],
    )
    return (
        watermarked.filter(~is_late(allowed_lateness)).select("mac", "time"),
        progress["newest"] - allowed_lateness,
    )
