"""Detection of late sightings, using watermarks derived from earlier deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.clock import HOUR

ALLOWED_LATENESS = HOUR


def compute_delivery_watermarks(
    sightings_df: DataFrame, initial_watermark: int | None = None
) -> DataFrame:
    """Return (batch_no, mark) per delivery: the maximum event time of all lower-numbered deliveries, or null if none.

    ``initial_watermark`` is the maximum event time of any deliveries that preceded ``sightings_df``.
    """
    preceding_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.greatest(
        F.max("newest").over(preceding_window), F.lit(initial_watermark).cast("long")
    )
    return (
        sightings_df.groupBy("batch_no")
        .agg(F.max("time").alias("newest"))
        .select("batch_no", watermark.alias("mark"))
    )


def is_late(allowed_lateness: int = ALLOWED_LATENESS) -> Column:
    """Return whether a sighting is more than ``allowed_lateness`` seconds behind its delivery's watermark, ``mark``."""
    return F.coalesce(F.col("time") < F.col("mark") - allowed_lateness, F.lit(False))
