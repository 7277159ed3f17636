"""Time-based train/test split that keeps the holdout period out of model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, day_start


def holdout_start(visits: DataFrame, days: int) -> int | None:
    """Return the start of the last ``days`` UTC days, ending on the latest arrival's day; None without arrivals."""
    last_day = visits.agg(day_start(F.max("in_time"))).first()[0]
    return None if last_day is None else last_day - (days - 1) * DAY
