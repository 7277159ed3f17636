"""UTC calendar arithmetic on epoch seconds.

All functions use integer arithmetic, so results do not depend on the session time zone, and timestamps
from unset or millisecond clocks need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellflow.functions.columns import ColumnOrName, as_column, integer_divide

MINUTE = 60
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The Unix epoch was a Thursday; weeks start on Monday.
FIRST_MONDAY = 4 * DAY
# The Gregorian calendar repeats every 400 years.
_DAYS_IN_CALENDAR_CYCLE = 146_097


def floor_to(time: ColumnOrName, step: int, origin: int = 0) -> Column:
    """Round ``time`` down to the nearest ``origin + k * step``."""
    time = as_column(time)
    remainder = F.pmod(time, F.lit(step))
    if origin % step:
        remainder = F.pmod(remainder - origin % step, F.lit(step))
    return time - remainder


def bucket_index(time: ColumnOrName, step: int) -> Column:
    """Return ``floor(time / step)``. Unlike the bucket start, this cannot overflow for any 64-bit timestamp."""
    time = as_column(time)
    return integer_divide(time, step) - (time % step < 0).cast("int")


def ceil_to(time: ColumnOrName, step: int) -> Column:
    """Round ``time`` up to the nearest multiple of ``step``."""
    return -floor_to(-as_column(time), step)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return floor_to(time, HOUR)


def day_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of the day."""
    return floor_to(time, DAY)


def week_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of the week (Monday)."""
    return floor_to(time, WEEK, FIRST_MONDAY)


def month_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of the month, even for years outside the range of date types."""
    day_in_cycle = F.pmod(
        integer_divide(day_start(time), DAY), F.lit(_DAYS_IN_CALENDAR_CYCLE)
    )
    day_of_month = F.dayofmonth(F.date_from_unix_date(day_in_cycle.cast("int")))
    return day_start(time) - (day_of_month - 1) * DAY


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return integer_divide(as_column(time) - day_start(time), HOUR).cast("int")


def weekday(time: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return integer_divide(as_column(time) - week_start(time), DAY).cast("int") + 1


def is_weekend(time: ColumnOrName) -> Column:
    """Return whether ``time`` falls on a Saturday or Sunday."""
    return weekday(time) >= 6
