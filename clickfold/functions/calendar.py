"""Calendar parts of event times, always in UTC.

Parts are computed from the epoch microseconds of the timestamp, so they do not
depend on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# The dashboard shows hours shifted by the shop's UTC+7 offset, without wrapping past 23.
HOUR_OFFSET = 7


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """The UTC hour (0..23) of a timestamp."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_of_day(ts: Column, offset: int = HOUR_OFFSET) -> Column:
    """UTC hour plus a fixed offset, not wrapped (7..30 for the default offset)."""
    return (utc_hour(ts) + F.lit(offset)).cast("int")


def calendar_columns(ts: Column, offset: int = HOUR_OFFSET) -> dict[str, Column]:
    """interaction_date, year, month, day_in_month, day_of_week (1 = Sunday) and hour_of_day."""
    date = utc_date(ts)
    return {
        "interaction_date": date,
        "year": F.year(date),
        "month": F.month(date),
        "day_in_month": F.dayofmonth(date),
        "day_of_week": F.dayofweek(date),
        "hour_of_day": hour_of_day(ts, offset),
    }
