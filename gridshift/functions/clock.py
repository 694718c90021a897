"""Conversions between epoch milliseconds, UTC dates and the market's local time.

These functions never cast between dates and timestamps, so the session time zone has no effect.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_millis,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_millis,
    weekday,
    when,
)

from gridshift.domain import MARKET_TIMEZONE

QUARTER_HOUR_MS = 900_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def yesterday() -> date:
    """Return the last complete UTC day, the default run date for daily jobs."""
    return datetime.now(UTC).date() - timedelta(days=1)


def _wall_clock_ms(epoch_ms: Column | str) -> Column:
    return unix_millis(from_utc_timestamp(timestamp_millis(epoch_ms), MARKET_TIMEZONE))


def _ms_to_date(millis: Column) -> Column:
    return date_from_unix_date(floor(millis / DAY_MS).cast("int"))


def local_date(epoch_ms: Column | str = "timestamp_ms") -> Column:
    """Convert epoch milliseconds to a market date, accounting for daylight saving time."""
    return _ms_to_date(_wall_clock_ms(epoch_ms))


def local_month(epoch_ms: Column | str = "timestamp_ms") -> Column:
    """Convert epoch milliseconds to the first day of the month in the market time zone."""
    return trunc(local_date(epoch_ms), "month")


def local_hour(epoch_ms: Column | str = "timestamp_ms") -> Column:
    """Convert epoch milliseconds to the hour of day (0 to 23) in the market time zone."""
    return floor(pmod(_wall_clock_ms(epoch_ms), DAY_MS) / HOUR_MS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _ms_to_date(unix_millis(timestamp))


def utc_midnight_ms(date_col: Column | str) -> Column:
    """Return the start of a UTC day in epoch milliseconds."""
    return unix_date(date_col).cast("bigint") * DAY_MS


def local_midnight_ms(date_col: Column | str) -> Column:
    """Return the start of a market date in epoch milliseconds."""
    return unix_millis(
        to_utc_timestamp(timestamp_millis(utc_midnight_ms(date_col)), MARKET_TIMEZONE)
    )


def next_midnight_ms(date_col: Column | str) -> Column:
    """Return the exclusive end of a market date (23 to 25 hours long) in epoch milliseconds."""
    return local_midnight_ms(date_add(date_col, 1))


def in_date_range(start_date: date, end_date: date) -> Column:
    """Return true for points with a market date from ``start_date`` to ``end_date``, inclusive.

    The predicate compares ``timestamp_ms`` with two constants. Unlike a filter on the derived
    date, it is pushed down to the Parquet reader, which can then skip entire row groups.
    """
    epoch_ms = col("timestamp_ms")
    return (epoch_ms >= local_midnight_ms(lit(start_date))) & (
        epoch_ms < next_midnight_ms(lit(end_date))
    )


def interval_ms(day_ms: int = DAY_MS) -> Column:
    """Return the sampling interval of the row's resolution, using ``day_ms`` for daily data."""
    resolution = col("resolution")
    return (
        when(resolution == "quarterhour", QUARTER_HOUR_MS)
        .when(resolution == "hour", HOUR_MS)
        .otherwise(day_ms)
        .cast("bigint")
    )


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date_col) >= 5
