"""Time bucketing by UTC hour, day, week and fixed interval.

All calculations use epoch milliseconds, so bucket boundaries are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topictide.functions.json_values import parse_digits_as_long

SECOND_MS = 1_000
HOUR_MS = 3_600 * SECOND_MS
DAY_MS = 24 * HOUR_MS

TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}


def parse_epoch_ms(text: Column) -> Column:
    """Parse 1 to 13 ASCII digits as epoch milliseconds, returning null for any other input."""
    return parse_digits_as_long(text, 13)


def floor_ms(epoch_ms: Column, step_ms: int) -> Column:
    """Round ``epoch_ms`` down to a multiple of ``step_ms``."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(step_ms))


def hour_start(epoch_ms: Column) -> Column:
    """Return the timestamp at the start of the UTC hour."""
    return F.timestamp_millis(floor_ms(epoch_ms, HOUR_MS))


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date((floor_ms(epoch_ms, DAY_MS) / DAY_MS).cast("int"))


def day_start(day: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_millis(F.unix_date(day).cast("bigint") * DAY_MS)


def week_start(epoch_ms: Column) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    day = utc_day(epoch_ms)
    return F.date_sub(day, F.weekday(day))


def interval_end(epoch_ms: Column, interval_seconds: int) -> Column:
    """Return the first epoch-aligned interval boundary strictly after ``epoch_ms``."""
    step_ms = interval_seconds * SECOND_MS
    return F.timestamp_millis(floor_ms(epoch_ms, step_ms) + step_ms)


def hour_label(epoch_ms: Column) -> Column:
    """Format the UTC hour as ``yyyyMMddHH0000``."""
    hour = F.floor(F.pmod(epoch_ms, F.lit(DAY_MS)) / HOUR_MS)
    day = F.replace(utc_day(epoch_ms).cast("string"), F.lit("-"), F.lit(""))
    return F.concat(day, F.lpad(hour.cast("string"), 2, "0"), F.lit("0000"))


def label_to_epoch(label: Column, unit: str) -> Column:
    """Convert a UTC ``yyyyMMddHHmmss`` label to epoch time in ``s``, ``ms``, ``us`` or ``ns``."""
    timestamp = F.try_to_timestamp(
        F.concat(label, F.lit("Z")), F.lit("yyyyMMddHHmmssX")
    )
    return F.unix_seconds(timestamp) * TICKS_PER_SECOND[unit]
