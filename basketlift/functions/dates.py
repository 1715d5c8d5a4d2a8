"""Arithmetic on wall-clock times (`timestamp_ntz`), independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal. `lit` would interpret the datetime in the local time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of elapsed 24-hour days, floored: 12 hours is 0 and -12 hours is -1.

    `datediff` counts date boundaries and `timestampdiff` truncates towards zero, so neither is equivalent.
    """
    elapsed = end - start
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    return (
        truncated_days - (elapsed < F.make_dt_interval(truncated_days)).cast("int")
    ).cast("long")


def within_days(timestamp: Column, cutoff: datetime, days: int) -> Column:
    """Return whether `elapsed_days(timestamp, cutoff) <= days`, using a single comparison.

    Elapsed days are floored, so `days=7` looks back 7 days 23:59:59.
    """
    return timestamp > wall_clock(cutoff - timedelta(days=days + 1))


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert an instant to local time in `time_zone`. A cast would use the session time zone instead."""
    utc = wall_clock(datetime(1970, 1, 1)) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
