"""Date and time arithmetic of the warehouse, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds / 60, truncated toward zero, as int; negative when end precedes start."""
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return (seconds / F.lit(60)).cast("int")


def age_years(born: Column | str, on: Column | str) -> Column:
    """Whole 365-day periods from ``born`` to ``on``, truncated toward zero (not calendar years)."""
    return (F.datediff(_col(on), _col(born)) / F.lit(365)).cast("int")


def weekday_name(d: Column | str) -> Column:
    """English three-letter weekday name: Mon, Tue, ... Sun."""
    return F.date_format(_col(d), "E")


def time_of_day(ts: Column | str) -> Column:
    """Minute of the day as zero-padded 24-hour text HH:mm."""
    return F.date_format(_col(ts), "HH:mm")


def hours_between(earlier: Column | str, later: Column | str) -> Column:
    """(later - earlier) in hours, as double, to the microsecond."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros / F.lit(3_600_000_000.0)


def hour_of_day(time_text: Column | str) -> Column:
    """Hour 0-23 of zero-padded HH:mm text (NULL for NULL)."""
    return F.substring(_col(time_text), 1, 2).cast("int")
