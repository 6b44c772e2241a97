"""Text keys: case folding for grouping and joining, and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column) -> Column:
    """Case-insensitive key: Unicode upper case, white space kept."""
    return F.upper(c)


def month_label(ts: Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by 1, across year ends too."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_index_label(idx: Column) -> Column:
    """Inverse of ``month_index`` as a 'yyyy-MM' label."""
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"))


_EPOCH = "1970-01-01"


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a zone-less time, read as a wall clock.

    Built from calendar fields, so no session time zone (and no daylight
    saving gap) takes part.
    """
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH).cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wall_clock_instant(ts: Column) -> Column:
    """A zone-less time as the instant with the same wall clock in UTC (for event-time windows)."""
    return F.timestamp_seconds(wall_clock_seconds(ts))


def wall_clock_from_instant(instant: Column) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC wall clock of an instant, zone-less."""
    secs = F.unix_seconds(instant)
    day = F.date_add(F.lit(_EPOCH).cast("date"), F.floor(secs / 86400).cast("int"))
    rest = F.pmod(secs, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / 3600).cast("int"), F.floor(F.pmod(rest, F.lit(3600)) / 60).cast("int"),
        F.pmod(rest, F.lit(60)).cast("decimal(8,6)"),
    )
