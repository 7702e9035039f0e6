"""Wall-clock time helpers as Spark Column expressions.

Punch times are local wall-clock values (``timestamp_ntz``). Everything here
stays zone-free: minutes of the day are integers, weeks start on Monday via
``trunc(date, 'week')``, and timestamps are rebuilt from a date plus a number
of minutes, never through ``date_trunc`` (which returns a zoned timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of_day(ts: Column | str) -> Column:
    """Minutes after midnight of a timestamp, seconds dropped (0..1439)."""
    t = _col(ts)
    return F.hour(t) * 60 + F.minute(t)


def ntz_at_minute(d: Column | str, minute: Column | str) -> Column:
    """The ``timestamp_ntz`` at ``minute`` minutes after midnight of date ``d``."""
    return _col(d).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), _col(minute).cast("int"), F.lit(0)
    )


def minute_floor(ts: Column | str) -> Column:
    """A punch time with seconds and fractions dropped, still ``timestamp_ntz``."""
    t = _col(ts)
    return ntz_at_minute(F.to_date(t), minute_of_day(t))


def week_monday(d: Column | str) -> Column:
    """The Monday on or before a date (weeks start on Monday)."""
    return F.trunc(F.to_date(_col(d)), "week")


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` as a bigint."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end)).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds (with fractions) from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def iso_weekday(d: Column | str) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(d)) + 5) % 7 + 1).cast("int")
