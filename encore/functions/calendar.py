"""Calendar parts of epoch-millisecond timestamps, independent of session time zone.

Two readings of an epoch-ms value are used:

* the *time-dimension* reading: whole seconds since 1970-01-01 00:00:00, the
  milliseconds dropped by division that truncates toward zero (so -1500 ms is
  1969-12-31 23:59:59), as the warehouse's time table defines it;
* the *UTC instant* reading: the exact instant, used by day-level activity
  reports ("the date of ts in UTC").

Both produce TIMESTAMP_NTZ values built by interval arithmetic on a fixed
epoch literal, so nothing depends on ``spark.sql.session.timeZone`` and every
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts_ms: str | Column) -> Column:
    """Whole seconds of an epoch-ms value; the division truncates toward zero."""
    c = _col(ts_ms).cast("bigint")
    # `%` keeps the dividend's sign, so subtracting it truncates toward zero.
    return ((c - c % 1000) / 1000).cast("bigint")


def start_time(ts_ms: str | Column) -> Column:
    """TIMESTAMP_NTZ of the time-dimension reading (milliseconds dropped)."""
    return F.timestamp_add("SECOND", epoch_seconds(ts_ms), _epoch())


def utc_instant(ts_ms: str | Column) -> Column:
    """TIMESTAMP_NTZ of the exact UTC instant of an epoch-ms value."""
    return F.timestamp_add("MILLISECOND", _col(ts_ms).cast("bigint"), _epoch())


def utc_date(ts_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-ms value."""
    return F.to_date(utc_instant(ts_ms))


def iso_week_monday(ts_ms: str | Column) -> Column:
    """UTC date of the Monday that starts the ISO week containing ts."""
    return F.date_trunc("week", utc_instant(ts_ms)).cast("date")


def calendar_parts(t: Column) -> dict[str, Column]:
    """Hour, day, ISO week, month, calendar year and weekday (Sunday 0) of t."""
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": F.dayofweek(t) - 1,
    }
