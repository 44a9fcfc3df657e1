"""Scalar column expressions.

Times are ``TIMESTAMP_NTZ`` (wall clock, no zone). Bucketing is done with integer micro-second
arithmetic against a zone-less epoch, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'")


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that averages and comparisons skip it (Spark's avg propagates NaN)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def epoch_micros(ts) -> Column:
    """Micro-seconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, {_sql(ts)})")


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def add_seconds(ts, seconds) -> Column:
    """``ts`` plus a (column or literal) number of seconds, staying zone-less."""
    sec = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("MICROSECOND", (sec.cast("double") * F.lit(1e6)).cast("long"), _col(ts))


def ntz_from_epoch_seconds(seconds) -> Column:
    """Zone-less timestamp of an epoch-second count (the UTC wall clock of that instant)."""
    sec = _col(seconds).cast("long")
    return F.timestamp_add("SECOND", sec, F.expr(EPOCH_NTZ))


def floor_time(ts: str, step_seconds: int, origin: dt.datetime | None = None) -> Column:
    """Start of the ``step_seconds`` bucket holding ``ts``; buckets are aligned on ``origin``.

    Left-closed and left-labelled, like a tumbling ``window``.
    """
    step = int(step_seconds) * 1_000_000
    origin_us = 0
    if origin is not None:
        origin_us = int((origin - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    us = epoch_micros(ts)
    bucket = F.floor((us - F.lit(origin_us)) / F.lit(step)).cast("long") * F.lit(step) + F.lit(origin_us)
    return F.timestamp_add("MICROSECOND", bucket, F.expr(EPOCH_NTZ))


def log_positive(c) -> Column:
    """Natural log, NULL when the value is NULL or not above 0."""
    c = _col(c)
    return F.when(c > 0, F.log(c))


def clip_negative(c) -> Column:
    """Negative values become 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def appliance_key(c) -> Column:
    """Normalised appliance name: trimmed, lower-cased, inner blanks as ``_``.

    'Washer Dryer' and ' washer_dryer' both become 'washer_dryer'.
    """
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"\s+", "_")


def week_ending_sunday(d) -> Column:
    """The Sunday on or after a date: weeks run Monday to Sunday and are labelled by their Sunday."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")
