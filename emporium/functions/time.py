"""UTC calendar arithmetic that does not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
These helpers work from epoch microseconds instead, so a job gives UTC dates
and hours on any cluster configuration, and they stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_floor(ts, micros: int) -> Column:
    """Timestamp truncated to a multiple of ``micros`` since the epoch (UTC-aligned)."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)


def utc_hour(ts) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return utc_floor(ts, MICROS_PER_MINUTE)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond fractions, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def week_monday(d) -> Column:
    """Monday of the ISO week (Monday to Sunday) holding date ``d``."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def utc_instant(text: str) -> Column:
    """Timestamp literal for a UTC wall-clock text ('YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS').

    Casting a string to timestamp would read it in the session time zone;
    this pins it to UTC.
    """
    import datetime as dt

    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((moment - epoch) // dt.timedelta(microseconds=1)))
