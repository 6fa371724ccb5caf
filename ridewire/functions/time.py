"""Time-of-day column expressions that do not depend on the session time zone.

Sample instants are stored as UTC ``TIMESTAMP`` values; every report works on the
rider's wall clock. Casting an instant to ``TIMESTAMP_NTZ`` or printing it with
``date_format`` would silently apply ``spark.sql.session.timeZone``, so the wall
clock is built from the instant's epoch microseconds instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewire.functions.columns import as_column

DEFAULT_TIME_ZONE = "America/New_York"


def _ntz_epoch() -> Column:
    # Written as text: a Python datetime literal would become an instant in the session zone.
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall clock of an instant as ``TIMESTAMP_NTZ``, exact to the microsecond."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_column(instant)), _ntz_epoch())


def to_local_timestamp(instant: Column | str, time_zone: Column | str = DEFAULT_TIME_ZONE) -> Column:
    """Wall-clock time of ``instant`` in ``time_zone`` (IANA name or a string Column), daylight saving applied.

    ``from_utc_timestamp`` shifts the epoch value by the zone's offset at that instant
    (no session zone involved); the shifted epoch microseconds are then laid on the NTZ
    epoch. Null instants stay null; ``time_zone`` may vary per row.
    """
    ts = as_column(instant)
    zone = time_zone if isinstance(time_zone, Column) else F.lit(time_zone)
    return utc_wall_clock(F.from_utc_timestamp(ts, zone))


def local_date(local_ts: Column | str) -> Column:
    """Calendar date of a wall-clock (NTZ) timestamp."""
    return as_column(local_ts).cast("date")


def time_of_day(local_ts: Column | str) -> Column:
    """``HH:mm:ss`` text of a wall-clock timestamp; fractions of a second are dropped.

    Taken from the cast to string, which is session independent for NTZ values,
    unlike ``date_format``.
    """
    return F.substring(as_column(local_ts).cast("string"), 12, 8)


def seconds_of_day(local_ts: Column | str) -> Column:
    """Whole seconds since local midnight of a wall-clock timestamp."""
    c = as_column(local_ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("int")


def instant_bounds_for_local_dates(first_day: dt.date, last_day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """A UTC instant range that contains every instant whose local date, in any time
    zone, lies in ``[first_day, last_day]``.

    Local offsets stay within +-14 hours, so one day of margin on each side is safe.
    The range is a pure ``timestamp`` predicate, which the Parquet reader can use to
    skip row groups, while the exact local-date test runs after it.
    """
    lo = dt.datetime.combine(first_day - dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(last_day + dt.timedelta(days=2), dt.time(), tzinfo=dt.timezone.utc)
    return lo, hi


def instant_prefilter(instant: Column | str, first_day: dt.date, last_day: dt.date) -> Column:
    """Pushdown-friendly superset filter on the raw instant for a local date range."""
    lo, hi = instant_bounds_for_local_dates(first_day, last_day)
    c = as_column(instant)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar year."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def date_text(date: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, e.g. for a day selector; null stays null."""
    return as_column(date).cast("string")


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text back to a date; text that is not a date gives null."""
    return F.try_to_timestamp(as_column(text), F.lit("yyyy-MM-dd")).cast("date")
