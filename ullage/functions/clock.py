"""Arithmetic on wall-clock times (``timestamp_ntz``) that never consults the session's zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session's time zone and
move digits that fall into a daylight-saving gap. Intervals and casts to ``date`` do not.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR_S = 900
HOUR_S = 3600
DAY_S = 86400

DateTimeLike = datetime | date | str


def to_datetime(moment: DateTimeLike) -> datetime:
    """Convert a datetime, date or ISO string to a naive datetime, in UTC if it has an offset."""
    parsed = (
        moment if isinstance(moment, datetime) else datetime.fromisoformat(str(moment))
    )
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def timestamp_ntz_lit(moment: DateTimeLike) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal, with no session time zone conversion."""
    return F.lit(to_datetime(moment).isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return timestamp_ntz_lit(datetime.now(UTC))


def to_year_month(moment: date) -> int:
    """Return ``year * 100 + month`` for a Python date or datetime."""
    return moment.year * 100 + moment.month


def month_of(time: Column | str) -> Column:
    """Return ``year * 100 + month``, the tables' partition key."""
    return F.year(time) * 100 + F.month(time)


def has_four_digit_year(time: Column) -> Column:
    """Return whether the year is between 1 and 9999, the range the message format supports."""
    return F.coalesce(F.year(time).between(1, 9999), F.lit(False))


def to_calendar_date(time: Column | str) -> Column:
    """Return the date part of a wall-clock timestamp."""
    return _to_column(time).cast("date")


def start_of_day(time: Column | str) -> Column:
    """Return the start of the calendar day."""
    return to_calendar_date(time).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def to_whole_seconds(time: Column | str) -> Column:
    """Return whole seconds since the start of year 1, an epoch that keeps the result non-negative."""
    return (_to_column(time) - timestamp_ntz_lit(datetime.min)).cast("long")


def from_whole_seconds(seconds: Column | str) -> Column:
    """Convert the output of :func:`to_whole_seconds` back to a timestamp."""
    return add_seconds(timestamp_ntz_lit(datetime.min), _to_column(seconds))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``time``."""
    return _to_column(time) + F.lit(seconds).cast("interval second")


def time_bucket_index(time: Column | str, width_s: Column | int) -> Column:
    """Return the index of the ``width_s``-second bucket that contains ``time``."""
    return F.floor(to_whole_seconds(time) / width_s)


def floor_time(time: Column | str, width_s: int = 1) -> Column:
    """Truncate ``time`` to the start of its ``width_s``-second bucket."""
    return from_whole_seconds(time_bucket_index(time, width_s) * width_s)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
