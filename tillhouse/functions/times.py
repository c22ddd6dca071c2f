"""Date and timestamp parsing and arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. These functions avoid ``date_trunc`` and ``timestampdiff``,
which convert through the session time zone, so results are the same in any time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

# Without this option, Spark truncates timestamps to milliseconds when writing JSON or CSV.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = _YEAR + r"-\d\d-\d\d"
_ISO_TIME = _ISO_DATE + r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?)?"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast only strings matching ``pattern``, since Spark's cast also accepts padding, partial dates and offsets."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for other formats and invalid dates."""
    return _cast_if_matches(text, _ISO_DATE, "date")


def parse_any_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD, DD-MM-YYYY, MM/DD/YYYY or YYYY/MM/DD date, returning null for anything else."""
    text = as_column(text)

    def reorder_to_iso(year_pos: int, month_pos: int, day_pos: int) -> Column:
        return F.concat_ws(
            "-",
            text.substr(year_pos, 4),
            text.substr(month_pos, 2),
            text.substr(day_pos, 2),
        )

    iso = (
        F.when(text.rlike(rf"^{_ISO_DATE}\z"), text)
        .when(
            text.rlike(rf"^\d\d-\d\d-{_YEAR}\z"),
            reorder_to_iso(year_pos=7, month_pos=4, day_pos=1),
        )
        .when(
            text.rlike(rf"^\d\d/\d\d/{_YEAR}\z"),
            reorder_to_iso(year_pos=7, month_pos=1, day_pos=4),
        )
        .when(
            text.rlike(rf"^{_YEAR}/\d\d/\d\d\z"),
            reorder_to_iso(year_pos=1, month_pos=6, day_pos=9),
        )
    )
    return iso.try_cast("date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[THH:MM:SS[.ffffff][Z]]`` with a T or space separator, returning null for anything else."""
    return _cast_if_matches(text, _ISO_TIME, "timestamp_ntz")


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def time_literal(moment: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def seconds_to_interval(seconds: int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp or compared with a timestamp difference."""
    return F.make_dt_interval(secs=F.lit(seconds))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(day_of(timestamp), "month").cast("timestamp_ntz")


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from 0001-01-01."""
    elapsed = (as_column(timestamp) - time_literal(datetime.min)).cast("bigint")
    return F.call_function("div", elapsed, F.lit(seconds))


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its period: 1 truncates to the second, 3600 to the hour."""
    return time_literal(datetime.min) + period_number(
        timestamp, seconds
    ) * seconds_to_interval(seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, after truncating both to the second."""
    return period_number(end, 1) - period_number(start, 1)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in minutes, after truncating both to the minute: 10:00:59 to 10:01:00 is 1."""
    return period_number(end, 60) - period_number(start, 60)


def months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in calendar months: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
