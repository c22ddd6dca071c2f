"""Default run time for the predefined queries, fixed for reproducibility, and helpers to derive earlier run times."""

from calendar import monthrange
from datetime import datetime

REPORTING_TIME = datetime(2025, 1, 1, 12)


def months_before(moment: datetime, months: int) -> datetime:
    """Subtract ``months`` from a datetime, clamping the day to the end of the target month."""
    year, month = divmod(12 * moment.year + moment.month - 1 - months, 12)
    return moment.replace(
        year, month + 1, min(moment.day, monthrange(year, month + 1)[1])
    )


def quarter_before(moment: datetime) -> datetime:
    """Subtract three months. The result is the replay start time, and its date is the exclusive training cutoff."""
    return months_before(moment, 3)


def recent_month_starts(moment: datetime, count: int) -> list[datetime]:
    """Return the last ``count`` month starts (noon on the 1st) at or before ``moment``, in ascending order."""
    current_start = datetime(moment.year, moment.month, 1, 12)
    return [
        months_before(current_start, months + (current_start > moment))
        for months in reversed(range(count))
    ]
