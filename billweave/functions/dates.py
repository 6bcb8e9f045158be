"""Date arithmetic independent of the session time zone. Months are represented by their first day."""

import calendar
from datetime import date

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def month_of(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def month_diff(first_month: str, last_month: str) -> str:
    """Return the number of months from ``first_month`` to ``last_month``."""
    return f"((year({last_month}) - year({first_month})) * 12 + month({last_month}) - month({first_month}))"


def month_offsets(first_month: str, last_month: str) -> str:
    """Build an array of zero-based offsets, one per month in the inclusive range; null if the range is empty."""
    return f"if({first_month} <= {last_month}, sequence(0, {month_diff(first_month, last_month)}), NULL)"


def to_micros(timestamp: str) -> str:
    """Convert a UTC ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return f"(({timestamp} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND)"


def from_micros(micros: str) -> str:
    """Invert ``to_micros``. Avoids ``timestampadd``, which would skip the session time zone's DST gap."""
    return f"({_EPOCH} + ({micros}) * INTERVAL 1 MICROSECOND)"


def shift_months(day: date, months: int) -> date:
    """Shift a date by a number of months, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )
