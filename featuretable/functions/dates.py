"""Date parsing and arithmetic, independent of the session time zone."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuretable.functions.expressions import column, literal, quoted

DAYS_PER_MONTH = 30
UNDATED = "undated"


class DateLayout(NamedTuple):
    """A date format: a regex and, for non-ISO formats, a replacement template that converts it to ISO 8601."""

    pattern: str
    as_iso: str | None = None


# yyyy-MM-dd with an optional HH:mm:ss, M/d/yyyy and yyyyMMdd.
DATE_LAYOUTS = (
    DateLayout(r"(?!0000)\d{4}-[01]\d-[0-3]\d(?: \d\d:\d\d:\d\d)?"),
    DateLayout(r"(0?[1-9]|1[0-2])/([0-3]?\d)/(?!0000)(\d{4})", "$3-$1-$2"),
    DateLayout(r"(?!0000)(\d{4})([01]\d)([0-3]\d)", "$1-$2-$3"),
)


def parse_date(name: str, layouts: Sequence[DateLayout] = DATE_LAYOUTS) -> Column:
    """Parse a date in any of the layouts as ``TIMESTAMP_NTZ``, returning null for invalid values.

    Each value is parsed independently, so a column may mix layouts.
    """
    col_sql = quoted(name)
    branches = []
    for layout in layouts:
        pattern = literal(rf"\A *+{layout.pattern} *+\z")
        iso_sql = (
            f"regexp_replace({col_sql}, {pattern}, {literal(layout.as_iso)})"
            if layout.as_iso
            else col_sql
        )
        branches.append(f"WHEN {col_sql} RLIKE {pattern} THEN {iso_sql}")
    return F.expr(f"try_cast(CASE {' '.join(branches)} END AS TIMESTAMP_NTZ)")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day:%Y-%m-%d} 00:00:00'")


def latest_date(timestamps: Sequence[Column]) -> Column:
    """Return the row-wise maximum of any number of timestamp columns, ignoring nulls."""
    if not timestamps:
        return F.lit(None).cast("timestamp_ntz")
    return F.greatest(*timestamps) if len(timestamps) > 1 else timestamps[0]


def days_since(name: str, as_of: date | Column) -> Column:
    """Return the days from a timestamp to the start of ``as_of``, rounded down. Negative for later timestamps."""
    timestamp = column(name)
    day = timestamp.cast("date")
    is_after_midnight = timestamp > day.cast("timestamp_ntz")
    return (F.datediff(F.lit(as_of), day) - is_after_midnight.cast("int")).cast(
        "bigint"
    )


def recency_date(name: str) -> Column:
    """Truncate a timestamp to the day that determines :func:`is_recent`. Null maps to ``date.max`` and never expires."""
    return F.coalesce(
        column(name).cast("date").cast("timestamp_ntz"), start_of_day(date.max)
    )


def _window_start(as_of: date, months: int) -> date:
    return as_of - timedelta(days=DAYS_PER_MONTH * months)


def is_recent(name: str, as_of: date, months: int) -> Column:
    """Check whether a timestamp is at most ``months`` 30-day months before ``as_of``. True for future and null values."""
    timestamp = column(name)
    return timestamp.isNull() | (
        timestamp >= start_of_day(_window_start(as_of, months))
    )


def month_of(name: str) -> Column:
    """Return a timestamp's calendar month as ``yyyy-MM``, or ``undated`` for null."""
    return F.coalesce(column(name).cast("string").substr(1, 7), F.lit(UNDATED))


def make_recent_month_filter(as_of: date, months: int) -> Callable[[str], bool]:
    """Return a predicate for :func:`month_of` values that may contain timestamps satisfying :func:`is_recent`."""
    start_month = _window_start(as_of, months).isoformat()[:7]
    return lambda month: month == UNDATED or month >= start_month


def get_quarter_ends(end_date: date, count: int) -> list[date]:
    """Return the ``count`` most recent quarter-end dates on or before ``end_date``, oldest first."""
    next_day = end_date + timedelta(days=1)
    current_quarter = next_day.year * 4 + (next_day.month - 1) // 3
    starts = (
        date(quarter // 4, quarter % 4 * 3 + 1, 1)
        for quarter in range(current_quarter - count + 1, current_quarter + 1)
    )
    return [start - timedelta(days=1) for start in starts]
