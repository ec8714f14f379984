"""Date and time arithmetic on wall-clock (``timestamp_ntz``) values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input using the session time zone,
which shifts timestamps in a daylight-saving gap. These expressions avoid time zone conversion.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

from flagfall.functions import Sql


def to_datetime(value: date) -> datetime:
    """Convert a date to a datetime at midnight. Datetimes are returned unchanged."""
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)


def timestamp_literal(value: date) -> Sql:
    return f"TIMESTAMP_NTZ '{to_datetime(value).isoformat(sep=' ')}'"


def first_of_month(day: date) -> date:
    return date(day.year, day.month, 1)


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return first_of_month(first_of_month(day) + timedelta(days=31))


def months_through(first: date, last: date) -> list[date]:
    """Return the first day of each month from the month of ``first`` to the month of ``last``, inclusive."""
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


@dataclass(frozen=True)
class Interval:
    """A half-open time interval ``[start, end)``. Dates are treated as midnight."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if to_datetime(self.end) < to_datetime(self.start):
            raise ValueError(
                f"the interval ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def of_days(cls, first: date, last: date) -> Self:
        """Create an interval covering the days from ``first`` to ``last``, inclusive."""
        return cls(first, last + timedelta(days=1))

    @classmethod
    def of_month(cls, day: date) -> Self:
        return cls(first_of_month(day), next_month(day))

    def holds(self, value: Sql) -> Sql:
        """Check whether ``value`` is in the interval, using a plain range predicate that Spark can push down."""
        return f"({value} >= {timestamp_literal(self.start)} AND {value} < {timestamp_literal(self.end)})"


def day_of(value: Sql) -> Sql:
    return f"date({value})"


def month_of(value: Sql) -> Sql:
    """Return the first day of the timestamp's month."""
    return f"trunc(date({value}), 'month')"


def hour_of(value: Sql) -> Sql:
    """Truncate a timestamp to the hour."""
    return (
        f"(CAST(date({value}) AS timestamp_ntz) + make_dt_interval(0, hour({value})))"
    )


def seconds_between(start: Sql, end: Sql) -> Sql:
    return f"bigint({end} - {start})"


def minute_boundaries_between(start: Sql, end: Sql) -> Sql:
    """Count the minute boundaries crossed: 1 from 10:00:59 to 10:01:01, and -1 in reverse."""
    return f"({_minute_number(end)} - {_minute_number(start)})"


def _minute_number(value: Sql) -> Sql:
    return f"{seconds_between(timestamp_literal(date.min), value)} DIV 60"


def time_text(value: Sql) -> Sql:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring_index(string({value}), '.', 1)"
