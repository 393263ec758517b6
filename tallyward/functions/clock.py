"""Run timestamps and date arithmetic, all in UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, trunc, unix_micros


def now() -> datetime:
    """Return the current UTC time. Called once per run so that all tables share the same timestamp."""
    return datetime.now(timezone.utc)


def yesterday() -> date:
    """Return the last complete UTC day, the default load date for daily runs."""
    return now().date() - timedelta(days=1)


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC, regardless of the system time zone."""
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket containing ``timestamp``, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return (
        (epoch_micros - pmod(epoch_micros, to_microseconds(width)))
        / to_microseconds(width)
    ).cast("bigint")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")
