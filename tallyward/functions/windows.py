"""Calendar windows over tables with one row per entity and day.

At that grain a window partition holds at most one row per calendar day, regardless of the entity's activity.
All windows here order by the same expression, so Spark evaluates any number of them with a single sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import datediff, lag, lead, unix_date


def entity_day_window(
    entity: str | Sequence[str] = "customer_id", date_col: str = "feature_date"
) -> WindowSpec:
    """Return a window partitioned by ``entity`` and ordered by date."""
    partition_keys = [entity] if isinstance(entity, str) else entity
    return Window.partitionBy(*partition_keys).orderBy(unix_date(date_col))


def trailing_days_window(
    days: int, entity: str = "customer_id", date_col: str = "feature_date"
) -> WindowSpec:
    """Return a range window of ``days`` calendar days ending on the row's date. Days without a row still count."""
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    return entity_day_window(entity, date_col).rangeBetween(1 - days, Window.currentRow)


def rolling(
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    days: int,
    entity: str = "customer_id",
    date_col: str = "feature_date",
) -> Column:
    """Aggregate a daily value over a trailing window, e.g. ``rolling(F.sum, "amount", 7)``."""
    return agg_func(value).over(trailing_days_window(days, entity, date_col))


def days_since_previous(
    entity: str | Sequence[str] = "customer_id", date_col: str = "feature_date"
) -> Column:
    """Return the number of days since the entity's previous row, or null for its first row."""
    return datediff(
        date_col, lag(date_col).over(entity_day_window(entity, date_col))
    ).cast("bigint")


def next_active_day(
    entity: str | Sequence[str] = "customer_id", date_col: str = "feature_date"
) -> Column:
    """Return the date of the entity's next row, or null for its last row."""
    return lead(date_col).over(entity_day_window(entity, date_col))
