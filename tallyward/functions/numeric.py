"""Comparison and rounding helpers that tolerate floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, when

# Values this close to a threshold or rounding midpoint are treated as equal to it.
TOLERANCE = 1e-9

_MAX_FRACTIONAL_DOUBLE = 2.0**52


def is_positive_amount(amount: Column) -> Column:
    """Check that ``amount`` is finite and positive. Spark sorts NaN above infinity, so the bound excludes both."""
    return (amount > 0) & (amount < math.inf)


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or 0 if there are none."""
    return sum(columns, lit(0.0))


def at_least(value: Column, threshold: float) -> Column:
    """Check ``value >= threshold`` within ``TOLERANCE``."""
    return value >= threshold - TOLERANCE


def at_most(value: Column, threshold: float) -> Column:
    """Check ``value <= threshold`` within ``TOLERANCE``."""
    return value <= threshold + TOLERANCE


def round_half_up(value: Column, digits: int) -> Column:
    """Round half up to ``digits`` decimal places. Values within ``TOLERANCE`` of a midpoint also round up."""
    scale = 10.0**digits
    shifted = value * scale + (0.5 + TOLERANCE * scale)
    return when(
        F.abs(shifted) < _MAX_FRACTIONAL_DOUBLE, floor(shifted) / scale
    ).otherwise(value)


def normalize_stddev(
    stddev: Column, count: Column, min_value: Column, max_value: Column
) -> Column:
    """Force a computed standard deviation to null for a single value and to exactly 0 when all values are equal."""
    return when(count > 1, when(min_value == max_value, 0.0).otherwise(stddev))
