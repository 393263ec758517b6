"""Strict parsers for the string fields of payment files. Malformed values parse to null.

Spark's casts are too lenient for ledger data: they accept ``12d`` as a number and a bare ``2024``
as a timestamp. Each parser therefore validates its input against a regex before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_to_timestamp, when

# Timestamp format used in payment files.
LEDGER_TIME_FORMAT = "yyyy/MM/dd HH:mm"

_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_INTEGER_PATTERN = r"[+-]?\d+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_LEDGER_TIME_PATTERN = _YEAR_PATTERN + r"/\d\d/\d\d \d\d:\d\d"
_ISO_TIME_PATTERN = (
    _YEAR_PATTERN + r"-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?"
)


def _full_match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    return finite_or_null(
        _full_match_or_null(text, _DECIMAL_PATTERN).try_cast("double")
    )


def parse_label(text: Column) -> Column:
    """Parse an integer label."""
    return _full_match_or_null(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_ledger_time(text: Column) -> Column:
    """Parse a valid timestamp that exactly matches ``LEDGER_TIME_FORMAT``."""
    return try_to_timestamp(
        _full_match_or_null(text, _LEDGER_TIME_PATTERN), lit(LEDGER_TIME_FORMAT)
    )


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the ledger format, falling back to an ISO date or datetime."""
    return coalesce(
        parse_ledger_time(text),
        _full_match_or_null(text, _ISO_TIME_PATTERN).try_cast("timestamp"),
    )
