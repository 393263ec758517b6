"""Normalization helpers for free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, nullif

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "UNKNOWN"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; a plain ``trim`` only removes the space character."""
    return btrim(text, lit(WHITE_SPACE))


def category(text: Column | str) -> Column:
    """Trim a categorical value such as a format or currency, replacing null or blank values with ``UNKNOWN``."""
    return coalesce(nullif(strip(text), lit("")), lit(UNKNOWN))


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks that came from a file header."""
    return col("`" + name.replace("`", "``") + "`")
