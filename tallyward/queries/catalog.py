"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward.queries import (
    estimates,
    facts,
    features,
    ingestion,
    network,
    patterns,
    quality,
    risk,
    runs,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    facts,
    features,
    risk,
    runs,
    quality,
    patterns,
    network,
    statistics,
    estimates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
