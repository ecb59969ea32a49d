"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    alerts,
    candles,
    curated,
    feeds,
    landing,
    learning,
    market,
    runs,
    streams,
    ticks,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ticks,
    candles,
    alerts,
    market,
    feeds,
    runs,
    streams,
    landing,
    curated,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
