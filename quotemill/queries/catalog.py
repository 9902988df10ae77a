"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.queries import (
    audits,
    comparisons,
    layers,
    macro,
    patterns,
    production,
    significance,
    symbols,
)

_QUERY_MODULES = (
    symbols,
    layers,
    audits,
    comparisons,
    production,
    macro,
    significance,
    patterns,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
