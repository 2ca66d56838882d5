"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracegap.queries import (
    analysis,
    core,
    ingest,
    learning,
    live,
    marts,
    method,
    quality,
    timing,
    traces,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = [
    core,
    timing,
    quality,
    analysis,
    method,
    traces,
    ingest,
    marts,
    learning,
    live,
]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
