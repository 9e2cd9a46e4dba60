"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetledger.queries import (
    audit,
    changes,
    dashboards,
    finance,
    hygiene,
    models,
    networks,
    profiling,
    quality,
    sampling,
    storage,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    audit,
    dashboards,
    quality,
    profiling,
    sampling,
    storage,
    validation,
    hygiene,
    finance,
    changes,
    networks,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
