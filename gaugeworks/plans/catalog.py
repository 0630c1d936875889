"""Named query discovery for the CLI and tests."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.plans import (
    experiments,
    ingestion,
    integrals,
    learning,
    profiles,
    ratings,
    services,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ratings,
    ingestion,
    profiles,
    learning,
    services,
    streams,
    integrals,
    experiments,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
