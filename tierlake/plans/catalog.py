"""Registry of built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans import (
    deliveries,
    loads,
    predictions,
    profiles,
    reports,
    storage,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            storage,
            deliveries,
            upkeep,
            profiles,
            reports,
            streams,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"{name:28}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in named_queries().items()
    )
