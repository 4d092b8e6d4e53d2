"""Collect metrics during a write to avoid a second scan."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Return an observed DataFrame and a function that returns the aggregate once that DataFrame is written."""
    observation = Observation()
    return (
        df.observe(observation, agg_expr.alias("value")),
        lambda: observation.get["value"],
    )


def counting(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Observe the row count using :func:`observe_aggregate`."""
    return observe_aggregate(df, F.count("*"))
