"""Approximate distinct counts using HyperLogLog sketches that can be stored and merged later."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import column

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
DEFAULT_PRECISION = 14


def distinct_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Return ``n_rows`` and an HLL sketch of each column's non-null values per group, keeping the column names."""

    def build_sketch(name: str) -> Column:
        # Hash first to support all data types, as well as empty strings, which the sketch would otherwise skip.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.hll_sketch_agg(hashed, precision).alias(name)

    return df.groupBy(*map(column, group_cols)).agg(
        F.count("*").alias("n_rows"), *map(build_sketch, value_cols)
    )


def estimate_distinct(
    sketches: DataFrame, group_cols: Sequence[str], output_cols: Mapping[str, str]
) -> DataFrame:
    """Roll sketches up to coarser groups and estimate distinct counts. Values in several sketches count once.

    ``output_cols`` maps each output column name to its source sketch column.
    """
    return sketches.groupBy(*map(column, group_cols)).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(column(name))).alias(alias)
            for alias, name in output_cols.items()
        ],
    )
