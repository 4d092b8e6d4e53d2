"""Diffing and reconciliation of two datasets.

Both sides are unioned and counted per distinct row instead of joined. This makes the comparison null-safe, avoids
join fan-out on duplicate rows, and lets partial aggregation reduce skewed rows and keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructType

from tierlake.functions.columns import column
from tierlake.functions.digests import row_digest
from tierlake.functions.text import null_if_empty
from tierlake.sources.partitions import nullify_empty_keys


def diff_delivery(
    delivered: DataFrame, stored: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Classify each delivered key as ``new``, ``unchanged`` or ``changed``, with row counts for both sides.

    A key is unchanged if each of its delivered rows matches a stored row on ``value_cols``. CSV deliveries cannot
    represent empty strings, so those are treated as null.
    """

    def normalize(df: DataFrame) -> DataFrame:
        string_cols = [
            name
            for name in value_cols
            if isinstance(df.schema[name].dataType, StringType)
        ]
        keyed_df = df.select(*map(column, [key, *value_cols])).where(
            column(key).isNotNull()
        )
        return keyed_df.withColumns(
            {name: null_if_empty(column(name)) for name in string_cols}
        )

    status = (
        F.when(F.sum("n_stored") == 0, "new")
        .when(F.min("n_stored") > 0, "unchanged")
        .otherwise("changed")
    )
    return (
        _count_rows_per_side(
            {"n_delivered": normalize(delivered), "n_stored": normalize(stored)}, [key]
        )
        .groupBy(column(key))
        .agg(
            status.alias("status"),
            F.sum("n_delivered").alias("n_delivered"),
            F.sum("n_stored").alias("n_stored"),
        )
        .where(F.col("n_delivered") > 0)
    )


def reconcile(
    silver: DataFrame, gold: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Count each zone's total and unmatched rows per partition, comparing full rows and including duplicates."""
    silver, gold = (nullify_empty_keys(df, partition_by) for df in (silver, gold))
    count_diff = F.col("n_silver") - F.col("n_gold")
    return (
        _count_rows_per_side({"n_silver": silver, "n_gold": gold}, partition_by)
        .groupBy(*map(column, partition_by))
        .agg(
            F.sum("n_silver").alias("n_silver"),
            F.sum("n_gold").alias("n_gold"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("n_only_silver"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_only_gold"),
            F.bool_and(count_diff == 0).alias("in_sync"),
        )
    )


def _count_rows_per_side(
    sides: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return each distinct row's keys with a count column named after each side. Rows are shuffled as digests."""
    tagged_dfs = [
        df.withColumn("_side", F.lit(i)) for i, df in enumerate(sides.values())
    ]
    union_df = reduce(DataFrame.unionByName, tagged_dfs)
    counts = [
        F.count_if(F.col("_side") == i).alias(name) for i, name in enumerate(sides)
    ]
    atomic_schema = StructType(
        [
            field
            for field in union_df.schema.fields[:-1]
            if isinstance(field.dataType, AtomicType)
        ]
    )
    nested_cols = [
        name for name in union_df.columns[:-1] if name not in atomic_schema.names
    ]
    return union_df.groupBy(
        *map(column, [*keys, *nested_cols]), row_digest(atomic_schema).alias("_digest")
    ).agg(*counts)
