"""Column profiling: summary statistics, completeness, frequent values and partition key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, NumericType, StringType, StructField

from tierlake.functions.columns import (
    all_of,
    column,
    to_comparable,
    all_not_null,
    row_per_column,
    unpivot_columns,
)
from tierlake.functions.fitting import fit
from tierlake.functions.text import is_blank, null_if_empty
from tierlake.operators.ranking import top_per_group
from tierlake.sources.workspace import ScratchDir

_SLOT_TYPES = ("bigint", "double", "string")

_STATISTIC_TYPES = {
    "n_values": "bigint",
    "mean": "double",
    "stddev": "double",
    "min_number": "double",
    "max_number": "double",
    "min_text": "string",
    "max_text": "string",
}


def describe(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of every numeric and string column.

    Returns one row per group and column. For string columns, the mean and standard deviation cover the values that
    parse as numbers, while the minimum and maximum are lexicographic. For the same statistics as strings in one
    column per input column, use ``df.describe()``.

    Numeric and string columns are aggregated separately. The two scans read different columns, and the numeric
    one can use a hash aggregate, whereas a string minimum would force Spark into a sort aggregate.
    """
    fields = [field for field in df.schema if field.name not in by]
    numeric_stats = {
        f.name: _number_statistics(f)
        for f in fields
        if isinstance(f.dataType, NumericType)
    }
    string_stats = {
        f.name: _text_statistics(column(f.name))
        for f in fields
        if isinstance(f.dataType, StringType)
    }
    if not numeric_stats and not string_stats:
        raise ValueError("there is no numeric or text column to describe")
    with_offsets = _with_centering_values(
        df, by, [f.name for f in fields if isinstance(f.dataType, LongType)]
    )
    reports = [
        _aggregate_per_column(input_df, by, stats)
        for input_df, stats in ((with_offsets, numeric_stats), (df, string_stats))
        if stats
    ]
    return reduce(DataFrame.union, reports)


def completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows, nulls, blank strings and exact distinct values of every column, per group.

    Values are partially aggregated, so each task shuffles only one row for a frequent value or a column's nulls.
    """
    keys = [column(name) for name in by]
    fields = [field for field in df.schema if field.name not in by]
    is_null = all_of(F.col(slot).isNull() for slot in _SLOT_TYPES)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        df.select(
            *keys,
            F.posexplode(F.array(*map(_to_typed_slots, fields))).alias(
                "_position", "_value"
            ),
        )
        .select(*keys, "_position", "_value.*")
        .groupBy(*keys, "_position", *_SLOT_TYPES)
        .count()
        .groupBy(
            *keys,
            F.get(F.lit([field.name for field in fields]), "_position").alias(
                "column_name"
            ),
        )
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(is_null).alias("n_null"),
            count_rows_where(is_blank("string")).alias("n_blank"),
            F.count_if(~is_null).alias("n_distinct"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the most frequent non-null values of string columns, with their share of each column's values."""
    counts = value_counts(df, columns)
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("n_values"))
    return (
        top_per_group(
            counts, ["column_name"], [F.desc("n_rows"), F.asc("value")], top_n
        )
        .join(totals, "column_name")
        .select(
            "column_name",
            "place",
            F.col("value").alias("text_value"),
            "n_rows",
            (F.col("n_rows") / F.col("n_values")).alias("row_share"),
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, n_rows)`` for the non-null values of columns that have a common type."""
    values = df.select(unpivot_columns(columns)).where(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def key_skew(df: DataFrame, candidate_keys: Sequence[str]) -> DataFrame:
    """Report the partition count and size skew that each candidate partition key would produce.

    The median is computed from partition counts per size. N rows allow fewer than ``sqrt(2 N)`` distinct sizes,
    so that table stays small even for a unique key.
    """
    values = {
        name: [null_if_empty(column(name).cast("string")).alias("value")]
        for name in candidate_keys
    }
    size_counts = (
        df.select(row_per_column(values))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("size"))
        .groupBy("column_name", "size")
        .agg(
            F.count("*").alias("n"),
            F.bool_or(F.col("value").isNull()).alias("has_null"),
        )
    )
    window = Window.partitionBy("column_name")
    at_or_above_median = F.sum("n").over(window.orderBy("size")) * 2 >= F.sum("n").over(
        window
    )
    size = F.col("size")
    return (
        size_counts.withColumn("past_middle", at_or_above_median)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_partitions"),
            F.min(size).alias("min_rows"),
            F.min(F.when(F.col("past_middle"), size)).alias("median_rows"),
            F.max(size).alias("max_rows"),
            (F.max(size) / F.sum(size * F.col("n"))).alias("max_share"),
            F.max(F.when(F.col("has_null"), size).otherwise(0)).alias("null_rows"),
        )
    )


def _with_centering_values(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``_pivots``, a struct of centering offsets with one value per column taken from the row's group.

    Without centering, the variance of large, closely spaced IDs is lost to floating-point rounding.
    """
    if not columns:
        return df
    if not by:
        first_values = [
            df.select(column(name))
            .where(all_not_null(name))
            .limit(1)
            .scalar()
            .alias(name)
            for name in columns
        ]
        return df.withColumn("_pivots", F.struct(*first_values))
    keyed_df = df.withColumn("_group", F.struct(*map(column, by)))
    min_values = F.struct(*[F.min(column(name)).alias(name) for name in columns]).alias(
        "_pivots"
    )
    return keyed_df.join(
        ScratchDir(df.sparkSession, "pivots").store(
            keyed_df.groupBy("_group").agg(min_values)
        ),
        "_group",
    )


def _number_statistics(field: StructField) -> dict[str, Column]:
    value = column(field.name)
    number = centered = value.cast("double")
    if isinstance(field.dataType, LongType):
        offset = F.col("_pivots")[field.name]
        centered = F.coalesce(F.try_subtract(value, offset), number - offset)
    return {
        "n_values": F.count(number),
        "mean": F.avg(number),
        "stddev": F.stddev_samp(centered),
        "min_number": F.min(number),
        "max_number": F.max(number),
    }


def _text_statistics(text: Column) -> dict[str, Column]:
    number = fit(F.trim(text), DoubleType())
    return {
        "n_values": F.count(text),
        "mean": F.avg(number),
        "stddev": F.stddev_samp(number),
        "min_text": F.min(text),
        "max_text": F.max(text),
    }


def _aggregate_per_column(
    df: DataFrame, by: Sequence[str], statistics: dict[str, dict[str, Column]]
) -> DataFrame:
    null_defaults = {
        statistic: F.lit(None).cast(data_type)
        for statistic, data_type in _STATISTIC_TYPES.items()
    }
    agg_exprs = {
        name: (null_defaults | column_stats).values()
        for name, column_stats in statistics.items()
    }
    return (
        df.groupBy(*map(column, by))
        .agg(row_per_column(agg_exprs))
        .toDF(*by, "column_name", *_STATISTIC_TYPES)
    )


def _to_typed_slots(field: StructField) -> Column:
    """Wrap a value in a struct with only the field for its type set, so one aggregation can count all columns."""
    value, value_type = to_comparable(field)
    return F.struct(
        *[
            (value if slot == value_type else F.lit(None).cast(slot)).alias(slot)
            for slot in _SLOT_TYPES
        ]
    )
