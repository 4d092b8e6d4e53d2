"""Helpers for resolving column names and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierlake.functions.times import epoch_micros


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier; names from CSV headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def resolve_column_names(schema: StructType, names: Iterable[str]) -> list[str]:
    """Resolve names to the schema's casing. Spark column names are case-insensitive, but directory names are not."""
    canonical_names = {name.lower(): name for name in schema.names}
    try:
        return [
            name if name in schema.names else canonical_names[name.lower()]
            for name in names
        ]
    except KeyError as exc:
        raise ValueError(f"there is no column {exc}") from None


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(column(name).isNotNull() for name in names)


def force_hash_aggregate(agg_expr: Column) -> Column:
    """Force hash aggregation for a string aggregate over low-cardinality groups.

    Spark would otherwise sort all rows; adding a ``collect_set`` makes it use a hash-based aggregate.
    """
    return F.when(F.size(F.collect_set(F.lit(1))) > 0, agg_expr)


def to_comparable(field: StructField) -> tuple[Column, str]:
    """Convert a non-nested column to ``bigint``, ``double`` or ``string``, keeping distinct values distinct.

    Returns the converted column and its type name.
    """
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        raise TypeError(f"the column {field.name} is nested")
    if isinstance(data_type, (IntegralType, BooleanType)):
        return value.cast("bigint"), "bigint"
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("bigint"), "bigint"
    if isinstance(data_type, TimestampNTZType):
        return epoch_micros(value), "bigint"
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value), "bigint"
    if isinstance(data_type, (FloatType, DoubleType)):
        return value + 0.0, "double"  # Normalize -0.0 to 0.0
    return (
        F.hex(value) if isinstance(data_type, BinaryType) else value.cast("string")
    ), "string"


def row_per_column(fields: Mapping[str, Iterable[Column]]) -> Column:
    """Return a generator expression with one row per entry: its key as ``column_name``, followed by its fields."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *values)
        for name, values in fields.items()
    ]
    return F.inline(F.array(*structs))


def unpivot_columns(names: Iterable[str]) -> Column:
    """Return a generator expression that unpivots columns of a common type into ``(column_name, value)`` rows."""
    return row_per_column({name: [column(name).alias("value")] for name in names})
