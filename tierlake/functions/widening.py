"""Lossless schema merging and type widening for tables with different columns and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tierlake.functions.columns import column

_INTEGRAL_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_EXACT_AS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, matching column names case-insensitively and keeping their order of first appearance.

    Integral types widen to the largest one. Other numeric combinations widen to double if that is lossless, which
    excludes bigint. Any other combination falls back to string, or raises if it includes a nested or binary type.
    """
    fields_by_name = defaultdict(list)
    for field in (field for schema in schemas for field in schema):
        fields_by_name[field.name.lower()].append(field)
    return StructType(
        [
            StructField(fields[0].name, _common_type(fields))
            for fields in fields_by_name.values()
        ]
    )


def align_to_schema(
    source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Return expressions that cast source columns to the target schema, filling missing columns with null."""
    source_names = {name.lower() for name in source_schema.names}
    values = (
        column(field.name) if field.name.lower() in source_names else F.lit(None)
        for field in target_schema
    )
    return [
        value.cast(field.dataType).alias(field.name)
        for value, field in zip(values, target_schema)
    ]


def _common_type(fields: list[StructField]) -> DataType:
    types = {field.dataType for field in fields}
    if len(types) == 1:
        return types.pop()
    if types <= _INTEGRAL_PRECISION.keys():
        return max(types, key=_INTEGRAL_PRECISION.get)
    precisions = _INTEGRAL_PRECISION | {
        t: t.precision for t in types if isinstance(t, DecimalType) and not t.scale
    }
    if types <= precisions.keys():
        return DecimalType(max(map(precisions.get, types)), 0)
    if types <= _EXACT_AS_DOUBLE:
        return DoubleType()
    if all(isinstance(t, AtomicType) and t != BinaryType() for t in types):
        return StringType()
    raise TypeError(
        f"no type holds all of {', '.join(sorted({field.simpleString() for field in fields}))}"
    )
