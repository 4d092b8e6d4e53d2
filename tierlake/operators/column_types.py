"""Type inference for string columns and casting to a declared schema."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierlake.functions.columns import all_of, column, force_hash_aggregate
from tierlake.functions.fitting import (
    MAX_DECIMAL_DIGITS,
    CellType,
    infer_cell_type,
    normalize_iso_timestamp,
    matches_type_fast,
    safe_cast,
)
from tierlake.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_INFERENCE_SAMPLE_ROWS = 500
_DOUBLE_DIGITS = 15

# count_cell_types reports integers as bigint, or as double if they overflow bigint.
_REPORTED_CELL_TYPES = {
    CellType.INT: "bigint",
    CellType.BIGINT: "bigint",
    CellType.DECIMAL: "double",
    CellType.DOUBLE: "double",
    CellType.DATE: "date",
    CellType.TIMESTAMP: "timestamp",
    CellType.BOOLEAN: "boolean",
    CellType.TEXT: "text",
}


def infer_schema(
    df: DataFrame, keep_as_string: Collection[str] = (), iso_timestamps: bool = False
) -> StructType:
    """Infer the narrowest type for each string column; a single incompatible value keeps the column a string.

    A sample of the first rows gives each column an initial type. One full scan then filters out rows that pass a fast
    check against these types and aggregates the rest by cell type, so only a few rows per column are collected to the
    driver. A warning is logged if a fractional value widens a column to double and its integers may lose precision.
    With ``iso_timestamps``, ISO 8601 strings are also recognized as timestamps.
    """
    excluded_cols = {name.lower() for name in keep_as_string}
    columns = [name for name in df.columns if name.lower() not in excluded_cols]
    max_digits: dict[str, dict[CellType, int]] = defaultdict(dict)
    cell = F.col("cell")
    inferred_type = infer_cell_type(cell)
    n_digits = F.octet_length(cell) - (
        cell.startswith("-") | cell.startswith("+")
    ).cast("int")

    def update_type_stats(input_df: DataFrame, columns: Sequence[str]) -> None:
        non_null_cells = _unpivot_cells(input_df, columns).where(cell.isNotNull())
        if iso_timestamps:
            non_null_cells = non_null_cells.withColumn(
                "cell", normalize_iso_timestamp(cell)
            )
        type_stats = non_null_cells.groupBy("position", inferred_type).agg(
            F.max(n_digits)
        )
        for pos, cell_type, digits in type_stats.collect():
            max_digits[columns[pos]][CellType(cell_type)] = max(
                max_digits[columns[pos]].get(cell_type, 0), digits
            )

    def matches_sampled_type(name: str) -> Column:
        text = column(name).cast("string")
        if not max_digits[name]:
            return text.isNull()
        return text.isNull() | matches_type_fast(
            text, _narrowest_type(max_digits[name]), iso_timestamps
        )

    update_type_stats(
        create_small_dataframe(
            df.sparkSession, df.take(_INFERENCE_SAMPLE_ROWS), df.schema
        ).coalesce(1),
        columns,
    )
    if unresolved := [
        name
        for name in columns
        if not max_digits[name] or _narrowest_type(max_digits[name]) != StringType()
    ]:
        update_type_stats(
            df.where(~all_of(map(matches_sampled_type, unresolved))), unresolved
        )

    schema = StructType(
        [StructField(name, _narrowest_type(max_digits[name])) for name in df.columns]
    )
    for field in schema:
        max_int_digits = max(
            max_digits[field.name].get(cell_type, 0)
            for cell_type in (CellType.BIGINT, CellType.DECIMAL)
        )
        if field.dataType == DoubleType() and max_int_digits > _DOUBLE_DIGITS:
            log.warning(
                "%s is inferred as double, which rounds its %d-digit whole numbers",
                field.name,
                max_int_digits,
            )
    return schema


def count_cell_types(df: DataFrame) -> DataFrame:
    """Count the cells of each string column by inferred type, with the minimum value of each type as an example.

    Useful for finding the few values that prevent a column from being inferred as a number or a date.
    """
    labels = F.create_map(
        *[
            F.lit(item)
            for cell_type, label in _REPORTED_CELL_TYPES.items()
            for item in (cell_type.value, label)
        ]
    )
    return (
        _unpivot_cells(df, df.columns)
        .groupBy("position", infer_cell_type(F.col("cell")).alias("kind"))
        .agg(
            F.count("*").alias("n_cells"),
            force_hash_aggregate(F.min("cell")).alias("example"),
        )
        .groupBy(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            F.coalesce(labels[F.col("kind")], F.lit("empty")).alias("kind"),
        )
        .agg(F.sum("n_cells").alias("n_cells"), F.min("example").alias("example"))
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast the leading columns to ``schema`` by position, then append the ``keep`` columns.

    Values that cannot be cast become null, and missing columns are filled with nulls.
    """
    source_fields = [field for field in df.schema if field.name not in keep]
    values = [
        safe_cast(column(source.name), source.dataType, target.dataType)
        for source, target in zip(source_fields, schema)
    ]
    values += [
        F.lit(None).cast(field.dataType) for field in schema.fields[len(values) :]
    ]
    return df.select(*values, *keep).toDF(*schema.names, *keep)


def _unpivot_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.posexplode(F.array(*map(column, columns)).cast("array<string>")).alias(
            "position", "cell"
        )
    )


def _narrowest_type(max_digits: Mapping[CellType, int]) -> DataType:
    """Return a column's narrowest type given the maximum digit count per observed cell type, or string if empty."""
    if not max_digits:
        return StringType()
    observed_types = CellType(sum(max_digits))
    integer_types = CellType.INT | CellType.BIGINT | CellType.DECIMAL
    candidates = [
        (CellType.INT, IntegerType()),
        (CellType.INT | CellType.BIGINT, LongType()),
        (
            integer_types,
            DecimalType(min(max(max_digits.values()), MAX_DECIMAL_DIGITS), 0),
        ),
        (integer_types | CellType.DOUBLE, DoubleType()),
        (CellType.DATE, DateType()),
        (CellType.TIMESTAMP, TimestampNTZType()),
        (CellType.BOOLEAN, BooleanType()),
    ]
    return next(
        (data_type for accepted, data_type in candidates if observed_types in accepted),
        StringType(),
    )
