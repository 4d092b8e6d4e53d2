"""Input tables for the built-in queries, and small metadata DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tierlake import schemas

TABLE_SCHEMAS = {
    "flights": schemas.FLIGHTS_SCHEMA,
    "flight_changes": schemas.FLIGHT_CHANGES_SCHEMA,
    "flight_lines": schemas.extend_schema(schemas.LINES_SCHEMA, load_year=schemas.INT),
    "landing_lines": schemas.LINES_SCHEMA,
    "enrolment_lines": schemas.LINES_SCHEMA,
    "airports": schemas.AIRPORTS_SCHEMA,
    "carriers": schemas.CARRIERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
