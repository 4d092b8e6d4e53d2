"""Dataset inspection: row previews, schema reports and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tierlake.functions.columns import column
from tierlake.functions.text import truncate_text
from tierlake.schemas import BOOLEAN, INT, TEXT, TIMESTAMP, build_schema
from tierlake.sources.tables import create_small_dataframe

_REPORT_SCHEMA = build_schema(
    ordinal=INT, column_name=TEXT, data_type=TEXT, nullable=BOOLEAN
)


def preview(
    df: DataFrame, rows: int = 20, max_width: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``rows`` rows with long strings truncated.

    Spark stops reading at the limit. ``order_by`` makes the selection repeatable, at the cost of a full scan.
    """
    if order_by:
        df = df.orderBy(*map(column, order_by))
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: truncate_text(column(name), max_width) for name in string_cols}
    ).limit(rows)


def type_name(data_type: DataType) -> str:
    """Return a type's display name. The lake's timestamps have no time zone and are reported as ``timestamp``."""
    return "timestamp" if data_type == TIMESTAMP else data_type.simpleString()


def schema_report(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return one row per column with its ordinal, name, data type and nullability."""
    rows = [
        (ordinal, field.name, type_name(field.dataType), field.nullable)
        for ordinal, field in enumerate(schema)
    ]
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def row_count(df: DataFrame) -> DataFrame:
    """Return the exact row count. For Parquet sources, no column data is read."""
    return df.agg(F.count("*").alias("n_rows"))


def row_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count of each dataset, computed in parallel."""
    return union_dataset_reports({name: row_count(df) for name, df in datasets.items()})


def union_dataset_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-dataset reports that share a schema, adding the dataset name as a leading ``dataset`` column."""
    tagged_dfs = [
        report.select(F.lit(name).alias("dataset"), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)
