"""Profiling jobs for published datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.lake import YEAR_COLUMN, Lake
from tierlake.operators.inspection import type_name
from tierlake.operators.profile import completeness, describe
from tierlake.operators.sketches import distinct_sketches, estimate_distinct
from tierlake.sources.parquet import publish, read_by_year, read_parquet, read_partition
from tierlake.sources.partitions import nullify_empty_keys
from tierlake.sources.tables import create_small_dataframe

_COLUMN_TYPES_SCHEMA = (
    f"{YEAR_COLUMN} int, column_name string, silver_type string, gold_type string"
)


def profile_partition(
    spark: SparkSession, lake: Lake, dataset: str, spec: Mapping[str, object]
) -> DataFrame:
    """Read one gold partition, show its first rows and return its column statistics."""
    partition_df = read_partition(spark, lake.path("gold", dataset), spec)
    partition_df.show()
    return describe(partition_df)


def build_schema_reconciliation_report(
    spark: SparkSession, lake: Lake, dataset: str
) -> DataFrame:
    """Compare silver and gold schemas, returning one row per year and column.

    Assumes gold was published from all silver years. Each row has the column's ``silver_type`` (null if absent
    that year), its ``gold_type``, and the year's ``n_rows``, ``n_values`` and ``n_distinct`` counts in gold.
    """
    silver_by_year = read_by_year(spark, lake.path("silver", dataset))
    schema = StructType.fromDDL(_COLUMN_TYPES_SCHEMA)
    gold_df = (
        read_parquet(spark, lake.path("gold", dataset))
        if silver_by_year
        else create_small_dataframe(spark, [], schema)
    )
    silver_types = {
        year: {f.name.lower(): type_name(f.dataType) for f in df.schema}
        for year, df in silver_by_year.items()
    }
    gold_types = {
        field.name: type_name(field.dataType)
        for field in gold_df.drop(YEAR_COLUMN).schema
    }
    type_rows = [
        (year, name, silver_types[year].get(name.lower()), gold_type)
        for year in silver_by_year
        for name, gold_type in gold_types.items()
    ]
    counts_df = completeness(gold_df, [YEAR_COLUMN]).withColumn(
        "n_values", F.col("n_rows") - F.col("n_null")
    )
    report_df = create_small_dataframe(spark, type_rows, schema).join(
        counts_df, [YEAR_COLUMN, "column_name"], "left"
    )
    return report_df.select(*schema.names, "n_rows", "n_values", "n_distinct").fillna(0)


def profile_partitions(df: DataFrame, lake: Lake, dataset: str, key: str) -> DataFrame:
    """Write per-partition column statistics to the gold dataset ``<dataset>_profile`` and return them."""
    return publish(
        describe(nullify_empty_keys(df, [key]), by=[key]),
        lake.path("gold", f"{dataset}_profile"),
    )


def count_distinct_per_partition(
    df: DataFrame, lake: Lake, dataset: str, key: str, estimate_cols: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts per partition and overall; ``grain`` is the partition key's name or ``total``.

    The input is scanned once to build per-partition sketches, saved as ``<dataset>_sketches``. The total and
    any later rollups are computed from these sketches. ``estimate_cols`` maps output columns to input columns.
    """
    sketches_df = distinct_sketches(
        nullify_empty_keys(df, [key]), [key], list(estimate_cols.values())
    )
    stored_df = publish(sketches_df, lake.path("gold", f"{dataset}_sketches"))
    per_partition_df = estimate_distinct(stored_df, [key], estimate_cols).select(
        F.lit(key).alias("grain"), "*"
    )
    total_df = estimate_distinct(stored_df, [], estimate_cols).withColumn(
        "grain", F.lit("total")
    )
    return per_partition_df.unionByName(total_df, allowMissingColumns=True)
