"""Standalone CSV and Parquet read and write operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.lake import YEAR_COLUMN
from tierlake.operators.column_types import conform_to_schema
from tierlake.operators.inspection import union_dataset_reports
from tierlake.plans import inputs
from tierlake.plans.inputs import AIRPORT, BY_ORIGIN, DATASET, YEAR
from tierlake.schemas import (
    CLAIM_SCHEMA,
    FLIGHT_CHANGES_SCHEMA,
    FLIGHT_REPORT_SCHEMA,
    FLIGHTS_SCHEMA,
    TEXT,
    build_schema,
)
from tierlake.sources.csv import (
    read_csv,
    read_lossless_csv,
    write_csv,
    write_lossless_csv,
)
from tierlake.sources.lines import filter_record_lines, write_records
from tierlake.sources.parquet import (
    publish,
    read_parquet,
    read_partition,
    write_parquet,
)
from tierlake.sources.tables import read_table, table_path


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the claims CSV with schema inference, then conform it to the declared claim schema."""
    path = inputs.create_lake(spark).path("raw", "claims")
    inputs.write_csv_with_headers(
        read_table(spark, tables_dir, "landing_lines"), path, CLAIM_SCHEMA
    )
    return conform_to_schema(read_csv(spark, path), CLAIM_SCHEMA)


def csv_scan_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the year's raw CSV files with all columns as strings to inspect the source values."""
    path = inputs.create_lake(spark).path("raw", DATASET, YEAR)
    inputs.write_delivery_files(spark, tables_dir, path)
    return conform_to_schema(
        read_csv(spark, path, infer=False),
        build_schema(**dict.fromkeys(FLIGHT_REPORT_SCHEMA.names, TEXT)),
    )


def csv_scan_headerless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the claims CSV with ``header=False``, so each file's header is returned as a data row."""
    path = inputs.create_lake(spark).path("raw", "claims")
    write_records(
        filter_record_lines(
            read_table(spark, tables_dir, "landing_lines"), headed=False
        ),
        path,
    )
    return read_csv(spark, path, header=False, infer=False, width=len(CLAIM_SCHEMA))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the silver table using the schema stored in its Parquet files."""
    return read_parquet(spark, table_path(tables_dir, "flights"))


def partitioned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all years of the gold table using partition discovery, with ``origin`` as the last column."""
    return read_parquet(
        spark,
        inputs.create_lake_with_gold(spark, tables_dir).path("gold", DATASET),
        keys_last=True,
    )


def partition_slice_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read one airport's gold partition without scanning other partitions."""
    return read_partition(
        spark,
        inputs.create_lake_with_gold(spark, tables_dir).path("gold", DATASET),
        {"origin": AIRPORT},
    )


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip corrections through headerless CSV, which trims strings and truncates timestamps to milliseconds."""
    path = inputs.create_lake(spark).path("raw", "corrections")
    write_csv(read_table(spark, tables_dir, "flight_changes"), path)
    return read_csv(spark, path, header=False, schema=FLIGHT_CHANGES_SCHEMA)


def csv_export_lossless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip all flights through CSV with a header, preserving every value."""
    path = inputs.create_lake(spark).path("raw", "flights_export")
    write_lossless_csv(inputs.flights(spark, tables_dir), path)
    return read_lossless_csv(spark, path, FLIGHTS_SCHEMA)


def parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the previous year's silver flights with the current year's and return the resulting table."""
    path = inputs.create_lake(spark).path("silver", DATASET)
    write_parquet(inputs.read_flights_for_year(spark, tables_dir, YEAR - 1), path)
    return publish(inputs.read_flights_for_year(spark, tables_dir), path)


def partitioned_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the previous year in gold with the current year; return each partition's row count and date range."""
    path = inputs.create_lake(spark).path("gold", DATASET)
    write_parquet(
        inputs.read_flights_for_year(spark, tables_dir, YEAR - 1), path, BY_ORIGIN
    )
    return (
        publish(inputs.read_flights_for_year(spark, tables_dir), path, BY_ORIGIN)
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )


def lake_zone_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy flights through the raw, silver and gold zones by URI; return each zone's control totals per year.

    The zones are stored under the shared working directory. With an ``s3a://`` directory and a session built with an
    :class:`~tierlake.sources.object_store.ObjectStore`, matching totals confirm the object store configuration.
    """
    lake = inputs.create_lake(spark)
    write_lossless_csv(inputs.flights(spark, tables_dir), lake.path("raw", DATASET))
    raw_df = read_lossless_csv(spark, lake.path("raw", DATASET), FLIGHTS_SCHEMA)
    silver_df = publish(raw_df, lake.path("silver", DATASET))
    gold_df = publish(
        silver_df, lake.path("gold", DATASET), [YEAR_COLUMN], cluster=False
    )
    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.sum("dep_delay").alias("total_dep_delay"),
        F.sum(F.length("remark")).alias("total_remark_length"),
    ]
    zone_dfs = {"raw": raw_df, "silver": silver_df, "gold": gold_df}
    report_df = union_dataset_reports(
        {zone: df.groupBy(YEAR_COLUMN).agg(*agg_exprs) for zone, df in zone_dfs.items()}
    )
    return report_df.withColumnRenamed("dataset", "zone")
