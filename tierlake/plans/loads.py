"""Queries that run the core zone-to-zone loads against a new lake and read back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.times import MILLISECOND, floor_timestamp
from tierlake.jobs import deliveries, loads
from tierlake.jobs.audit import read_audit, record_load
from tierlake.jobs.profiles import build_schema_reconciliation_report
from tierlake.operators.column_types import conform_to_schema
from tierlake.plans import inputs
from tierlake.plans.inputs import BY_ORIGIN, DATASET, YEAR
from tierlake.schemas import CLAIM_SCHEMA, ENROLMENT_SCHEMA, FLIGHT_REPORT_SCHEMA
from tierlake.sources.csv import read_csv
from tierlake.sources.lines import filter_record_lines, write_records
from tierlake.sources.parquet import read_parquet, write_parquet
from tierlake.sources.tables import read_table
from tierlake.sources.workspace import scratch


def raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the year's CSV files into silver with inferred types; return the rows conformed to the flight schema."""
    with inputs.lake_keeping(spark, "silver") as lake:
        inputs.write_delivery_files(spark, tables_dir, lake.path("raw", DATASET, YEAR))
        loads.raw_to_silver(spark, lake, DATASET, YEAR)
    return conform_to_schema(
        read_parquet(spark, lake.path("silver", DATASET, YEAR)), FLIGHT_REPORT_SCHEMA
    )


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the year's silver data to gold, partitioned by origin; return the gold rows."""
    with inputs.lake_keeping(spark, "gold") as lake:
        write_parquet(
            inputs.read_flights_for_year(spark, tables_dir),
            lake.path("silver", DATASET, YEAR),
        )
        loads.silver_to_gold(spark, lake, DATASET, BY_ORIGIN, YEAR)
    return read_parquet(spark, lake.path("gold", DATASET))


def gold_publish_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each year with its own inferred schema and publish all to gold; return the schema reconciliation report."""
    lake = inputs.create_lake(spark)
    if deliveries.load_years_with_inferred_schema(
        read_table(spark, tables_dir, "flight_lines"), lake, DATASET, BY_ORIGIN
    ):
        loads.silver_to_gold(spark, lake, DATASET, BY_ORIGIN)
    return build_schema_reconciliation_report(spark, lake, DATASET)


def land_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer types for the compensation claims export and land it in raw without a header; return the landed rows."""
    lake = inputs.create_lake(spark)
    with scratch(spark, "export") as export_dir:
        inputs.write_csv_with_headers(
            read_table(spark, tables_dir, "landing_lines"),
            export_dir.path,
            CLAIM_SCHEMA,
        )
        loads.land_to_raw(spark, lake, export_dir.path, "claims")
    landed_df = read_csv(
        spark, lake.path("raw", "claims"), header=False, schema=CLAIM_SCHEMA
    )
    # Truncate to milliseconds: one malformed value leaves a timestamp column as strings, which retain microseconds.
    return landed_df.withColumn(
        "updated_at", floor_timestamp(F.col("updated_at"), MILLISECOND)
    )


def untyped_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the headerless enrolment files into silver as strings with positional column names; return the rows."""
    lines = read_table(spark, tables_dir, "enrolment_lines")
    with inputs.lake_keeping(spark, "silver") as lake:
        write_records(
            filter_record_lines(lines, headed=False), lake.path("raw", "enrolments")
        )
        loads.raw_to_silver(
            spark,
            lake,
            "enrolments",
            header=False,
            infer=False,
            width=len(ENROLMENT_SCHEMA),
        )
    return read_parquet(spark, lake.path("silver", "enrolments"))


def lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the year from raw through silver to gold; return the control totals of each gold partition."""
    with inputs.lake_keeping(spark, "gold") as lake:
        inputs.write_delivery_files(spark, tables_dir, lake.path("raw", DATASET, YEAR))
        loads.refresh(spark, lake, DATASET, BY_ORIGIN, YEAR)
    return (
        conform_to_schema(
            read_parquet(spark, lake.path("gold", DATASET)), FLIGHT_REPORT_SCHEMA
        )
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("flight_id").alias("n_flights"),
            F.sum("dep_delay").alias("total_dep_delay"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run independent raw-to-silver and silver-to-gold loads for the year; return the audit table."""
    with inputs.lake_keeping(spark, "gold") as lake:
        inputs.write_delivery_files(
            spark, tables_dir, lake.path("raw", "deliveries", YEAR)
        )
        write_parquet(
            inputs.read_flights_for_year(spark, tables_dir),
            lake.path("silver", DATASET, YEAR),
        )
        record_load(spark, lake, loads.raw_to_silver(spark, lake, "deliveries", YEAR))
        record_load(
            spark, lake, loads.silver_to_gold(spark, lake, DATASET, BY_ORIGIN, YEAR)
        )
    return read_audit(spark, lake)
