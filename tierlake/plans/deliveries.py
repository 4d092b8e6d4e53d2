"""Queries that validate delivered raw files and load them with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.jobs import deliveries
from tierlake.lake import YEAR_COLUMN
from tierlake.operators import inspection
from tierlake.operators.column_types import count_cell_types
from tierlake.operators.comparison import diff_delivery
from tierlake.operators.raw_files import (
    infer_delivery_schema,
    file_shapes,
    header_drift,
)
from tierlake.plans import inputs
from tierlake.plans.inputs import DATASET, YEAR
from tierlake.schemas import (
    UPDATABLE_COLUMNS,
    ENROLMENT_SCHEMA,
    FLIGHT_REPORT_SCHEMA,
    FLIGHT_REPORT_MERGED_SCHEMA,
)
from tierlake.sources.lines import parse_records, parse_typed_records
from tierlake.sources.parquet import read_parquet, write_parquet
from tierlake.sources.tables import read_table


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the column names and inferred types of the year's flight files and the claims export."""
    schemas = {
        "flights": infer_delivery_schema(inputs.read_delivery_lines(spark, tables_dir)),
        "landing": infer_delivery_schema(
            read_table(spark, tables_dir, "landing_lines")
        ),
    }
    return inspection.union_dataset_reports(
        {
            name: inspection.schema_report(spark, schema)
            for name, schema in schemas.items()
        }
    )


def raw_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the blank, short, long and duplicate lines in each delivered flight file."""
    return file_shapes(read_table(spark, tables_dir, "flight_lines"))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report schema drift between each flight file's header and the silver schema."""
    return header_drift(
        read_table(spark, tables_dir, "flight_lines"), FLIGHT_REPORT_SCHEMA.names
    )


def raw_cell_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count values by detected type for each column in the year's files."""
    return count_cell_types(
        parse_records(
            inputs.read_delivery_lines(spark, tables_dir), FLIGHT_REPORT_SCHEMA.names
        )
    )


def delivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each flight in the year's delivery as new, unchanged or changed relative to silver."""
    delivery_df = parse_typed_records(
        inputs.read_delivery_lines(spark, tables_dir), FLIGHT_REPORT_SCHEMA
    )
    return diff_delivery(
        delivery_df, inputs.flights(spark, tables_dir), "flight_id", UPDATABLE_COLUMNS
    )


def validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the year's delivery, validating it against the flight schema; return the quarantined records."""
    lake = inputs.create_lake(spark)
    lines = inputs.read_delivery_lines(spark, tables_dir)
    deliveries.load_validated(
        lines,
        lake,
        DATASET,
        YEAR,
        FLIGHT_REPORT_SCHEMA,
        required=["flight_id", "origin"],
    )
    return read_parquet(spark, lake.quarantine(DATASET, YEAR))


def multi_year_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill flight files for all years, regardless of column layout; return the combined silver dataset."""
    lake = inputs.create_lake(spark)
    deliveries.backfill_years(
        read_table(spark, tables_dir, "flight_lines"),
        lake,
        DATASET,
        FLIGHT_REPORT_MERGED_SCHEMA,
    )
    return read_parquet(spark, lake.path("silver", DATASET))


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an incremental load on half of the flight files, then on all of them; return the load ledger."""
    lake = inputs.create_lake(spark)
    lines = read_table(spark, tables_dir, "flight_lines")
    (median_file_id,) = (
        lines.select("file_id")
        .distinct()
        .agg(F.percentile_approx("file_id", 0.5))
        .first()
    )
    for batch in (lines.where(F.col("file_id") <= F.lit(median_file_id)), lines):
        deliveries.load_new_files(batch, lake, DATASET, FLIGHT_REPORT_MERGED_SCHEMA)
    return deliveries.read_ledger(spark, lake, DATASET).drop("digest")


def delivery_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the year's delivery into silver by flight ID; return the full silver dataset."""
    lake = inputs.create_lake(spark)
    silver_path = lake.path("silver", DATASET)
    write_parquet(
        inputs.flights(spark, tables_dir), silver_path, [YEAR_COLUMN], cluster=False
    )
    lines = inputs.read_delivery_lines(spark, tables_dir)
    deliveries.upsert_delivery(
        lines,
        f"files-of-{YEAR}",
        lake,
        DATASET,
        YEAR,
        FLIGHT_REPORT_SCHEMA,
        "flight_id",
    )
    return read_parquet(spark, silver_path)


def enrolment_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the enrolment files with an explicit schema; return the latest enrolment per student and school year."""
    return deliveries.load_latest_records(
        read_table(spark, tables_dir, "enrolment_lines"),
        inputs.create_lake(spark),
        "enrolments",
        ENROLMENT_SCHEMA,
        keys=["student_id", "school_year"],
        order=["enrolled_on"],
        required=["school_code"],
        partition_by=["school_year"],
        headed=False,
    )
