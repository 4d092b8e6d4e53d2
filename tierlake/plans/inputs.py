"""Shared inputs for the built-in queries: the target year and partition, readers and scratch lake setup."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.lake import YEAR_COLUMN, Lake, Zone
from tierlake.schemas import FLIGHT_REPORT_SCHEMA
from tierlake.sources.lines import get_first_header, filter_record_lines, write_records
from tierlake.sources.parquet import write_parquet
from tierlake.sources.tables import read_table
from tierlake.sources.workspace import ScratchDir, scratch

DATASET = "flights"
YEAR = 2018
AIRPORT = "ABR"
BY_ORIGIN = ("origin",)


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def read_flights_for_year(
    spark: SparkSession, tables_dir: str, year: int = YEAR
) -> DataFrame:
    """Read the flights for one silver year partition, without the partition column."""
    return (
        flights(spark, tables_dir).where(F.col(YEAR_COLUMN) == year).drop(YEAR_COLUMN)
    )


def read_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the lines of the raw flight files delivered in ``YEAR``."""
    return read_table(spark, tables_dir, "flight_lines").where(
        F.col(YEAR_COLUMN) == YEAR
    )


def write_csv_with_headers(lines: DataFrame, path: str, schema: StructType) -> None:
    """Write lines as CSV files using the first header, or the schema's column names if no file has one."""
    write_records(
        filter_record_lines(lines),
        path,
        get_first_header(lines) or ",".join(schema.names),
    )


def write_delivery_files(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the year's flight files to a raw directory."""
    write_csv_with_headers(
        read_delivery_lines(spark, tables_dir), path, FLIGHT_REPORT_SCHEMA
    )


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory. It is not cleaned up, as results are read lazily."""
    return Lake.under(ScratchDir(spark, "lake").path)


@contextmanager
def lake_keeping(spark: SparkSession, zone: Zone) -> Iterator[Lake]:
    """Yield a temporary lake. Only ``zone`` is retained on exit, so that results can still be read from it."""
    with scratch(spark, "lake") as scratch_dir:
        yield replace(
            Lake.under(scratch_dir.path), **{zone: ScratchDir(spark, zone).path}
        )


def create_lake_with_gold(
    spark: SparkSession, tables_dir: str, partition_by: tuple[str, ...] = BY_ORIGIN
) -> Lake:
    """Create a lake with all flights published to gold."""
    lake = create_lake(spark)
    write_parquet(flights(spark, tables_dir), lake.path("gold", DATASET), partition_by)
    return lake
