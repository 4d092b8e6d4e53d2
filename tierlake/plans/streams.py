"""Streaming jobs that process all available input, then return the contents of their sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.lake import YEAR_COLUMN, Zone
from tierlake.plans import inputs
from tierlake.plans.inputs import BY_ORIGIN, DATASET, YEAR
from tierlake.plans.upkeep import CORRECTIONS
from tierlake.schemas import (
    BIGINT,
    FLIGHT_DURATION_COLUMNS,
    FLIGHT_REPORT_SCHEMA,
    extend_schema,
)
from tierlake.sources.lines import parse_records
from tierlake.sources.parquet import read_parquet
from tierlake.sources.tables import TABLE_SCHEMAS, table_path
from tierlake.streaming import loads, monitors
from tierlake.streaming.layers import read_layers
from tierlake.streaming.sinks import Destination, read_keyed_table
from tierlake.streaming.sources import read_parquet_stream


def stream_raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the year's raw files into silver with exactly-once semantics."""
    lines_df = _read_table_stream(spark, tables_dir, "flight_lines").where(
        F.col(YEAR_COLUMN) == YEAR
    )
    sink = _create_destination(spark, "silver", DATASET)
    parsed_df = parse_records(lines_df, FLIGHT_REPORT_SCHEMA.names, keep=["file_id"])
    loads.load_silver(parsed_df, FLIGHT_REPORT_SCHEMA, sink).awaitTermination()
    return read_parquet(
        spark, sink.path, extend_schema(FLIGHT_REPORT_SCHEMA, file_id=BIGINT)
    )


def stream_silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the silver stream and write it to gold, partitioned by origin."""
    sink = _create_destination(spark, "gold", DATASET)
    loads.publish_distinct(
        _read_table_stream(spark, tables_dir, "flights"), sink, BY_ORIGIN
    ).awaitTermination()
    return read_parquet(spark, sink.path)


def stream_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the CDC stream to maintain the latest state of each corrected flight."""
    sink = _create_destination(spark, "silver", "flight_corrections")
    loads.apply_changes(
        _read_table_stream(spark, tables_dir, "flight_changes"), CORRECTIONS, sink
    ).awaitTermination()
    return read_layers(spark, sink.path)


def stream_hourly_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain hourly departure counts and delay metrics per origin."""
    sink = _create_destination(spark, "gold", "hourly_delays")
    monitors.track_hourly_delays(
        _read_table_stream(spark, tables_dir, "flights"), sink
    ).awaitTermination()
    return read_keyed_table(spark, sink.path)


def stream_running_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain running statistics for delays, taxi times and air times per origin."""
    sink = _create_destination(spark, "gold", "running_profile")
    monitors.track_profile(
        _read_table_stream(spark, tables_dir, "flights"),
        sink,
        "origin",
        FLIGHT_DURATION_COLUMNS,
    ).awaitTermination()
    return read_keyed_table(spark, sink.path)


def stream_reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track daily reporting lag per carrier."""
    sink = _create_destination(spark, "gold", "reporting_lag")
    monitors.track_reporting_lag(
        _read_table_stream(spark, tables_dir, "flights"), sink
    ).awaitTermination()
    return read_keyed_table(spark, sink.path)


def stream_disruption_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize cancellations and long delays into disruption episodes per airport."""
    sink = _create_destination(spark, "gold", "disruptions")
    monitors.track_disruptions(
        _read_table_stream(spark, tables_dir, "flights"), sink
    ).awaitTermination()
    return monitors.read_disruptions(spark, sink.path)


def _read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def _create_destination(spark: SparkSession, zone: Zone, dataset: str) -> Destination:
    return Destination.at(inputs.create_lake(spark).path(zone, dataset))
