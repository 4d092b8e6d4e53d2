"""Silver data cleaning and gold table maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.jobs import maintenance, monthly, silver
from tierlake.jobs.gate import flight_rules, publish_passing_years
from tierlake.jobs.releases import ReleasedDataset
from tierlake.lake import YEAR_COLUMN
from tierlake.operators.changes import ChangeFeed, build_scd2_history
from tierlake.plans import inputs
from tierlake.plans.inputs import BY_ORIGIN, DATASET, YEAR
from tierlake.schemas import (
    UPDATABLE_COLUMNS,
    FLIGHT_CODE_COLUMNS,
    FLIGHT_REPORT_SCHEMA,
)
from tierlake.sources.lines import parse_typed_records
from tierlake.sources.parquet import publish, read_parquet
from tierlake.sources.partitions import partition_filter
from tierlake.sources.tables import read_table

CORRECTIONS = ChangeFeed(key="flight_id", values=UPDATABLE_COLUMNS)

EXTRACT_RANGE = (date(2017, 11, 15), date(2018, 2, 14))
RETAINED_FROM = date(2017, 7, 1)


def silver_keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the silver table, keeping the latest record for each flight."""
    flights_df = inputs.flights(spark, tables_dir)
    return silver.write_latest(
        flights_df,
        inputs.create_lake(spark),
        "flights_latest",
        "flight_id",
        "reported_at",
    )


def silver_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize code columns and blank remarks in the silver table."""
    flights_df = inputs.flights(spark, tables_dir)
    return silver.write_standardized(
        flights_df,
        inputs.create_lake(spark),
        "flights_standard",
        FLIGHT_CODE_COLUMNS,
        ["remark"],
    )


def flight_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write corrections as an SCD Type 2 history with one validity interval per flight version."""
    history_df = build_scd2_history(
        read_table(spark, tables_dir, "flight_changes"), CORRECTIONS
    )
    return publish(
        history_df, inputs.create_lake(spark).path("silver", "flight_history")
    )


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the silver load years that pass the data quality rules; return the quality report for all years."""
    rules = flight_rules(read_table(spark, tables_dir, "airports"))
    return publish_passing_years(
        inputs.flights(spark, tables_dir), inputs.create_lake(spark), DATASET, rules
    )


def gold_replace_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite only the gold partitions present in the year's incoming data; return totals for all partitions."""
    partition_keys = (YEAR_COLUMN, *BY_ORIGIN)
    lake = inputs.create_lake_with_gold(spark, tables_dir, partition_keys)
    incoming_df = parse_typed_records(
        inputs.read_delivery_lines(spark, tables_dir),
        FLIGHT_REPORT_SCHEMA,
        keep=[YEAR_COLUMN],
    )
    replaced_partitions = maintenance.replace_partitions(
        incoming_df, lake, DATASET, partition_keys
    )
    return (
        read_parquet(spark, lake.path("gold", DATASET))
        .groupBy(*partition_keys)
        .agg(F.count("*").alias("n_rows"), F.sum("arr_delay").alias("total_arr_delay"))
        .withColumn("reloaded", partition_filter(partition_keys, replaced_partitions))
    )


def gold_merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge corrections into gold and return the full table."""
    lake = inputs.create_lake_with_gold(spark, tables_dir)
    maintenance.merge_changes(
        read_table(spark, tables_dir, "flight_changes"),
        CORRECTIONS,
        lake,
        DATASET,
        BY_ORIGIN,
    )
    return read_parquet(spark, lake.path("gold", DATASET))


def gold_append_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append silver load years to gold sequentially and return the incrementally updated monthly summary."""
    return monthly.append_new_loads(
        inputs.flights(spark, tables_dir), inputs.create_lake(spark), DATASET
    )


def gold_rekey_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all flights partitioned by month and carrier, then read ``EXTRACT_RANGE`` with partition pruning."""
    lake = inputs.create_lake(spark)
    flights_df = inputs.flights(spark, tables_dir)
    monthly.publish_by_month(
        flights_df, lake, DATASET, "fl_date", "fl_month", then_by=["carrier"]
    )
    return monthly.read_date_range(
        spark, lake, DATASET, "fl_date", "fl_month", *EXTRACT_RANGE
    )


def gold_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive gold flights older than the retention cutoff; return retained and archived row counts per origin."""
    lake = inputs.create_lake_with_gold(spark, tables_dir)
    maintenance.archive_before(
        spark, lake, DATASET, BY_ORIGIN, "fl_date", RETAINED_FROM
    )
    retained_df = read_parquet(spark, lake.path("gold", DATASET)).withColumn(
        "kept", F.lit(True)
    )
    archived_df = maintenance.read_archive(spark, lake, DATASET).withColumn(
        "kept", F.lit(False)
    )
    return (
        retained_df.unionByName(archived_df)
        .groupBy("origin")
        .agg(
            F.count_if("kept").alias("n_kept"),
            F.count_if(~F.col("kept")).alias("n_archived"),
            F.min(F.when(F.col("kept"), F.col("fl_date"))).alias("first_kept_date"),
        )
    )


def gold_atomic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the previous year's flights, then the current year's, then roll back; return a summary per release.

    All three releases are read after the rollback to show that superseded versions remain readable.
    """
    gold_dataset = ReleasedDataset(spark, inputs.create_lake(spark), DATASET)
    releases = [
        gold_dataset.publish(
            inputs.read_flights_for_year(spark, tables_dir, year), BY_ORIGIN
        )
        for year in (YEAR - 1, YEAR)
    ]
    releases.append(gold_dataset.roll_back())
    summary_dfs = [
        gold_dataset.read(release).agg(
            F.lit(release.number).alias("release"),
            F.lit(action).alias("action"),
            F.count("*").alias("n_rows"),
            F.sum("dep_delay").alias("total_dep_delay"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
        for release, action in zip(releases, ("publish", "publish", "roll_back"))
    ]
    return summary_dfs[0].union(summary_dfs[1]).union(summary_dfs[2])
