"""Data profiling queries for flights: previews, row counts, samples and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.jobs import profiles
from tierlake.lake import YEAR_COLUMN
from tierlake.operators import distributions, inspection, profile, sampling
from tierlake.operators.sequences import date_gaps
from tierlake.plans import inputs
from tierlake.plans.inputs import AIRPORT, BY_ORIGIN, DATASET
from tierlake.schemas import FLIGHT_CODE_COLUMNS, FLIGHT_DURATION_COLUMNS
from tierlake.sources.lines import filter_record_lines
from tierlake.sources.parquet import read_partition
from tierlake.sources.partitions import nullify_empty_keys
from tierlake.sources.tables import read_table


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview 20 flights, truncating long strings."""
    return inspection.preview(inputs.flights(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact row counts for the silver table and each raw dataset."""
    has_header = {"flight_lines": True, "landing_lines": True, "enrolment_lines": False}
    raw_dfs = {
        name: filter_record_lines(read_table(spark, tables_dir, name), has_header[name])
        for name in has_header
    }
    return inspection.row_counts(
        {"flights": inputs.flights(spark, tables_dir), **raw_dfs}
    )


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 1% random sample of flights."""
    return sampling.sample_rows(inputs.flights(spark, tables_dir))


def approx_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the total flight count across all partitions from a 1% sample."""
    return sampling.estimate_rows(inputs.flights(spark, tables_dir))


def approx_partition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the row count of one airport's gold partition from a 1% sample of that partition."""
    gold_path = inputs.create_lake_with_gold(spark, tables_dir).path("gold", DATASET)
    return sampling.estimate_rows(read_partition(spark, gold_path, {"origin": AIRPORT}))


def sample_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a stratified sample of 100 flights per origin so that small airports are represented."""
    return sampling.sample_per_group(
        nullify_empty_keys(inputs.flights(spark, tables_dir), BY_ORIGIN), BY_ORIGIN, 100
    )


def sampled_delay_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each carrier's mean arrival delay and its standard error from a 1% sample."""
    flights_df = inputs.flights(spark, tables_dir).where(F.col("carrier").isNotNull())
    return sampling.estimate_means(flights_df, ["carrier"], "arr_delay")


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric and string column in the silver table."""
    return profile.describe(inputs.flights(spark, tables_dir))


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute column statistics for one airport's gold partition."""
    return profiles.profile_partition(
        spark,
        inputs.create_lake_with_gold(spark, tables_dir),
        DATASET,
        {"origin": AIRPORT},
    )


def profile_all_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return column statistics for each origin."""
    return profiles.profile_partitions(
        inputs.flights(spark, tables_dir), inputs.create_lake(spark), DATASET, "origin"
    )


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct flight and aircraft counts per origin and overall."""
    columns_by_alias = {"approx_flights": "flight_id", "approx_aircraft": "tail_num"}
    flights_df = inputs.flights(spark, tables_dir)
    return profiles.count_distinct_per_partition(
        flights_df, inputs.create_lake(spark), DATASET, "origin", columns_by_alias
    )


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles of delays, taxi times and air times."""
    flights_df = inputs.flights(spark, tables_dir)
    return distributions.approximate_percentiles(
        flights_df, FLIGHT_DURATION_COLUMNS, (1, 25, 50, 75, 95, 99)
    )


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return null, blank and exact distinct counts for each silver column by load year."""
    return profile.completeness(inputs.flights(spark, tables_dir), by=[YEAR_COLUMN])


def frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 10 most frequent values in each string column."""
    return profile.frequent_values(
        inputs.flights(spark, tables_dir), [*FLIGHT_CODE_COLUMNS, "remark"]
    )


def column_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute histograms of delays, taxi times and air times using 15-minute bins."""
    return distributions.histograms(
        inputs.flights(spark, tables_dir), FLIGHT_DURATION_COLUMNS, bin_width=15
    )


def column_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric flight measures."""
    return distributions.correlations(
        inputs.flights(spark, tables_dir), [*FLIGHT_DURATION_COLUMNS, "miles"]
    )


def partition_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the partition count and data skew for each candidate gold partition key."""
    return profile.key_skew(
        inputs.flights(spark, tables_dir),
        ["origin", "dest", "carrier", "tail_num", "fl_date"],
    )


def year_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure distribution drift in each silver duration column between consecutive load years."""
    return distributions.period_drift(
        inputs.flights(spark, tables_dir), YEAR_COLUMN, FLIGHT_DURATION_COLUMNS
    )


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find date gaps per origin, which may indicate missing source files or airport closures."""
    return date_gaps(
        inputs.flights(spark, tables_dir).where(F.col("origin") != ""),
        "origin",
        "fl_date",
    )
