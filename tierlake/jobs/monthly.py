"""Monthly gold datasets: a copy partitioned for date range queries, and a summary that handles late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.columns import column
from tierlake.lake import YEAR_COLUMN, Lake
from tierlake.sources import files
from tierlake.sources.parquet import read_parquet, read_partitions, write_parquet
from tierlake.sources.partitions import nullify_empty_keys, collect_load_years
from tierlake.sources.rewrite import recover_interrupted_rewrite


def publish_by_month(
    rows: DataFrame,
    lake: Lake,
    dataset: str,
    day: str,
    month: str,
    then_by: Sequence[str] = (),
) -> int:
    """Publish the rows partitioned by ``month``, a new ``yyyy-MM`` column derived from ``day``, and ``then_by``."""
    with_month_df = rows.withColumn(month, F.date_format(column(day), "yyyy-MM"))
    return write_parquet(with_month_df, lake.path("gold", dataset), [month, *then_by])


def read_date_range(
    spark: SparkSession,
    lake: Lake,
    dataset: str,
    day: str,
    month: str,
    first: date,
    last: date,
) -> DataFrame:
    """Read rows from ``first`` to ``last``, inclusive. Partitions for other months are pruned before file listing."""
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    months = [(f"{index // 12:04d}-{index % 12 + 1:02d}",) for index in month_indices]
    return read_partitions(spark, lake.path("gold", dataset), [month], months).where(
        column(day).between(first, last)
    )


def append_new_loads(silver: DataFrame, lake: Lake, dataset: str) -> DataFrame:
    """Append the silver load years missing from gold, in order, and return the monthly summary."""
    spark = silver.sparkSession
    for year in collect_load_years(silver):
        append_load(silver.where(F.col(YEAR_COLUMN) == year), lake, dataset, year)
    if not files.exists(spark, summary_path(lake, dataset)):
        return monthly_summary(monthly_subtotals(silver))
    return read_parquet(spark, summary_path(lake, dataset))


def append_load(flights: DataFrame, lake: Lake, dataset: str, year: int) -> bool:
    """Append one load of flights to gold and update the monthly summary. Return False if already loaded.

    Each load has its own partition under each origin and in the monthly subtotals. The summary is aggregated
    from the subtotals, so a late-arriving report updates its month, however old, without rescanning earlier loads.
    Retries are idempotent: every step overwrites any partial output, and the completion marker is written last.
    """
    spark = flights.sparkSession
    gold_path = lake.path("gold", dataset)
    subtotals_path = lake.path("gold", f"{dataset}_monthly_subtotals")
    year_subtotals_path = f"{subtotals_path}/{YEAR_COLUMN}={year}"
    if files.is_complete(spark, year_subtotals_path):
        return False
    recover_interrupted_rewrite(spark, gold_path)
    with_year_df = flights.withColumn(YEAR_COLUMN, F.lit(year))
    write_parquet(
        with_year_df, gold_path, ["origin", YEAR_COLUMN], mode="overwrite_partitions"
    )
    subtotals_df = monthly_subtotals(flights)
    write_parquet(subtotals_df, year_subtotals_path)
    write_parquet(
        monthly_summary(read_parquet(spark, subtotals_path, subtotals_df.schema)),
        summary_path(lake, dataset),
    )
    files.mark_finished(spark, year_subtotals_path)
    return True


def summary_path(lake: Lake, dataset: str) -> str:
    return lake.path("gold", f"{dataset}_monthly")


def monthly_subtotals(flights: DataFrame) -> DataFrame:
    """Compute one load's partial aggregates per origin and month, which can be merged across loads."""
    return (
        nullify_empty_keys(flights, ["origin"])
        .groupBy("origin", F.trunc("fl_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("dep_delay").alias("n_delays"),
            F.sum("dep_delay").alias("total_dep_delay"),
            F.max("dep_delay").alias("max_dep_delay"),
        )
    )


def monthly_summary(subtotals_df: DataFrame) -> DataFrame:
    """Merge subtotals across loads into row counts and departure delay statistics per origin and month."""
    return subtotals_df.groupBy("origin", "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_delays").alias("n_delays"),
        F.try_divide(F.sum("total_dep_delay"), F.sum("n_delays")).alias(
            "mean_dep_delay"
        ),
        F.max("max_dep_delay").alias("max_dep_delay"),
        F.count("*").alias("n_loads"),
    )
