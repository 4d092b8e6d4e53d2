"""Streaming aggregations over flight reports.

Reports can arrive weeks late and none may be dropped, so there is no watermark. State is keyed by origin or
carrier and time window, so it grows with the time range covered rather than the number of reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions.columns import all_not_null, unpivot_columns
from tierlake.functions.times import MINUTE, floor_timestamp, interval_to_units
from tierlake.marts.punctuality import LATE_THRESHOLD_MINUTES
from tierlake.sources.partitions import nullify_empty_keys
from tierlake.sources.workspace import scratch
from tierlake.streaming.sinks import (
    Destination,
    KeyedTable,
    month_shard,
    foreach_update,
    read_keyed_table,
)

# A departure delay of at least this many minutes counts as a disruption, as does a cancellation.
DISRUPTION_THRESHOLD_MINUTES = 60
EPISODE_GAP = timedelta(hours=2)


def track_hourly_delays(flights: DataFrame, destination: Destination) -> StreamingQuery:
    """Maintain departure, cancellation and delay metrics per origin and scheduled UTC hour."""
    hourly_df = (
        flights.where(all_not_null("origin", "sched_dep"))
        .groupBy("origin", F.window("sched_dep", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if("cancelled").alias("n_cancelled"),
            F.count_if(F.col("dep_delay") >= LATE_THRESHOLD_MINUTES).alias("n_delayed"),
            F.avg("dep_delay").alias("mean_dep_delay"),
        )
    )
    table = KeyedTable(
        destination.path, ["origin", "hour_start"], month_shard("hour_start")
    )
    return foreach_update(hourly_df, destination, table.upsert)


def track_profile(
    df: DataFrame, destination: Destination, partition_key: str, columns: Sequence[str]
) -> StreamingQuery:
    """Maintain the count, mean, standard deviation, min and max of numeric columns per ``partition_key`` value."""
    stats_df = (
        nullify_empty_keys(df, [partition_key])
        .select(partition_key, unpivot_columns(columns))
        .groupBy(partition_key, "column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_number"),
            F.max("value").alias("max_number"),
        )
    )
    table = KeyedTable(
        destination.path, [partition_key, "column_name"], F.col("column_name")
    )
    return foreach_update(stats_df, destination, table.upsert)


def track_reporting_lag(flights: DataFrame, destination: Destination) -> StreamingQuery:
    """Maintain metrics on the lag between scheduled arrival and report time, per carrier and report date."""
    lag = F.col("reported_at") - F.col("sched_arr")
    daily_df = (
        flights.where(all_not_null("reported_at", "sched_arr"))
        .groupBy("carrier", F.col("reported_at").cast("date").alias("report_date"))
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(lag > timedelta(days=1)).alias("n_over_day"),
            F.count_if(lag > timedelta(weeks=1)).alias("n_over_week"),
            interval_to_units(F.max(lag), MINUTE).alias("max_lag_minutes"),
        )
    )
    table = KeyedTable(
        destination.path, ["carrier", "report_date"], month_shard("report_date")
    )
    return foreach_update(daily_df, destination, table.upsert)


def track_disruptions(
    flights: DataFrame, destination: Destination, max_gap: timedelta = EPISODE_GAP
) -> StreamingQuery:
    """Sessionize each origin's cancellations and long delays into episodes of events at most ``max_gap`` apart.

    The stream counts disruptions per origin and time slot of length ``max_gap``. A slot never contains two
    episodes, so an episode is a sequence of slots, and a late report can merge two episodes. Unlike a session
    window, this avoids skew by distributing a hub airport's reports across all tasks.

    Episodes are stored with their slots and split at month boundaries, so a batch recomputes only the affected
    origins and rewrites only the affected months. :func:`read_disruptions` merges the split episodes on read.
    """
    is_disrupted = F.col("cancelled") | (
        F.col("dep_delay") >= DISRUPTION_THRESHOLD_MINUTES
    )
    slot_stats_df = (
        flights.where(is_disrupted)
        .where(all_not_null("origin", "sched_dep"))
        .groupBy("origin", floor_timestamp(F.col("sched_dep"), max_gap).alias("slot"))
        .agg(
            F.min("sched_dep").alias("first_dep"),
            F.max("sched_dep").alias("last_dep"),
            F.count("*").alias("n_rows"),
            F.count_if("cancelled").alias("n_cancelled"),
        )
    )
    table = KeyedTable(destination.path, ["origin", "month"], F.col("month"))

    def upsert_episodes(updates: DataFrame) -> None:
        slots_df = updates = updates.withColumn("month", month_shard("slot"))
        if existing_df := table.rows_of(updates):
            existing_slots_df = existing_df.select(*table.keys, F.inline("slots"))
            slots_df = updates.unionByName(
                existing_slots_df.join(updates, ["origin", "slot"], "left_anti")
            )
        slots_agg = F.collect_list(
            F.struct(slot_stats_df.drop("origin").columns)
        ).alias("slots")
        with scratch(updates.sparkSession, "episodes") as scratch_dir:
            table.upsert(
                scratch_dir.store(
                    _merge_intervals(slots_df, table.keys, max_gap, slots_agg)
                )
            )

    return foreach_update(slot_stats_df, destination, upsert_episodes)


def read_disruptions(
    spark: SparkSession, path: str, max_gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Read the episodes written by :func:`track_disruptions`. ``max_gap`` must match the value used there."""
    return _merge_intervals(read_keyed_table(spark, path), ["origin"], max_gap)


def _merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge consecutive intervals in each group that are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_dep")
    is_within_gap = F.col("first_dep") - F.lag("last_dep").over(window) <= max_gap
    return (
        intervals_df.withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("episode", F.sum("opens").over(window))
        .groupBy(*keys, "episode")
        .agg(
            F.min("first_dep").alias("first_dep"),
            F.max("last_dep").alias("last_dep"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_cancelled").alias("n_cancelled"),
            *extra_aggs,
        )
        .drop("episode")
    )
