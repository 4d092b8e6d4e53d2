"""Event sequence analysis that avoids sorting all of a key's events in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null
from tierlake.functions.times import floor_timestamp

ContinuationPredicate = Callable[[Column, Column], Column]


def collapse_runs(
    events: DataFrame,
    key_col: str,
    time_col: str,
    continues: ContinuationPredicate,
    summed: Sequence[str] = (),
    min_events: int = 1,
    block: timedelta = timedelta(days=1),
) -> DataFrame:
    """Collapse each key's events into runs of consecutive events that satisfy ``continues`` (gaps and islands).

    ``time_col`` must be unique within a key. ``continues`` receives the previous and current events as structs;
    a null result is treated as false. Each output row has the key, the run's ``first`` and ``last`` events,
    ``n_events``, the totals of the ``summed`` columns, and ``next_start``, the start time of the key's next run.

    Runs are first computed within time blocks. Only a block's first and last runs can cross its boundaries,
    so only those are merged per key. This keeps even a heavily skewed key from becoming a bottleneck.
    """
    event = F.struct(
        time_col, *[name for name in events.columns if name not in (key_col, time_col)]
    )
    single_event_runs = events.select(
        key_col,
        floor_timestamp(F.col(time_col), block).alias("block"),
        event.alias("first"),
        event.alias("last"),
        F.lit(None).cast(events.schema[time_col].dataType).alias("next_start"),
        F.lit(1).alias("n_events"),
        *summed,
    )
    has_min_events = F.col("n_events") >= min_events
    is_boundary_run = (F.col("run") == 1) | F.col("next_start").isNull()
    block_runs = (
        _merge_partial_runs(single_event_runs, key_col, time_col, continues, summed)
        .where(is_boundary_run | has_min_events)
        .withColumn("block", F.when(~is_boundary_run, F.col("block")))
    )
    return (
        _merge_partial_runs(block_runs, key_col, time_col, continues, summed)
        .where(has_min_events)
        .drop("block", "run")
    )


def date_gaps(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Find missing date ranges between each key's first and last dates, deduplicating dates before the window."""
    distinct_dates = (
        df.where(all_not_null(key_col, date_col)).select(key_col, date_col).distinct()
    )
    next_date = F.lead(date_col).over(Window.partitionBy(key_col).orderBy(date_col))
    return distinct_dates.select(
        key_col,
        F.date_add(date_col, 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.date_diff(next_date, date_col) - 1).alias("n_days"),
    ).where(F.col("n_days") > 0)


def daily_overlap_peaks(
    intervals: DataFrame, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute peak interval concurrency per key and ``day``, measured at interval starts.

    Return ``n_starts``, the ``peak`` concurrency and ``peak_at``, the time the peak was first reached.
    Intervals are half-open: ``[start, end)``. To avoid a self-join, this takes a running sum of starts minus
    ends within each day, then adds the intervals still open from earlier days.
    """
    endpoints = F.array(
        F.struct(F.col(start_col).alias("at"), F.lit(1).alias("step")),
        F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.select(key_col, F.inline(endpoints))
        .groupBy(key_col, "at")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("n_starts")
        )
        .withColumn("day", F.col("at").cast("date"))
    )
    day_window = Window.partitionBy(key_col, "day")
    daily_stats = (
        deltas.withColumn(
            "level",
            F.when(F.col("n_starts") > 0, F.sum("step").over(day_window.orderBy("at"))),
        )
        .withColumn("is_peak", F.col("level") == F.max("level").over(day_window))
        .groupBy(key_col, "day")
        .agg(
            F.sum("step").alias("step"),
            F.sum("n_starts").alias("n_starts"),
            F.max("level").alias("level"),
            F.min(F.when(F.col("is_peak"), F.col("at"))).alias("peak_at"),
        )
    )
    carryover = F.sum("step").over(Window.partitionBy(key_col).orderBy("day")) - F.col(
        "step"
    )
    peaks = daily_stats.select(
        key_col,
        "day",
        "n_starts",
        (F.col("level") + carryover).alias("peak"),
        "peak_at",
    )
    return peaks.where(F.col("n_starts") > 0)


def _merge_partial_runs(
    partial_runs: DataFrame,
    key_col: str,
    time_col: str,
    continues: ContinuationPredicate,
    summed: Sequence[str],
) -> DataFrame:
    """Merge consecutive partial runs per key and block. A run with ``next_start`` set is closed and not extended."""
    start_time = F.col("first")[time_col]
    block_window = Window.partitionBy(key_col, "block").orderBy("begins")
    follows_open_run = (
        F.col("previous").isNotNull() & F.lag("next_start").over(block_window).isNull()
    )
    extends_run = follows_open_run & continues(F.col("previous"), F.col("first"))
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partial_runs.withColumn("begins", start_time)
        .withColumn("previous", F.lag("last").over(block_window))
        .withColumns(
            {
                "opens_run": F.when(extends_run, 0).otherwise(1),
                "next_start": F.coalesce(
                    "next_start", F.lead("begins").over(block_window)
                ),
            }
        )
        .withColumn("run", F.sum("opens_run").over(cumulative_window))
        .groupBy(key_col, "block", "run")
        .agg(
            F.min_by("first", "begins").alias("first"),
            F.max_by("last", "begins").alias("last"),
            F.max_by("next_start", "begins").alias("next_start"),
            *[F.sum(name).alias(name) for name in ("n_events", *summed)],
        )
    )
