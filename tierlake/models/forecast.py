"""Forecast daily flight volume per origin.

A forecast is the product of three factors, each estimated at its most reliable grain: the recent network-wide
level, adjusted by last year's seasonal change; the network's weekly seasonality; and the origin's traffic share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierlake.sources.workspace import ScratchDir

# Window lengths in days. All are whole weeks so that weekdays are weighted equally.
_WEEK_DAYS = 7
_LEVEL_WINDOW_DAYS = 4 * _WEEK_DAYS
_SHARE_WINDOW_DAYS = 12 * _WEEK_DAYS
_YEAR_DAYS = 52 * _WEEK_DAYS

# Shift an origin's baseline share towards last week's when they differ by more than this many standard deviations.
_SHARE_CHANGE_THRESHOLD = 3


def forecast_volumes(
    flights: DataFrame, scratch_dir: ScratchDir, cutoff_date: date, days: int = 28
) -> DataFrame:
    """Return ``forecast`` and ``n_actual`` for each origin seen by ``cutoff_date`` on each of the next ``days`` days.

    The forecast uses only flights on or before ``cutoff_date``; later flights only count towards ``n_actual``.
    """
    end_date = cutoff_date + timedelta(days=days)
    flight_counts = (
        flights.where(F.col("origin").isNotNull() & (F.col("fl_date") <= end_date))
        .groupBy("origin", "fl_date")
        .agg(F.count("*").alias("n"))
        .withColumn("age", F.date_diff(F.lit(cutoff_date), "fl_date"))
    )
    daily_counts, network_stats = scratch_dir.store_measured(
        flight_counts, _network_totals(days)
    )

    shares = (
        daily_counts.where(F.col("age") >= 0)
        .groupBy("origin")
        .agg(
            _estimate_origin_share(
                _count_flights_in_window(0, _WEEK_DAYS),
                _count_flights_in_window(0, _SHARE_WINDOW_DAYS),
                network_stats,
            ).alias("share")
        )
    )
    return (
        shares.select(
            "*",
            F.posexplode(F.lit(_forecast_network_volume(network_stats, days))).alias(
                "ahead", "network"
            ),
        )
        .withColumn("fl_date", F.date_add(F.lit(cutoff_date), F.col("ahead") + 1))
        .join(daily_counts.where(F.col("age") < 0), ["origin", "fl_date"], "left")
        .select(
            "origin",
            "fl_date",
            F.coalesce("n", F.lit(0)).alias("n_actual"),
            (F.col("share") * F.col("network")).alias("forecast"),
        )
    )


def _count_flights_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))


def _count_flights_in_window(lag_days: int, window_days: int) -> Column:
    """Count flights in a window of ``window_days`` days that ends ``lag_days`` days before the cutoff date."""
    return _count_flights_where(
        F.col("age").between(lag_days, lag_days + window_days - 1)
    )


def _mean_daily_flights(lag_days: int, window_days: int) -> Column:
    """Return a window's mean daily flights, or null if empty. Days with no flights at all are skipped as missing data."""
    observed_days = F.collect_set(
        F.when(F.col("age").between(lag_days, lag_days + window_days - 1), F.col("age"))
    )
    return F.try_divide(
        _count_flights_in_window(lag_days, window_days), F.size(observed_days)
    )


def _network_totals(days: int) -> Column:
    age, horizon = F.col("age"), min(days, _YEAR_DAYS)
    weekday_totals = [
        _count_flights_where(
            age.between(0, _YEAR_DAYS - 1) & (F.pmod(age, _WEEK_DAYS) == lag)
        )
        for lag in range(_WEEK_DAYS)
    ]
    return F.struct(
        F.greatest(F.max(age) + 1, F.lit(1)).alias("days_known"),
        _count_flights_in_window(0, _WEEK_DAYS).alias("last_week"),
        _count_flights_in_window(0, _SHARE_WINDOW_DAYS).alias("share_span"),
        _count_flights_in_window(0, _LEVEL_WINDOW_DAYS).alias("level_span"),
        _mean_daily_flights(_YEAR_DAYS, _LEVEL_WINDOW_DAYS).alias("level_a_year_ago"),
        _mean_daily_flights(_YEAR_DAYS - horizon, horizon).alias("level_that_followed"),
        F.array(*weekday_totals).alias("by_weekday"),
    )


def _forecast_network_volume(network_stats: Row, days: int) -> list[float]:
    """Forecast the total flight count across all origins for each day of the horizon."""
    level = network_stats.level_span / min(network_stats.days_known, _LEVEL_WINDOW_DAYS)
    if network_stats.level_a_year_ago and network_stats.level_that_followed:
        level *= network_stats.level_that_followed / network_stats.level_a_year_ago
    weekday_factors = [1.0] * _WEEK_DAYS
    if network_stats.days_known >= _WEEK_DAYS and any(network_stats.by_weekday):
        history_days = min(network_stats.days_known, _YEAR_DAYS)
        weekday_means = [
            total / len(range(lag, history_days, _WEEK_DAYS))
            for lag, total in enumerate(network_stats.by_weekday)
        ]
        weekday_factors = [
            mean * _WEEK_DAYS / sum(weekday_means) for mean in weekday_means
        ]
    return [
        level * weekday_factors[-days_ahead % _WEEK_DAYS]
        for days_ahead in range(1, days + 1)
    ]


def _estimate_origin_share(
    last_week_count: Column, baseline_count: Column, network_stats: Row
) -> Column:
    """Estimate an origin's traffic share, using its baseline unless last week shows an opening, closure or level shift."""
    baseline_share = baseline_count / max(network_stats.share_span, 1)
    if not network_stats.last_week:
        return baseline_share
    expected_count = baseline_share * network_stats.last_week
    squared_z_score = F.pow(last_week_count - expected_count, 2) / (expected_count + 1)
    recent_weight = F.when(
        squared_z_score > _SHARE_CHANGE_THRESHOLD**2,
        1 - _SHARE_CHANGE_THRESHOLD**2 / squared_z_score,
    ).otherwise(0.0)
    return (
        1 - recent_weight
    ) * baseline_share + recent_weight * last_week_count / network_stats.last_week
