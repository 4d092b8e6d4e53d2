"""Delay propagation and taxiway congestion metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null
from tierlake.functions.times import MINUTE
from tierlake.marts.punctuality import LATE_THRESHOLD_MINUTES
from tierlake.operators.sequences import collapse_runs, daily_overlap_peaks


def delay_chains(
    flights: DataFrame, max_gap: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Find each aircraft's chains of consecutive legs with a propagated delay, and sum the propagated minutes.

    Records are deduplicated to one leg per aircraft and scheduled departure, taking the maximum of each column.
    A leg inherits a delay if it departs late from the airport where the previous leg arrived late, and was
    scheduled to depart at most ``max_gap`` after that leg.
    """
    legs = (
        flights.where(~F.col("cancelled").eqNullSafe(True))
        .where(all_not_null("tail_num", "sched_dep"))
        .groupBy("tail_num", "sched_dep")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("origin", "dest", "dep_delay", "arr_delay")
            ]
        )
    )

    def inherits_delay(prev_leg: Column, leg: Column) -> Column:
        return (
            (prev_leg["arr_delay"] >= LATE_THRESHOLD_MINUTES)
            & (leg["dep_delay"] >= LATE_THRESHOLD_MINUTES)
            & (leg["origin"] == prev_leg["dest"])
            & (leg["sched_dep"] - prev_leg["sched_dep"] <= max_gap)
        )

    chains = collapse_runs(
        legs,
        "tail_num",
        "sched_dep",
        inherits_delay,
        summed=["dep_delay"],
        min_events=2,
        block=timedelta(weeks=1),
    )
    return chains.select(
        "tail_num",
        F.col("first.sched_dep").alias("first_dep"),
        F.col("first.origin").alias("first_origin"),
        F.col("n_events").alias("n_legs"),
        (F.col("dep_delay") - F.coalesce("first.dep_delay", F.lit(0))).alias(
            "passed_minutes"
        ),
    )


def taxi_peaks(flights: DataFrame) -> DataFrame:
    """Return the peak number of aircraft taxiing out at once and when it first occurred, per origin and UTC day."""
    departure_cols = ("flight_id", "origin", "sched_dep", "dep_delay", "taxi_out")
    off_gate = F.col("sched_dep") + F.col("dep_delay") * MINUTE
    taxi_intervals = (
        flights.where(all_not_null(*departure_cols) & (F.col("taxi_out") > 0))
        .select(*departure_cols)
        .distinct()
        .select(
            "origin",
            off_gate.alias("off_gate"),
            (off_gate + F.col("taxi_out") * MINUTE).alias("take_off"),
        )
    )
    peaks = daily_overlap_peaks(taxi_intervals, "origin", "off_gate", "take_off")
    return peaks.withColumnsRenamed(
        {"day": "dep_date", "n_starts": "n_departures", "peak": "peak_queue"}
    )
