"""Graph analytics on the airport route network."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null
from tierlake.operators.graph import earliest_arrivals, hop_counts, page_rank
from tierlake.sources.workspace import ScratchDir

MIN_TRANSFER = timedelta(minutes=45)


def frequent_routes(flights: DataFrame, min_share: float) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all flights, with their ``n_flights``.

    Routes have low cardinality, so exact counts with partial aggregation are as cheap as a sketch.
    """
    routes = (
        flights.where(all_not_null("origin", "dest"))
        .groupBy("origin", "dest")
        .agg(F.count("*").alias("n_flights"))
    )
    return routes.where(
        F.col("n_flights") / routes.select(F.sum("n_flights")).scalar() >= min_share
    )


def airport_importance(
    flights: DataFrame, scratch_dir: ScratchDir, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``airport``, weighting routes by flight count."""
    routes = (
        _flight_edges(flights).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    return page_rank(routes, scratch_dir, iterations).withColumnRenamed(
        "node", "airport"
    )


def fewest_legs_by_year(flights: DataFrame, scratch_dir: ScratchDir) -> DataFrame:
    """Compute the minimum number of legs from each airport to every other reachable airport, per year."""
    routes = (
        _flight_edges(flights)
        .where(F.col("fl_date").isNotNull())
        .withColumn("fl_year", F.year("fl_date"))
    )
    paths = hop_counts(routes, scratch_dir, by=["fl_year"])
    return paths.withColumnsRenamed({"src": "origin", "dst": "dest", "hops": "n_legs"})


def earliest_arrivals_from(
    flights: DataFrame,
    scratch_dir: ScratchDir,
    airport: str,
    not_before: datetime,
    min_transfer: timedelta = MIN_TRANSFER,
) -> DataFrame:
    """Compute the earliest scheduled arrival from ``airport`` at every other airport, with any number of connections."""
    timetable = _flight_edges(flights).withColumnsRenamed(
        {"sched_dep": "departure", "sched_arr": "arrival"}
    )
    arrivals = earliest_arrivals(
        timetable.where("arrival > departure"),
        scratch_dir,
        airport,
        not_before,
        min_transfer,
    )
    return arrivals.withColumnsRenamed({"node": "airport", "arrival": "arrival_at"})


def _flight_edges(flights: DataFrame) -> DataFrame:
    """Return non-cancelled flights between two different airports as edges from ``src`` to ``dst``."""
    origin, dest = F.col("origin"), F.col("dest")
    valid_flights = flights.where(
        (origin != dest)
        & (origin != "")
        & (dest != "")
        & ~F.col("cancelled").eqNullSafe(True)
    )
    return valid_flights.withColumnsRenamed({"origin": "src", "dest": "dst"})
