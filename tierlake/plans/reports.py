"""Business reports built from the full flight and enrolment datasets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierlake.marts import network, operations, punctuality
from tierlake.marts.enrichment import enrich_flights
from tierlake.marts.enrolment import school_flows
from tierlake.plans import inputs
from tierlake.plans.inputs import AIRPORT, YEAR
from tierlake.schemas import ENROLMENT_SCHEMA
from tierlake.sources.lines import parse_typed_records
from tierlake.sources.parquet import publish
from tierlake.sources.spreading import repartition_small_input
from tierlake.sources.tables import read_table
from tierlake.sources.workspace import ScratchDir


def flights_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish flights enriched with airport names, carrier name as of the flight date and local departure time."""
    flights_df, *lookup_dfs = (
        read_table(spark, tables_dir, name)
        for name in ("flights", "airports", "carriers")
    )
    return publish(
        enrich_flights(repartition_small_input(flights_df), *lookup_dfs),
        inputs.create_lake(spark).path("gold", "flights_enriched"),
    )


def origin_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish departures, cancellations and delays per origin and day."""
    daily_df = punctuality.daily_performance(inputs.flights(spark, tables_dir))
    return publish(
        daily_df, inputs.create_lake(spark).path("gold", "origin_daily_performance")
    )


def school_enrolment_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish total, returning, transferred and new student counts per school and year."""
    enrolments_df = parse_typed_records(
        read_table(spark, tables_dir, "enrolment_lines"), ENROLMENT_SCHEMA, headed=False
    )
    return publish(
        school_flows(enrolments_df),
        inputs.create_lake(spark).path("gold", "school_enrolment"),
        ["school_year"],
    )


def carrier_monthly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank carriers by on-time rate within each month."""
    return punctuality.carrier_ranking(inputs.flights(spark, tables_dir))


def route_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of arrival delay per route."""
    return punctuality.route_percentiles(inputs.flights(spark, tables_dir))


def delay_cause_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate delay minutes by cause per carrier and origin, with subtotals and a grand total."""
    return punctuality.cause_rollup(inputs.flights(spark, tables_dir))


def route_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each route's flight count and mean arrival delay year over year."""
    return punctuality.routes_year_over_year(inputs.flights(spark, tables_dir), YEAR)


def origin_rolling_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each origin's mean departure delay over trailing 7-day and 28-day windows."""
    return punctuality.rolling_delay(inputs.flights(spark, tables_dir))


def worst_delays_per_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 flights by departure delay for each origin."""
    return punctuality.worst_delays(inputs.flights(spark, tables_dir))


def aircraft_delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace delay propagation across consecutive flights of the same aircraft."""
    return operations.delay_chains(inputs.flights(spark, tables_dir))


def taxi_queue_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the peak number of aircraft taxiing out concurrently per airport and day."""
    return operations.taxi_peaks(inputs.flights(spark, tables_dir))


def approx_frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all flights."""
    routes_df = network.frequent_routes(
        inputs.flights(spark, tables_dir), min_share=0.002
    )
    return routes_df.withColumnRenamed("n_flights", "approx_flights")


def airport_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score airports by weighted PageRank over the route graph."""
    return network.airport_importance(
        inputs.flights(spark, tables_dir), ScratchDir(spark, "airport-rank")
    )


def fewest_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all-pairs shortest path lengths, in flight legs, for each year's route graph."""
    return network.fewest_legs_by_year(
        inputs.flights(spark, tables_dir), ScratchDir(spark, "fewest-legs")
    )


def earliest_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from one small airport, departing on or after January 1."""
    scratch_dir = ScratchDir(spark, "earliest-arrival")
    return network.earliest_arrivals_from(
        inputs.flights(spark, tables_dir), scratch_dir, AIRPORT, datetime(YEAR, 1, 1)
    )
