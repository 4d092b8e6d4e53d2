"""On-time performance by airport, carrier and route. Codes are not normalized, and duplicate records are counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null
from tierlake.operators.distributions import exact_percentiles
from tierlake.operators.ranking import top_per_group

# A flight is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

# Listed in tie-breaking order.
DELAY_CAUSES = ("carrier", "weather", "traffic", "late_aircraft")


def daily_performance(flights: DataFrame) -> DataFrame:
    """Aggregate departures, cancellations, diversions and delays per origin and day."""
    n_late = F.count_if(F.col("arr_delay") >= LATE_THRESHOLD_MINUTES)
    return flights.groupBy("origin", "fl_date").agg(
        F.count("*").alias("n_flights"),
        F.count_if("cancelled").alias("n_cancelled"),
        F.count_if("diverted").alias("n_diverted"),
        n_late.alias("n_late"),
        F.try_divide(n_late, F.count("arr_delay")).alias("late_share"),
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.max("dep_delay").alias("max_dep_delay"),
    )


def carrier_ranking(flights: DataFrame) -> DataFrame:
    """Rank carriers by monthly on-time arrival rate. Cancelled flights are not on time, and ties share a rank."""
    is_on_time = (F.col("arr_delay") < LATE_THRESHOLD_MINUTES) & ~F.col(
        "cancelled"
    ).eqNullSafe(True)
    return (
        flights.where(F.col("fl_date").isNotNull() & (F.col("carrier") != ""))
        .groupBy(F.trunc("fl_date", "month").alias("month_start"), "carrier")
        .agg(F.count("*").alias("n_flights"), F.count_if(is_on_time).alias("n_on_time"))
        .withColumn("on_time_share", F.col("n_on_time") / F.col("n_flights"))
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy("month_start").orderBy(F.desc("on_time_share"))
            ),
        )
    )


def route_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles per route."""
    valid_flights = flights.where(all_not_null("origin", "dest"))
    return exact_percentiles(
        valid_flights, ["origin", "dest"], "arr_delay", percentiles
    ).withColumnRenamed("n_rows", "n_flights")


def cause_rollup(flights: DataFrame) -> DataFrame:
    """Sum delay minutes by cause and find the main cause per carrier and origin, per carrier, per origin and overall.

    Flights are pre-aggregated by carrier and origin, so only those aggregates are expanded to the four grains.
    """
    measures = ["n_flights", *[f"{cause}_minutes" for cause in DELAY_CAUSES]]
    carrier_origin_totals = flights.groupBy("carrier", "origin").agg(
        F.count("*").alias("n_flights"),
        *[F.sum(f"{cause}_delay").alias(f"{cause}_minutes") for cause in DELAY_CAUSES],
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    grain = F.when(F.grouping("origin") == 1, "carrier").when(
        F.grouping("carrier") == 1, "origin"
    )
    grouped = carrier_origin_totals.groupingSets(
        [["carrier", "origin"], ["carrier"], ["origin"]], "carrier", "origin"
    )
    subtotals = grouped.agg(grain.otherwise("carrier_origin").alias("grain"), *sums)
    # Compute the grand total separately: an empty grouping set would return no row for empty input.
    grand_total = carrier_origin_totals.agg(F.lit("total").alias("grain"), *sums)
    max_minutes = F.greatest(*measures[1:])
    main_cause = F.coalesce(
        *[
            F.when(F.col(f"{cause}_minutes") == max_minutes, cause)
            for cause in DELAY_CAUSES
        ]
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain",
        "carrier",
        "origin",
        *measures,
        F.when(max_minutes > 0, main_cause).alias("main_cause"),
    )


def routes_year_over_year(flights: DataFrame, year: int) -> DataFrame:
    """Compare each route's flight count and mean arrival delay with the prior year, and flag opened and dropped routes."""
    years = (year - 1, year)
    flight_year = F.year("fl_date")
    status = (
        F.when(F.col(f"n_{year - 1}") == 0, "opened")
        .when(F.col(f"n_{year}") == 0, "dropped")
        .otherwise("kept")
    )
    return (
        flights.where(all_not_null("origin", "dest"))
        .where(F.col("fl_date").between(f"{year - 1:04d}-01-01", f"{year:04d}-12-31"))
        .groupBy("origin", "dest")
        .agg(
            *[F.count_if(flight_year == y).alias(f"n_{y}") for y in years],
            *[
                F.avg(F.when(flight_year == y, F.col("arr_delay"))).alias(
                    f"mean_delay_{y}"
                )
                for y in years
            ],
        )
        .withColumn("status", status)
    )


def rolling_delay(
    flights: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each origin's mean departure delay over trailing calendar-day windows, using daily aggregates."""
    daily_totals = (
        flights.where(all_not_null("origin", "fl_date", "dep_delay"))
        .groupBy("origin", "fl_date")
        .agg(F.count("*").alias("n"), F.sum("dep_delay").alias("minutes"))
        .withColumn("day_number", F.unix_date("fl_date"))
    )
    metrics = []
    for days in window_days:
        window = (
            Window.partitionBy("origin").orderBy("day_number").rangeBetween(1 - days, 0)
        )
        n_flights = F.sum("n").over(window)
        metrics += [
            n_flights.alias(f"n_{days}d"),
            (F.sum("minutes").over(window) / n_flights).alias(f"mean_{days}d"),
        ]
    return daily_totals.select("origin", "fl_date", *metrics)


def worst_delays(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most delayed departures per origin. Each flight is ranked once, by its maximum delay."""
    flight_delays = (
        flights.where(all_not_null("origin", "flight_id", "dep_delay"))
        .groupBy("origin", "flight_id")
        .agg(F.max("dep_delay").alias("dep_delay"))
    )
    ranked = top_per_group(
        flight_delays, ["origin"], [F.desc("dep_delay"), F.asc("flight_id")], top_n
    )
    return ranked.select("origin", "place", "flight_id", "dep_delay")
