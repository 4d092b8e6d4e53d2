"""Enrich flights with airport names, carrier names and local departure times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.text import normalize_code


def enrich_flights(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Add airport names, the carrier name as of the flight date and the local departure time to each flight.

    Join keys ignore case and surrounding spaces. Unknown codes or time zones produce nulls and never drop a
    flight. No join hints are used: Spark broadcasts a lookup table only if it is below the session's broadcast
    threshold, and otherwise shuffles and splits the skewed partitions of hub airports.
    """
    time_zone = F.col("time_zone")
    origins = airports.select(
        F.col("airport_code").alias("origin_code"),
        F.col("airport_name").alias("origin_name"),
        F.col("area").alias("origin_area"),
        F.when(
            F.array_contains(_supported_time_zones(flights.sparkSession), time_zone),
            time_zone,
        ).alias("origin_zone"),
    )
    destinations = airports.select(
        F.col("airport_code").alias("dest_code"),
        F.col("airport_name").alias("dest_name"),
    )
    carrier_history = carriers.select(
        F.col("carrier").alias("carrier_code"),
        "carrier_name",
        "valid_from",
        F.lead("valid_from")
        .over(Window.partitionBy("carrier").orderBy("valid_from"))
        .alias("renamed_on"),
    )
    is_effective = (F.col("fl_date") >= F.col("valid_from")) & ~(
        F.col("fl_date") >= F.col("renamed_on")
    ).eqNullSafe(True)
    return (
        flights.join(origins, normalize_code("origin") == F.col("origin_code"), "left")
        .join(destinations, normalize_code("dest") == F.col("dest_code"), "left")
        .join(
            carrier_history,
            (normalize_code("carrier") == F.col("carrier_code")) & is_effective,
            "left",
        )
        .select(
            *["flight_id", "fl_date", "carrier", "origin", "dest", "arr_delay"],
            *["carrier_name", "origin_name", "origin_area", "dest_name"],
            F.convert_timezone(F.lit("UTC"), F.col("origin_zone"), "sched_dep").alias(
                "local_dep"
            ),
        )
    )


def _supported_time_zones(spark: SparkSession) -> Column:
    """Return an array of the time zone IDs that Spark's JVM supports. Converting to any other would fail the job."""
    join = spark._jvm.java.lang.String.join
    zone_id = spark._jvm.java.time.ZoneId
    joined_ids = [
        join(",", ids)
        for ids in (zone_id.getAvailableZoneIds(), zone_id.SHORT_IDS.keySet())
    ]
    return F.split(F.lit(",".join(joined_ids)), ",")
