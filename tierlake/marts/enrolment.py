"""Student retention, transfers and new enrolments per school."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null


def school_flows(enrolments: DataFrame) -> DataFrame:
    """Count distinct students per school and year, broken down by their enrolment in the previous year.

    Students attended the same school (``n_stayed``), only other schools (``n_transferred``) or none (``n_new``).
    Records are deduplicated by student, school and year before the join.
    Both sides of the join scale with the number of students, so neither should be broadcast.
    """
    keys = ["student_id", "school_code", "school_year"]
    year = F.col("school_year").cast("bigint")
    distinct_enrolments = (
        enrolments.where(all_not_null(*keys))
        .groupBy("student_id", "school_code")
        .agg(F.collect_set("school_year").alias("years"))
        .withColumn("school_year", F.explode("years"))
        .select(
            *keys,
            year.alias("year"),
            F.array_contains("years", year - 1).alias("stayed"),
        )
    )
    next_year = (F.col("year") + 1).alias("year")
    prior_year_students = distinct_enrolments.select(
        "student_id", next_year, F.lit(True).alias("known")
    ).distinct()
    was_enrolled = F.col("known").isNotNull()
    return (
        distinct_enrolments.join(
            prior_year_students.hint("merge"), ["student_id", "year"], "left"
        )
        .groupBy("school_code", "school_year")
        .agg(
            F.count("*").alias("n_students"),
            F.count_if("stayed").alias("n_stayed"),
            F.count_if(was_enrolled & ~F.col("stayed")).alias("n_transferred"),
            F.count_if(~was_enrolled).alias("n_new"),
        )
    )
