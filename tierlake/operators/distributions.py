"""Histograms, percentiles, correlations and drift for numeric columns.

The exact statistics first count rows per value. Their window functions then run over a column's distinct values,
such as a few thousand distinct delays in minutes, instead of over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import column, row_per_column, unpivot_columns
from tierlake.functions.fitting import is_finite
from tierlake.operators.profile import value_counts


def histograms(df: DataFrame, columns: Sequence[str], bin_width: int) -> DataFrame:
    """Count rows per bin for integer columns, with the cumulative share of values up to and including each bin."""
    values = {name: column(name).cast("bigint") for name in columns}
    binned_df = df.select(
        *[
            (value - F.pmod(value, bin_width)).alias(name)
            for name, value in values.items()
        ]
    )
    window = Window.partitionBy("column_name")
    cumulative_share = F.sum("n_rows").over(window.orderBy("value")) / F.sum(
        "n_rows"
    ).over(window)
    return value_counts(binned_df, columns).select(
        "column_name",
        F.col("value").alias("bin_start"),
        "n_rows",
        cumulative_share.alias("cumulative_share"),
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_rows`` and the exact nearest-rank percentiles for each group, ignoring null values."""
    keys = [column(name) for name in by]
    value = column(value_col)
    window = Window.partitionBy(*keys)
    cumulative_counts = (
        df.where(value.isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_n"))
        .withColumns(
            {
                "_up_to": F.sum("_n").over(window.orderBy(value)),
                "_all": F.sum("_n").over(window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, value)
        ).alias(f"p{percent}")

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), *map(percentile, percentiles)
    )


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles for columns of any cardinality, with a relative rank error of about ``1 / accuracy``."""
    probabilities = [percent / 100 for percent in percentiles]
    agg_exprs = {
        name: [
            F.count(column(name)).alias("n_values"),
            F.percentile_approx(column(name), probabilities, accuracy).alias(
                "estimates"
            ),
        ]
        for name in columns
    }
    return (
        df.agg(row_per_column(agg_exprs))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .select(
            "column_name",
            "pct",
            "n_values",
            F.get("estimates", "position").alias("estimate"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows in which both values are finite."""
    pairs = list(combinations(sorted(columns), 2))
    numeric_df = df.select(*[column(name).cast("double") for name in columns])
    # Add an all-null row so that every pair appears in the output, even for an empty table.
    numeric_df = numeric_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    values = F.array(
        *[F.struct(column(a).alias("x"), column(b).alias("y")) for a, b in pairs]
    )
    both_finite = is_finite(F.col("values.x")) & is_finite(F.col("values.y"))
    # Floating-point error can give a constant column a tiny variance, so detect constants by comparing min and max.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        numeric_df.select(F.posexplode(values).alias("pair", "values"))
        .select(
            "pair",
            F.when(both_finite, F.col("values.x")).alias("x"),
            F.when(both_finite, F.col("values.y")).alias("y"),
        )
        .groupBy("pair")
        .agg(
            F.count("x").alias("n_rows"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .select(
            F.get(F.lit([a for a, _ in pairs]), "pair").alias("column_a"),
            F.get(F.lit([b for _, b in pairs]), "pair").alias("column_b"),
            "n_rows",
            "correlation",
        )
    )


def period_drift(df: DataFrame, period_col: str, columns: Sequence[str]) -> DataFrame:
    """Compare each numbered period with the previous one by count, mean and Kolmogorov-Smirnov distance.

    Each value count is emitted for both its own period and the next, which avoids a self-join.
    """
    values = df.select(
        column(period_col).cast("bigint").alias("own"), unpivot_columns(columns)
    )
    counts = values.groupBy("own", "column_name", "value").count()
    value = F.col("value")
    is_current = F.col("age") == 0
    weight = F.when(value.isNotNull(), F.col("count")).otherwise(0)
    period_counts = counts.select("*", F.explode(F.lit([0, 1])).alias("age")).select(
        (F.col("own") + F.col("age")).alias("period"),
        "column_name",
        "value",
        "age",
        F.when(is_current, weight).otherwise(0).alias("current"),
        F.when(~is_current, weight).otherwise(0).alias("previous"),
    )
    window = Window.partitionBy("period", "column_name")

    def empirical_cdf(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(window.orderBy(value)), F.sum(count_col).over(window)
        )

    def weighted_mean(count_col: str) -> Column:
        return F.try_divide(
            F.sum(
                F.when(F.col(count_col) > 0, value.cast("double") * F.col(count_col))
            ),
            F.sum(count_col),
        )

    return (
        period_counts.withColumn(
            "gap", F.abs(empirical_cdf("current") - empirical_cdf("previous"))
        )
        .groupBy("period", "column_name")
        .agg(
            F.sum("current").alias("n_values"),
            F.sum("previous").alias("n_previous"),
            weighted_mean("current").alias("mean"),
            weighted_mean("previous").alias("previous_mean"),
            F.max("gap").alias("max_gap"),
            (F.min("age") < F.max("age")).alias("has_both"),
        )
        .where("has_both")
        .drop("has_both")
        .withColumn("period", F.col("period").cast(df.schema[period_col].dataType))
        .withColumnRenamed("period", period_col)
    )
