"""Top-N and latest-row selection for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import column


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    top_n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group in the given order, numbered from 1 in the ``place`` column.

    Each task keeps only its local top rows per group before the shuffle, so a skewed group costs no more than a small
    one. Spark does this automatically up to ``windowGroupLimitThreshold``; above it, groups are first limited per
    input partition.
    """
    keys = [column(name) for name in by]

    def take_top_n(candidates: DataFrame, *partition_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(place, row_number).where(column(place) <= top_n)

    if top_n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_slice", F.spark_partition_id()), *keys, F.col("_slice")
        ).drop("_slice")
    return take_top_n(df, *keys)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    Ties are broken by the highest values in the remaining columns, so the result is independent of input order.
    This uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle and it also
    works on streaming DataFrames. ``count_as`` names an extra column with the number of input rows per key.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    max_row = F.max(F.struct(*map(column, [*order_by, *other_cols])))
    latest_df = df.groupBy(*map(column, keys)).agg(
        max_row.alias("_row"), F.count("*").alias("_count")
    )
    count_cols = [F.col("_count").alias(count_as)] if count_as else []
    return latest_df.select("*", "_row.*").select(*map(column, df.columns), *count_cols)
