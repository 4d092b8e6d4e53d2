"""Random sampling and sample-based estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import column
from tierlake.operators.ranking import top_per_group

DEFAULT_FRACTION = 0.01

_HASH_BITS = 53


def sample_rows(
    df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Sample each row independently with probability ``fraction``, without replacement.

    If ``key`` is given, sample by a hash of those columns instead. The result is then deterministic regardless
    of partitioning, and rows that share a key are kept or dropped together.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    if not key:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    key_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed or 0), *map(column, key)), 64 - _HASH_BITS
    )
    return df.where(key_hash < round(fraction * 2**_HASH_BITS))


def estimate_rows(
    df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Estimate the row count from a sample. The relative error is about ``1 / sqrt(n_sampled)``."""
    return sample_rows(df, fraction, seed, key).agg(
        F.count("*").alias("n_sampled"),
        F.round(F.count("*") / fraction).cast("bigint").alias("n_estimated"),
    )


def estimate_means(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = None,
) -> DataFrame:
    """Estimate the mean of ``value_col`` and its standard error for each group from a sample."""
    value = column(value_col)
    return (
        sample_rows(df.where(value.isNotNull()), fraction, seed)
        .groupBy(*map(column, group_cols))
        .agg(
            F.count("*").alias("n_sampled"),
            F.avg(value).alias(f"mean_{value_col}"),
            (F.stddev_samp(value) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int | None = None
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows per group. Smaller groups are returned in full."""
    sampled_df = top_per_group(
        df.withColumn("_draw", F.rand(seed)),
        group_cols,
        [F.col("_draw")],
        sample_size,
        place="_place",
    )
    return sampled_df.drop("_draw", "_place")
