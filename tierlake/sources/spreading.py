"""Repartitioning to increase parallelism on inputs that Spark cannot split."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierlake.sources import files

# Below the minimum, a shuffle costs more than it saves; above the maximum, the files already yield enough splits.
_MIN_BYTES = 1 << 20
_MAX_BYTES_PER_CORE = 32 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few moderately sized files across all cores before expensive per-row processing.

    Parquet splits only at row group boundaries, so such an input would otherwise run in one or two tasks. Large
    inputs and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) < n_cores
        and _MIN_BYTES
        < sum(files.size(spark, path) for path in paths)
        < n_cores * _MAX_BYTES_PER_CORE
    ):
        return df.repartition(n_cores)
    return df
