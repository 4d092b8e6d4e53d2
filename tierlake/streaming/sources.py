"""Streaming file sources for lake directories. Each file is read once, on arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from tierlake.functions.cells import text_schema
from tierlake.functions.columns import column
from tierlake.sources import files

# By default, a backlog is processed in micro-batches of this many bytes per core.
_BATCH_BYTES_PER_CORE = 1 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    stream_df = (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )
    return stream_df.select(*map(column, schema.names))


def read_csv_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files with headers, reading ``columns`` as strings and adding the source path as ``file_id``.

    A header that differs from ``columns`` in names or order fails the query before that file's batch is written.
    """
    reader = _build_stream_reader(spark, files_per_batch).options(
        header=True, enforceSchema=False
    )
    raw_df = reader.csv(_to_stream_path(spark, path), schema=text_schema(columns))
    return raw_df.withColumn("file_id", F.col("_metadata.file_path"))


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark would ignore a file that arrives with a timestamp more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, as file sources require a directory or glob."""
    if not files.is_file(spark, path):
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
