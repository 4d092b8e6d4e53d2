"""Scratch directories that are accessible to all executors and survive executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tierlake.sources import files
from tierlake.sources.measuring import observe_aggregate

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet v2 delta-encodes integers, which suits increasing offsets. Hashes do not benefit from dictionary encoding.
_COMPACT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the configured directory for intermediate data. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_dir_uri()


class ScratchDir:
    """A uniquely named scratch directory, located under the shared directory by default.

    These are the only directories the library deletes, and only through the instance that created them. ``compact``
    enables Parquet options tuned for large strings, hashes and offsets.
    """

    def __init__(
        self,
        spark: SparkSession,
        label: str,
        parent: str | None = None,
        compact: bool = False,
    ):
        self._spark = spark
        self._encoding = _COMPACT if compact else {}
        self._tables = 0
        self.path = f"{parent or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame by writing it to Parquet and reading it back.

        This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
        size statistics, so it broadcasts the data only when it is small and otherwise plans a shuffle join
        whose skewed partitions it can split.
        """
        self._tables += 1
        path = f"{self.path}/table-{self._tables}"
        df.write.options(
            **files.parquet_write_options(self._spark, path), **self._encoding
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also return an aggregate observed during the write."""
        observed_df, get_metric = observe_aggregate(df, agg_expr)
        return self.store(observed_df), get_metric()

    def remove(self, relative_path: str = "") -> None:
        """Delete the directory, or only ``relative_path`` within it."""
        fs, hadoop_path = files.locate(self._spark, f"{self.path}/{relative_path}")
        fs.delete(hadoop_path, True)


@contextmanager
def scratch(
    spark: SparkSession, label: str, compact: bool = False
) -> Iterator[ScratchDir]:
    """Yield a scratch directory and delete it on exit."""
    scratch_dir = ScratchDir(spark, label, compact=compact)
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    Use this for steps that materialize their results. Their shuffle files would otherwise accumulate until a driver GC.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


@functools.cache
def _local_dir_uri() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tierlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{Path(temp_dir).as_posix()}"
