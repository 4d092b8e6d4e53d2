"""Crash-safe, in-place rewrites of dataset partitions.

An overwrite deletes a partition's old files before the new ones are in place, so a job that fails in between
would lose the only copy of those rows. A rewrite therefore runs in three steps:

1. The new data is staged in a hidden directory inside the dataset.
2. A small plan file is written next to it. Up to this point the dataset is unchanged.
3. Spark overwrites the partitions from the staged rows. This step is idempotent.

A job that finds the plan of an interrupted run replays step 3 before doing anything else. Only one job may
write to a dataset at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.functions.columns import resolve_column_names, quote_identifier
from tierlake.lake import YEAR_COLUMN
from tierlake.session import run_concurrently
from tierlake.sources import files
from tierlake.sources.parquet import (
    is_streaming_sink,
    read_parquet,
    require_unreleased,
    read_stored_schema,
    write_parquet,
)
from tierlake.sources.partitions import Partition, observe_partitions, partition_path
from tierlake.sources.workspace import ScratchDir

log = logging.getLogger(__name__)

_STAGE_LABEL = "_rewrite"
_PLAN_FILE = "plan.json"
# Lets statements that write no files run concurrently on one dataset: each defers cleanup of the shared temporary
# directory to a later statement, and ignores directories that are deleted during file listing.
_CONCURRENT = {
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "ignoreMissingFiles": "true",
}

Arrange = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _OverwriteStep:
    """One step of a rewrite plan: the staged rows and the target dataset whose partitions they replace."""

    staged: str
    schema: dict
    n_rows: int
    target: str
    partition_by: Sequence[str]
    emptied: Sequence[Partition]
    cluster: bool


class RewriteTransaction:
    """A partition rewrite across one or more datasets that is eventually applied in full or not at all.

    ``home`` is the dataset that holds the staged rows. After a failure, its next job completes the commit.
    """

    def __init__(self, spark: SparkSession, home: str):
        self._spark = spark
        self._folder = ScratchDir(
            spark, _STAGE_LABEL, parent=files.qualify_path(spark, home)
        )
        self._plan: list[_OverwriteStep] = []

    def __enter__(self) -> RewriteTransaction:
        return self

    def __exit__(self, *_exc_info) -> None:
        """Delete the staged rows, unless they are needed to recover an interrupted commit."""
        if not files.exists(self._spark, f"{self._folder.path}/{_PLAN_FILE}"):
            self._folder.remove()

    def stage(
        self,
        rows: DataFrame,
        target: str,
        partition_by: Sequence[str],
        affected_partitions: Collection[Partition] = (),
        cluster: bool = True,
    ) -> DataFrame:
        """Stage the full replacement data for a set of partitions, and return the staged rows for validation.

        Every partition in ``rows`` is replaced. Any of ``affected_partitions`` without rows are truncated. Disable
        ``cluster`` to avoid a shuffle if the rows are already clustered by partition.
        """
        staging_path = f"{self._folder.path}/rows-{len(self._plan)}"
        observed_df, get_written_partitions = observe_partitions(rows, partition_by)
        n_rows = write_parquet(observed_df, staging_path)
        step = _OverwriteStep(
            staging_path,
            rows.schema.jsonValue(),
            n_rows,
            target=files.qualify_path(self._spark, target),
            partition_by=resolve_column_names(rows.schema, partition_by),
            emptied=list(set(affected_partitions) - get_written_partitions()),
            cluster=cluster,
        )
        self._plan.append(step)
        return _read_staged_rows(self._spark, step)

    def commit(
        self, arrange: Arrange | None = None, max_file_rows: int | None = None
    ) -> None:
        """Overwrite the targets in staging order. ``arrange`` controls how rows are distributed across tasks."""
        files.write_json(
            self._spark,
            f"{self._folder.path}/{_PLAN_FILE}",
            [asdict(step) for step in self._plan],
        )
        for step in self._plan:
            _overwrite(self._spark, step, arrange, max_file_rows)
        self._folder.remove(_PLAN_FILE)


def rewrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    affected_partitions: Collection[Partition],
    cluster: bool = True,
) -> None:
    """Replace the affected partitions with ``rows``, which may be read from the same dataset."""
    with RewriteTransaction(rows.sparkSession, path) as transaction:
        transaction.stage(rows, path, partition_by, affected_partitions, cluster)
        transaction.commit()


def read_for_rewrite(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset that is about to be rewritten.

    Without a stored schema, partition columns are read as strings so that rows from ``007`` are written back to ``007``.
    """
    if is_streaming_sink(spark, path):
        raise ValueError(
            f"{path} belongs to a stream, whose readers would not see files that it did not write"
        )
    require_unreleased(spark, path)
    recover_interrupted_rewrite(spark, path)
    df = read_parquet(spark, path)
    if read_stored_schema(spark, path) or not (data_files := df.inputFiles()):
        return df
    root_depth = len(PurePosixPath(files.qualify_path(spark, path)).parts)
    partition_dirs = PurePosixPath(unquote(data_files[0])).parts[root_depth:-1]
    partition_columns = {
        unquote(dir_name.split("=")[0])
        for dir_name in partition_dirs
        if "=" in dir_name
    } - {YEAR_COLUMN}
    fields = [
        (
            StructField(field.name, StringType())
            if field.name in partition_columns
            else field
        )
        for field in df.schema
    ]
    return read_parquet(spark, path, StructType(fields)) if partition_columns else df


def recover_interrupted_rewrite(spark: SparkSession, path: str) -> None:
    """Complete any rewrite left unfinished by an interrupted run."""
    for staging_dir in files.list_dirs_containing(
        spark, f"{path}/{_STAGE_LABEL}-*", _PLAN_FILE
    ):
        if not files.is_complete(spark, staging_dir):
            for step in files.read_json(spark, f"{staging_dir}/{_PLAN_FILE}"):
                _overwrite(spark, _OverwriteStep(**step))
            files.mark_finished(spark, staging_dir)
            log.warning(
                "finished the rewrite of a stopped run; %s is no longer needed",
                staging_dir,
            )


def _read_staged_rows(spark: SparkSession, step: _OverwriteStep) -> DataFrame:
    return spark.read.schema(StructType.fromJson(step.schema)).parquet(step.staged)


def _overwrite(
    spark: SparkSession,
    step: _OverwriteStep,
    arrange: Arrange | None = None,
    max_file_rows: int | None = None,
) -> None:
    staged_df = _read_staged_rows(spark, step)
    n_written = write_parquet(
        arrange(staged_df) if arrange else staged_df,
        step.target,
        step.partition_by,
        mode="overwrite_partitions",
        cluster=step.cluster and not arrange,
        max_file_rows=max_file_rows,
    )
    if n_written != step.n_rows:
        raise RuntimeError(
            f"{step.target} got {n_written} of the {step.n_rows} rows staged in {step.staged}"
        )
    stale_partitions = [
        partition
        for partition in step.emptied
        if files.exists(
            spark, partition_path(step.target, step.partition_by, partition)
        )
    ]
    if stale_partitions:
        _overwrite_with_nothing(spark, step, stale_partitions)


def _overwrite_with_nothing(
    spark: SparkSession, step: _OverwriteStep, partitions: Sequence[Partition]
) -> None:
    """Truncate each partition with a static overwrite, since a dynamic overwrite skips partitions that get no rows.

    The statements run concurrently. Spark re-lists the dataset after each one, which on a local disk is faster
    without a Spark job, so they use a separate session where parallel partition discovery can be disabled.
    """
    session = spark.newSession()
    schema = StructType.fromJson(step.schema)
    if files.is_local(spark, step.target):
        session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", 2**31 - 1
        )
    partition_spec = ", ".join(
        f"{quote_identifier(key)} = ?" for key in step.partition_by
    )
    nulls = ", ".join("NULL" for name in schema.names if name not in step.partition_by)
    statement = (
        f"INSERT OVERWRITE target PARTITION ({partition_spec}) SELECT {nulls} LIMIT 0"
    )
    for partition_group, options in (
        (partitions[1:], _CONCURRENT),
        (partitions[:1], {}),
    ):
        session.read.schema(schema).options(**options).parquet(
            step.target
        ).createOrReplaceTempView("target")
        run_concurrently(
            session,
            [
                partial(session.sql, statement, list(partition))
                for partition in partition_group
            ],
            at_once=16,
        )
