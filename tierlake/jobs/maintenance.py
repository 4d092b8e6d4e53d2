"""In-place maintenance jobs for partitioned gold datasets.

Each job rewrites only the affected partitions, and can be interrupted at any point and rerun without losing
or duplicating rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.columns import column
from tierlake.lake import Lake
from tierlake.operators.changes import (
    ChangeFeed,
    get_latest_changes,
    apply_updates_and_deletes,
)
from tierlake.sources.parquet import read_parquet, read_stored_schema, write_parquet
from tierlake.sources.partitions import (
    Partition,
    partition_filter,
    observe_partitions,
    partition_values,
    collect_partitions,
)
from tierlake.sources.rewrite import (
    RewriteTransaction,
    recover_interrupted_rewrite,
    read_for_rewrite,
    rewrite_partitions,
)
from tierlake.sources.workspace import scratch

# Rows are assigned to files by hash, so target a size below the limit to allow for uneven distribution.
_TARGET_FILL_RATIO = 0.8

_ARCHIVE_RUN = "archive_run"


def replace_partitions(
    df: DataFrame, lake: Lake, dataset: str, partition_by: Sequence[str]
) -> set[Partition]:
    """Overwrite or create only the partitions present in ``df``, and return the partitions written."""
    gold_path = lake.path("gold", dataset)
    recover_interrupted_rewrite(df.sparkSession, gold_path)
    observed_df, get_written_partitions = observe_partitions(df, partition_by)
    n_rows = write_parquet(
        observed_df, gold_path, partition_by, mode="overwrite_partitions"
    )
    # Spark prunes an empty shuffle from the plan, along with the observation below it.
    return get_written_partitions() if n_rows else set()


def merge_changes(
    changes: DataFrame,
    feed: ChangeFeed,
    lake: Lake,
    dataset: str,
    partition_by: Sequence[str],
) -> None:
    """Merge the latest insert, update or delete for each key into gold.

    A row whose partition key changes moves to its new partition. A key-only scan finds the partitions that
    contain changed keys; only those and the partitions that receive rows are read in full.
    """
    spark = changes.sparkSession
    path = lake.path("gold", dataset)
    gold_df = read_for_rewrite(spark, path)

    def align_schema(df: DataFrame) -> DataFrame:
        """Align ``df`` with the gold schema, filling missing columns with nulls."""
        return gold_df.limit(0).unionByName(df, allowMissingColumns=True)

    with scratch(spark, "merge") as scratch_dir:
        latest_df = scratch_dir.store(get_latest_changes(changes, feed))
        old_key_partitions = scratch_dir.store(
            gold_df.select(feed.key, *partition_by)
            .join(latest_df, feed.key, "left_semi")
            .distinct()
        )
        unmatched_df = latest_df.where(~feed.is_delete).join(
            old_key_partitions, feed.key, "left_anti"
        )
        inserts_df = align_schema(unmatched_df.select(feed.key, *feed.values))
        new_key_partitions = (
            apply_updates_and_deletes(align_schema(old_key_partitions), latest_df, feed)
            .union(inserts_df)
            .select(*old_key_partitions.columns)
        )
        if affected := collect_partitions(
            old_key_partitions.union(new_key_partitions), partition_by
        ):
            updated_df = apply_updates_and_deletes(
                gold_df.where(partition_filter(partition_by, affected)), latest_df, feed
            )
            rewrite_partitions(
                updated_df.union(inserts_df), path, partition_by, affected
            )


def archive_before(
    spark: SparkSession,
    lake: Lake,
    dataset: str,
    partition_by: Sequence[str],
    date_col: str,
    cutoff: date,
) -> None:
    """Move rows whose ``date_col`` is before the cutoff to the dataset's archive. Rows with a null date are kept.

    Each run writes one new archive partition before removing the rows from gold.
    """
    path = lake.path("gold", dataset)
    gold_df = read_for_rewrite(spark, path)
    is_expired = column(date_col) < cutoff
    affected = collect_partitions(gold_df.where(is_expired), partition_by)
    if not affected:
        return
    df = gold_df.where(partition_filter(partition_by, affected))
    archived_df = df.where(is_expired).withColumn(
        _ARCHIVE_RUN, F.lit(f"before-{cutoff}-{uuid.uuid4().hex}")
    )
    with RewriteTransaction(spark, path) as rewrite:
        rewrite.stage(
            archived_df, _archive_path(lake, dataset), [_ARCHIVE_RUN], cluster=False
        )
        rewrite.stage(
            df.where(column(date_col).isNull() | ~is_expired),
            path,
            partition_by,
            affected,
            cluster=False,
        )
        rewrite.commit()


def read_archive(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Read all rows that :func:`archive_before` has archived from the dataset."""
    if read_stored_schema(spark, _archive_path(lake, dataset)) is None:
        return read_parquet(spark, lake.path("gold", dataset)).limit(0)
    return read_parquet(spark, _archive_path(lake, dataset)).drop(_ARCHIVE_RUN)


def compact(
    spark: SparkSession,
    lake: Lake,
    dataset: str,
    partition_by: Sequence[str],
    max_file_rows: int,
) -> int:
    """Compact partitions with too many files or an oversized file, and return the number of partitions rewritten.

    Each partition is written to as few files as ``max_file_rows`` and the target fill ratio allow, and large
    partitions are split across tasks. Existing files are replaced only if every partition's row count matches.
    """
    path = lake.path("gold", dataset)
    gold_df = read_for_rewrite(spark, path)
    with scratch(spark, "compaction") as scratch_dir, RewriteTransaction(
        spark, path
    ) as rewrite:
        plan_df = scratch_dir.store(
            _find_partitions_to_compact(gold_df, partition_by, max_file_rows)
        )
        row_counts = _collect_partition_counts(plan_df.select("_partition", "n_rows"))
        if not row_counts:
            return 0
        staged_df = rewrite.stage(
            gold_df.where(partition_filter(partition_by, row_counts)),
            path,
            partition_by,
        )
        if (
            _collect_partition_counts(
                staged_df.groupBy(partition_values(partition_by)).count()
            )
            != row_counts
        ):
            raise RuntimeError(
                f"the row counts of {path} changed during compaction; it was left as it is"
            )
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            sum(row_counts.values()) // max_file_rows,
        )
        rewrite.commit(
            lambda df: _repartition_for_compaction(df, partition_by, plan_df, n_tasks),
            max_file_rows,
        )
    return len(row_counts)


def get_partition_file_stats(
    df: DataFrame, partition_by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``total_<column>``, ``n_files`` and ``max_file_rows`` for each partition.

    ``df`` must be read directly from files so that its ``_metadata`` column is available.
    """
    partition_cols = [column(name) for name in partition_by]
    return (
        df.groupBy(*partition_cols, "_metadata.file_path")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.sum(column(name)).alias(name) for name in sum_cols],
        )
        .groupBy(*partition_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[F.sum(column(name)).alias(f"total_{name}") for name in sum_cols],
            F.count("*").alias("n_files"),
            F.max("n_rows").alias("max_file_rows"),
        )
    )


def _find_partitions_to_compact(
    df: DataFrame, partition_by: Sequence[str], max_file_rows: int
) -> DataFrame:
    """Return each ``_partition`` that needs compaction, with its ``n_rows`` and target file count ``_files``."""
    n_rows = F.col("n_rows")
    n_target_files = F.when(n_rows <= max_file_rows, 1).otherwise(
        F.ceil(n_rows / (max_file_rows * _TARGET_FILL_RATIO))
    )
    return (
        get_partition_file_stats(df, partition_by)
        .where(
            (F.col("n_files") > n_target_files)
            | (F.col("max_file_rows") > max_file_rows)
        )
        .select(
            partition_values(partition_by).alias("_partition"),
            n_rows,
            n_target_files.alias("_files"),
        )
    )


def _repartition_for_compaction(
    staged_df: DataFrame, partition_by: Sequence[str], plan_df: DataFrame, n_tasks: int
) -> DataFrame:
    # Salt by staged file name and row index: this distinguishes duplicate rows and is stable across task retries.
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_place")
    return (
        staged_df.select("*", partition_values(partition_by).alias("_partition"), salt)
        .join(plan_df.select("_partition", "_files"), "_partition")
        .repartition(n_tasks, "_partition", F.pmod("_place", "_files"))
        .select(*map(column, staged_df.columns))
    )


def _collect_partition_counts(counts: DataFrame) -> dict[Partition, int]:
    return {tuple(partition): n_rows for partition, n_rows in counts.collect()}


def _archive_path(lake: Lake, dataset: str) -> str:
    return lake.path("gold", f"{dataset}_archive")
