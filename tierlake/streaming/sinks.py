"""Streaming sinks that write to the lake with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierlake.functions.columns import all_of, resolve_column_names
from tierlake.sources.parquet import (
    read_parquet,
    read_partitions,
    require_unreleased,
    read_stored_schema,
    write_parquet,
)
from tierlake.sources.partitions import collect_partitions
from tierlake.sources.rewrite import recover_interrupted_rewrite, rewrite_partitions
from tierlake.sources.workspace import scratch

SHARD_COLUMN = "shard"


@dataclass(frozen=True)
class Destination:
    """The output path, checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and then stops.
    """

    path: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def at(cls, path: str, interval: str | None = None) -> Destination:
        """Create a config with the checkpoint next to the dataset, on the same durable storage."""
        return cls(path, f"{path}_checkpoint", interval)


def append_rows(
    stream_df: DataFrame, destination: Destination, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet dataset. The sink's metadata log hides uncommitted files from readers."""
    require_unreleased(stream_df.sparkSession, destination.path)
    writer = stream_df.writeStream.format("parquet").option("path", destination.path)
    return _start_query(
        writer.partitionBy(*resolve_column_names(stream_df.schema, partition_by)),
        destination,
    )


def foreach_batch(
    stream_df: DataFrame,
    destination: Destination,
    batch_fn: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``batch_fn``, which must be idempotent, with each micro-batch's updated rows and batch ID.

    The rows are materialized first, so the batch is computed once whether ``batch_fn`` reads them repeatedly or never.
    """
    spark = stream_df.sparkSession

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with scratch(spark, "stream-batch") as scratch_dir:
            batch_fn(scratch_dir.store(updates), batch_id)

    return _start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        destination,
    )


def foreach_update(
    stream_df: DataFrame,
    destination: Destination,
    batch_fn: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Like :func:`foreach_batch`, but without passing the batch ID."""
    return foreach_batch(stream_df, destination, lambda updates, _: batch_fn(updates))


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet table that supports upserts by key.

    It is partitioned by ``shard``, an expression over the keys, and an upsert rewrites only the affected shards.
    """

    path: str
    keys: Sequence[str]
    shard: Column

    def upsert(self, updates: DataFrame) -> None:
        """Insert ``updates``, replacing all existing rows with matching keys.

        Updates contain full values rather than increments, so the operation is idempotent.
        """
        spark = updates.sparkSession
        updates = updates.withColumn(SHARD_COLUMN, self.shard)
        if read_stored_schema(spark, self.path) is None:
            write_parquet(updates, self.path, [SHARD_COLUMN])
            return
        recover_interrupted_rewrite(spark, self.path)
        if shards := collect_partitions(updates, [SHARD_COLUMN]):
            existing_df = read_partitions(spark, self.path, [SHARD_COLUMN], shards)
            unchanged_df = existing_df.join(
                updates, self._same_key(existing_df, updates), "left_anti"
            )
            rewrite_partitions(
                unchanged_df.unionByName(updates), self.path, [SHARD_COLUMN], shards
            )

    def rows_of(self, keys: DataFrame) -> DataFrame | None:
        """Return the rows matching ``keys``, scanning only their shards, or None before the first upsert."""
        spark = keys.sparkSession
        if read_stored_schema(spark, self.path) is None:
            return None
        recover_interrupted_rewrite(spark, self.path)
        existing_df = read_partitions(
            spark,
            self.path,
            [SHARD_COLUMN],
            collect_partitions(
                keys.withColumn(SHARD_COLUMN, self.shard), [SHARD_COLUMN]
            ),
        )
        return existing_df.join(
            keys, self._same_key(existing_df, keys), "left_semi"
        ).drop(SHARD_COLUMN)

    def _same_key(self, left_df: DataFrame, right_df: DataFrame) -> Column:
        return all_of(left_df[key].eqNullSafe(right_df[key]) for key in self.keys)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path).drop(SHARD_COLUMN)


def month_shard(time_column: str) -> Column:
    """Return a monthly shard key, so that updates to recent data do not rewrite older shards."""
    return F.trunc(F.col(time_column).cast("date"), "month")


def _start_query(writer: DataStreamWriter, destination: Destination) -> StreamingQuery:
    trigger = (
        {"processingTime": destination.interval}
        if destination.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", destination.checkpoint)
        .trigger(**trigger)
        .start()
    )
