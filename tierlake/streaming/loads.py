"""Streaming loads for the lake zones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions.columns import column
from tierlake.functions.digests import row_digest
from tierlake.operators.changes import ChangeFeed, get_latest_changes
from tierlake.operators.column_types import conform_to_schema
from tierlake.sources.parquet import register_schema
from tierlake.sources.partitions import nullify_empty_keys
from tierlake.streaming.layers import DELETED_COLUMN, add_layer
from tierlake.streaming.sinks import Destination, append_rows, foreach_batch


def load_silver(
    raw_df: DataFrame, schema: StructType, destination: Destination
) -> StreamingQuery:
    """Cast raw records (string columns plus ``file_id``) and append them to silver. Invalid values become null."""
    return append_rows(conform_to_schema(raw_df, schema, keep=["file_id"]), destination)


def publish_distinct(
    df: DataFrame, destination: Destination, partition_by: Sequence[str]
) -> StreamingQuery:
    """Deduplicate rows across the stream's entire history and append them to a partitioned gold dataset.

    The state stores a 32-byte digest per distinct row instead of the full row. Each batch is sampled and range
    partitioned by partition key and digest, so a partition gets write tasks in proportion to its share of the batch.
    """
    hashed_df = nullify_empty_keys(df, partition_by).withColumn(
        "_digest", row_digest(df.schema)
    )
    deduplicated_df = hashed_df.dropDuplicates(["_digest"]).repartitionByRange(
        *map(column, partition_by), "_digest"
    )
    register_schema(df.sparkSession, destination.path, df.schema)
    return append_rows(deduplicated_df.drop("_digest"), destination, partition_by)


def apply_changes(
    changes: DataFrame,
    feed: ChangeFeed,
    destination: Destination,
    merge_every: int = 16,
) -> StreamingQuery:
    """Apply a CDC stream to a current-state table, readable with :func:`~tierlake.streaming.layers.read_layers`.

    The state stores the latest change per key, including deletes, so an out-of-order change cannot overwrite
    a newer one or restore a deleted key. ``merge_every`` must not change over the lifetime of a table.
    """
    if merge_every < 2:
        raise ValueError("a merge takes at least two layers")
    stored_columns = [feed.key, feed.serial, feed.time, *feed.values]
    latest_df = get_latest_changes(changes, feed).select(
        *stored_columns, feed.is_delete.alias(DELETED_COLUMN)
    )
    write_batch = partial(
        add_layer, path=destination.path, keys=[feed.key], merge_every=merge_every
    )
    return foreach_batch(latest_df, destination, write_batch)
