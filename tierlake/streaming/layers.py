"""A layered merge-on-read table for streams whose updates are spread across the key space.

Each batch writes its updates and tombstones as a new layer. Compaction is tiered: by default, every 16th batch
merges in the previous 15, every 256th also merges those compacted layers, and so on. A row is therefore
rewritten once per tier, and a reader opens at most 15 layers per tier.

A layer is committed once its metadata file is written, and its directory is reused only after the layer has been
compacted. A failure therefore never leaves a batch partially applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.columns import all_of
from tierlake.operators.ranking import latest_per_key
from tierlake.sources import files
from tierlake.sources.parquet import write_parquet

DELETED_COLUMN = "_deleted"

_BATCH_COLUMN = "_batch"
_LAYER_METADATA_FILE = "_layer.json"


@dataclass(frozen=True)
class _Layer:
    """Metadata for a layer that holds the latest row per key from batches ``first`` through ``last``."""

    folder: str
    keys: Sequence[str]
    first: int
    last: int


def add_layer(
    updates: DataFrame,
    batch: int,
    path: str,
    keys: Sequence[str],
    merge_every: int = 16,
) -> None:
    """Write a batch as a layer with one row per key, where ``_deleted`` marks a tombstone. Replays are no-ops."""
    spark = updates.sparkSession
    layers = _list_active_layers(spark, path)
    if layers and layers[-1].last >= batch:
        return
    batch_span = 1
    while (batch + 1) % (batch_span * merge_every) == 0:
        batch_span *= merge_every
    new_layer = _Layer(
        f"layer-{batch_span}-{(batch + 1) // batch_span % merge_every}",
        keys,
        batch + 1 - batch_span,
        batch,
    )
    layer_dfs = [
        _read_layer(spark, path, layer)
        for layer in layers
        if layer.first >= new_layer.first
    ]
    merged_df = _merge_latest_by_key(
        [*layer_dfs, updates.withColumn(_BATCH_COLUMN, F.lit(batch).cast("long"))], keys
    )
    write_parquet(
        merged_df if new_layer.first else merged_df.where(_is_not_deleted()),
        f"{path}/{new_layer.folder}",
    )
    files.write_json(
        spark, f"{path}/{new_layer.folder}/{_LAYER_METADATA_FILE}", asdict(new_layer)
    )


def read_layers(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest row for each key, excluding deleted keys."""
    layers = _list_active_layers(spark, path)
    if not layers:
        raise FileNotFoundError(f"no batch has been written to {path}")
    merged_df = _merge_latest_by_key(
        [_read_layer(spark, path, layer) for layer in layers], layers[0].keys
    )
    return merged_df.where(_is_not_deleted()).drop(_BATCH_COLUMN, DELETED_COLUMN)


def _list_active_layers(spark: SparkSession, path: str) -> list[_Layer]:
    """List the layers that have not been superseded by compaction, oldest first."""
    layers = [
        _Layer(**files.read_json(spark, metadata_path))
        for metadata_path in files.glob_paths(
            spark, f"{path}/layer-*/{_LAYER_METADATA_FILE}"
        )
    ]
    active_layers: list[_Layer] = []
    for layer in sorted(layers, key=lambda x: (x.first, -x.last)):
        if not active_layers or layer.last > active_layers[-1].last:
            active_layers.append(layer)
    return active_layers


def _read_layer(spark: SparkSession, path: str, layer: _Layer) -> DataFrame:
    return spark.read.parquet(f"{path}/{layer.folder}")


def _merge_latest_by_key(
    layer_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. The oldest layer is usually by far the largest, so it is only anti-joined."""
    base_df, *newer_dfs = layer_dfs
    if not newer_dfs:
        return base_df
    latest_df = latest_per_key(
        reduce(DataFrame.unionByName, newer_dfs), keys, [_BATCH_COLUMN]
    )
    join_condition = all_of(base_df[key].eqNullSafe(latest_df[key]) for key in keys)
    return base_df.join(latest_df, join_condition, "left_anti").unionByName(latest_df)


def _is_not_deleted() -> Column:
    return ~F.col(DELETED_COLUMN)
