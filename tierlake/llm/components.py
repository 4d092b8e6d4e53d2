"""Connected components by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import splitmix64
from tierlake.sources.workspace import ScratchDir

STAR_EDGES_SCHEMA = "node long, root long, priority long"


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> pa.RecordBatch:
    """Replace the edges with one edge from each node to its component's root, the node with lowest random priority."""
    endpoints = np.concatenate([src, dst])
    priorities, first_idx, inverse = np.unique(
        splitmix64(endpoints, seed).view(np.int64), True, True
    )
    parent = np.arange(len(priorities))
    edges = inverse.reshape(2, len(src))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    nodes = endpoints[first_idx]
    return pa.record_batch(
        {"node": nodes, "root": nodes[parent], "priority": priorities[parent]}
    )


def connected_components(
    edges: DataFrame, scratch: ScratchDir, batches_per_chunk: int = 50
) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in an edge list (``node``, ``root``).

    Each task contracts its edges to stars, one chunk of Arrow batches at a time. Every node is then relabelled with
    the lowest-priority root from any task, and edges between different labels form the next level's graph. Reseeding
    the priorities shrinks even a long chain by a constant fraction per level. No task needs all edges of a node, so
    Spark can split high-degree nodes across tasks.
    """
    levels: list[DataFrame] = []
    while True:
        forest, n_rows = scratch.store_measured(
            _contract_partitions(edges, len(levels), batches_per_chunk), F.count("*")
        )
        if levels and not n_rows:
            break
        level_labels = scratch.store(
            forest.groupBy("node").agg(F.min_by("root", "priority").alias("label"))
        )
        levels.append(level_labels)
        relabelled = forest.join(level_labels, "node").join(
            level_labels.toDF("root", "root_label"), "root"
        )
        edges = relabelled.where("label != root_label").selectExpr(
            "label AS node", "root_label AS root"
        )

    labels = levels.pop()
    for level_labels in reversed(levels):
        joined = level_labels.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _contract_partitions(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, batches_per_chunk)):
            yield contract_to_stars(
                table["node"].to_numpy(), table["root"].to_numpy(), seed
            )

    return (
        edges.select("node", "root")
        .hint("rebalance", "node")
        .mapInArrow(contract, STAR_EDGES_SCHEMA)
    )
