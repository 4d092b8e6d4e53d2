"""Iterative algorithms on directed graphs, given as edge DataFrames with non-null ``src`` and ``dst`` columns.

Every iteration is a join and an aggregation. Intermediate results are checkpointed to a scratch directory, which
truncates the lineage so that losing an executor recomputes one step instead of all of them. Results are valid only
while that directory exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.sources.workspace import ScratchDir

_CHECKPOINT_INTERVAL = 10
_PRUNING_INTERVAL = 4

# Approximate upper bound on the candidates generated per known path when the search depth is doubled.
_PATHS_PER_NODE_THRESHOLD = 32


def page_rank(
    edges: DataFrame,
    scratch_dir: ScratchDir,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node`` from uniform initial scores. Edges need a ``weight``.

    The mass that is distributed uniformly over all nodes (the teleport probability and the scores of sink nodes)
    is held in one virtual node with a null ID. This makes each iteration a single linear step, with no need to
    collect a total between iterations.
    """
    edges = scratch_dir.store(edges.select("src", "dst", "weight"))
    endpoints = edges.select(F.col("src").alias("node"), "weight").union(
        edges.select("dst", F.lit(0))
    )
    nodes, (n_nodes, n_sinks) = scratch_dir.store_measured(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight")),
        F.array(F.count("*"), F.count_if(F.col("out_weight") == 0)),
    )
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    virtual_node = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).alias("node")
    )
    transitions = scratch_dir.store(
        _transition_probabilities(edges, nodes, virtual_node, n_nodes, damping)
    )
    teleport_prob = F.when(F.col("node").isNull(), 1 - damping).otherwise(0.0)
    scores = nodes.select("node", F.lit(1 / n_nodes).alias("score"))
    scores = scores.union(
        virtual_node.select("node", teleport_prob + damping * n_sinks / n_nodes)
    )

    join_condition = F.col("src").eqNullSafe(F.col("node"))
    contributions = [
        F.col("dst").alias("node"),
        (F.col("share") * F.col("score")).alias("passed"),
    ]
    new_score = (F.sum("passed") + teleport_prob).alias("score")
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores, join_condition)
            .select(*contributions)
            .groupBy("node")
            .agg(new_score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = scratch_dir.store(scores)
    return scores.where(F.col("node").isNotNull())


def hop_counts(
    edges: DataFrame, scratch_dir: ScratchDir, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum ``hops`` from every node to each other reachable node, with one graph per ``by`` group.

    Runs a breadth-first search from all nodes at once, extending only the frontier (the longest known paths) at
    each step. A large frontier is extended by one edge. A small frontier is extended by every known path, which
    doubles the depth, so a sparse graph with a large diameter takes a logarithmic number of steps.
    """
    path_keys = [*by, "src", "dst"]
    hops = F.col("hops")
    direct_paths = (
        edges.select(*path_keys)
        .where("src != dst")
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    metrics = F.array(F.count("*"), F.approx_count_distinct(F.xxhash64(*by, "src")))
    paths, (frontier_size, n_nodes) = scratch_dir.store_measured(direct_paths, metrics)
    depth = 1
    while frontier_size:
        stride = depth if frontier_size <= _PATHS_PER_NODE_THRESHOLD * n_nodes else 1
        frontier = paths.where(hops == depth).select(
            *by, "src", F.col("dst").alias("via")
        )
        extensions = paths.where(hops <= stride).withColumnRenamed("src", "via")
        candidates = (
            frontier.join(extensions, [*by, "via"])
            .where("src != dst")
            .select(*path_keys, hops + depth)
        )
        depth += stride
        shortest_paths = (
            paths.union(candidates).groupBy(*path_keys).agg(F.min(hops).alias("hops"))
        )
        paths, frontier_size = scratch_dir.store_measured(
            shortest_paths, F.count_if(hops == depth)
        )
    return paths


def earliest_arrivals(
    connections: DataFrame,
    scratch_dir: ScratchDir,
    origin: str,
    not_before: datetime,
    min_transfer_time: timedelta,
) -> DataFrame:
    """Compute the earliest ``arrival`` at every other ``node`` reachable from ``origin`` in a timetable.

    Connections have a ``departure`` and a later ``arrival``, both ``timestamp_ntz``. A transfer takes at least
    ``min_transfer_time``. Each iteration follows only the connections out of nodes whose arrival just improved.
    Connections that arrive too late to improve any result are pruned periodically, which soon removes nearly all.
    """
    min_departure = F.lit(not_before.isoformat()).cast("timestamp_ntz")
    timetable = scratch_dir.store(
        connections.where(
            (F.col("departure") >= min_departure) & (F.col("dst") != origin)
        )
        .groupBy("src", F.col("dst").alias("node"), "departure")
        .agg(F.min("arrival").alias("arrival"))
    )
    agg_exprs = [
        F.min("arrival").alias("arrival"),
        (~F.min("arrival").eqNullSafe(F.min("known"))).alias("improved"),
    ]
    candidates = timetable.where(F.col("src") == origin).withColumn(
        "known", F.lit(None).cast("timestamp_ntz")
    )
    for iteration in count(1):
        best_arrivals, n_improved = scratch_dir.store_measured(
            candidates.groupBy("node").agg(*agg_exprs), F.count_if("improved")
        )
        if not n_improved:
            break
        known_arrivals = best_arrivals.select("node", F.col("arrival").alias("known"))
        if iteration % _PRUNING_INTERVAL == 0:
            pruned_df = timetable.join(known_arrivals, "node", "left").where(
                "known IS NULL OR arrival < known"
            )
            timetable = scratch_dir.store(pruned_df.drop("known"))
        frontier = best_arrivals.where("improved").select(
            F.col("node").alias("src"),
            (F.col("arrival") + min_transfer_time).alias("ready"),
        )
        new_arrivals = (
            timetable.join(frontier, "src")
            .where("departure >= ready")
            .select("node", "arrival")
        )
        candidates = known_arrivals.withColumn("arrival", F.col("known")).unionByName(
            new_arrivals, allowMissingColumns=True
        )
    return best_arrivals.drop("improved")


def _transition_probabilities(
    edges: DataFrame,
    nodes: DataFrame,
    virtual_node: DataFrame,
    n_nodes: int,
    damping: float,
) -> DataFrame:
    """Return the ``share`` of its score that ``src`` contributes to ``dst`` in one PageRank iteration."""
    edge_transitions = edges.join(nodes.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("out_weight")).alias("share")
    )
    transitions = edge_transitions.union(
        nodes.select(F.lit(None), "node", F.lit(1 / n_nodes))
    )
    # Contributions to a sink are also credited to the virtual node, which redistributes them in the next iteration.
    sinks = nodes.where(F.col("out_weight") == 0).withColumnRenamed("node", "dst")
    to_virtual_node = transitions.join(sinks, "dst", "left_semi").select(
        "src", F.lit(None), damping * F.col("share")
    )
    virtual_self_loop = virtual_node.select("node", "node", F.lit(0.0))
    return transitions.union(to_virtual_node).union(virtual_self_loop)
