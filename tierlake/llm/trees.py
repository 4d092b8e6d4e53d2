"""Random forests grown by MLlib, read back as plain trees that compile to SQL expressions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Makes up for the error of an estimated count.
_OVERSAMPLING = 1.25


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def sql(self, features: str) -> str:
        """The condition on a field of the struct named ``features``."""
        return f"{features}.{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Tree:
    """``share`` is that of label 1 among the node's examples. A leaf has no branches, any other node two."""

    share: float
    branches: tuple[tuple[Condition, Tree], ...] = ()

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """The conditions that lead to each node below this one."""
        for condition, child in self.branches:
            yield (condition,)
            yield from ((condition, *rest) for rest in child.paths())

    def sql(self, features: str) -> str:
        if not self.branches:
            return f"{self.share!r}D"
        (condition, first), (_, second) = self.branches
        return f"if({condition.sql(features)}, {first.sql(features)}, {second.sql(features)})"


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most so many distinct rows, chosen and ordered by their hash, so that what is fitted on them is repeatable.

    The rows are thinned first, since a plain top-k would send that many from every task to a single one.
    """
    draw = F.xxhash64(*rows.columns)
    (n_rows,) = rows.agg(F.approx_count_distinct(draw)).first()
    thinned = rows.where(F.pmod(draw, F.lit(n_rows + 1)) < _OVERSAMPLING * max_rows)
    return thinned.distinct().orderBy(draw).limit(max_rows)


def grow_forest(
    examples: DataFrame, n_trees: int, max_depth: int, min_leaf_rows: int, seed: int
) -> list[Tree]:
    """Trees that predict ``label``, 0 or 1, from the fields of the struct ``features``.

    For such labels the variance is half the Gini impurity, and a node's mean is its share of ones.
    """
    names = examples.schema["features"].dataType.names
    vectors = examples.select(
        array_to_vector(F.array("features.*")).alias("features"), "label"
    )
    forest = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return [
        _read(tree._java_obj.rootNode(), names)
        for tree in forest.setMaxBins(64).fit(vectors).trees
    ]


def _read(node, names: Sequence[str]) -> Tree:
    if not node.numDescendants():
        return Tree(node.prediction())
    split = node.split()
    feature = names[split.featureIndex()]
    threshold = split.threshold()
    children = (False, node.leftChild()), (True, node.rightChild())
    branches = tuple(
        (Condition(feature, above, threshold), _read(child, names))
        for above, child in children
    )
    return Tree(node.prediction(), branches)
