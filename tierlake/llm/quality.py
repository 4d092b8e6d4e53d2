"""Text quality classification with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Every path in a forest of shallow trees over text statistics is a candidate rule. Lasso logistic regression weights
the rules and drops most of them. The few that remain are interpretable and compile to a single column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.documents import bloom_join, packed, unpack_rows
from tierlake.llm.text_statistics import text_statistics
from tierlake.llm.trees import Condition, bounded_sample, train_forest
from tierlake.sources.workspace import scratch

Rule = tuple[Condition, ...]

_MAX_STEPS = 5_000
_GRADIENT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RuleSettings:
    """Training settings. ``max_examples`` caps the labelled sample, and a higher L1 ``penalty`` keeps fewer rules."""

    max_examples: int = 30_000
    n_trees: int = 24
    max_conditions: int = 3
    min_leaf_rows: int = 3
    penalty: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features_col: str) -> Column:
        """Return the probability of good quality as an expression over the struct column ``features_col``."""
        terms = (
            f"if({_sql(rule, features_col)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        log_odds = F.expr(" + ".join([f"{self.intercept!r}D", *terms]))
        return 1 / (1 + F.exp(-log_odds))


def train_rule_ensemble(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> RuleEnsemble:
    """Train on the documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Other labels and null ids are ignored. Duplicate labels count once, and conflicting labels both count. Unless both
    classes are present, the model has no rules and scores every text with the smoothed fraction of positive examples.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double")
    ).toDF("doc_id", "label")
    texts = docs.select(F.col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    with scratch(docs.sparkSession, "quality") as scratch_dir:
        sampled_labels = scratch_dir.store(
            bounded_sample(typed_labels.where("label IN (0, 1)"), settings.max_examples)
        )
        featurized = bloom_join(
            texts.withColumn("features", text_statistics(F.col("text"))),
            sampled_labels,
            "doc_id",
        )
        # Sample again, because the join fans out when several texts share an id.
        sample = bounded_sample(
            scratch_dir.store(featurized.drop("text")), settings.max_examples
        )
        examples, (n_rows, n_positive) = scratch_dir.store_measured(
            sample, F.expr("struct(count(*), count_if(label = 1))")
        )
        rules = (
            _generate_candidate_rules(examples, settings)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
            )
        return _fit_rule_weights(examples, rules, settings.penalty)


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 based only on each row's text. Null scores the same as an empty text."""
    featurized = packed(docs, text_statistics(F.col("text")).alias("features"))
    return unpack_rows(featurized, score=ensemble.probability("features"))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the weights' L1 norm.

    ``counts`` holds the number of examples each row represents. Uses accelerated proximal gradient descent (FISTA)
    with adaptive restarts.
    """
    sample_weights = counts / counts.sum()
    feature_means = sample_weights @ features
    design_matrix = np.column_stack([np.ones(len(labels)), features - feature_means])
    step_size = (
        4 / np.linalg.eigvalsh(design_matrix.T * sample_weights @ design_matrix)[-1]
    )
    shrinkage = step_size * penalty * (np.arange(design_matrix.shape[1]) > 0)
    weights = lookahead = np.zeros(design_matrix.shape[1])
    steps_since_restart = 0
    for _ in range(_MAX_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ lookahead / 2)) / 2
        unthresholded = (
            lookahead
            - step_size * (sample_weights * (probabilities - labels)) @ design_matrix
        )
        prev_weights = weights
        weights = np.sign(unthresholded) * (np.abs(unthresholded) - shrinkage).clip(0)
        if np.abs(lookahead - weights).max() < step_size * _GRADIENT_TOLERANCE:
            break
        steps_since_restart = (
            0
            if (lookahead - weights) @ (weights - prev_weights) > 0
            else steps_since_restart + 1
        )
        lookahead = weights + steps_since_restart / (steps_since_restart + 3) * (
            weights - prev_weights
        )
    return np.append(weights[0] - feature_means @ weights[1:], weights[1:])


def _generate_candidate_rules(
    examples: DataFrame, settings: RuleSettings
) -> list[Rule]:
    forest = train_forest(
        examples,
        settings.n_trees,
        settings.max_conditions,
        settings.min_leaf_rows,
        settings.seed,
    )
    return sorted(
        {_simplify_path(path) for tree in forest for path in tree.paths()},
        key=lambda rule: (len(rule), rule),
    )


def _simplify_path(path: Iterable[Condition]) -> Rule:
    """Keep only the last condition per feature and direction, since later bounds on a tree path are tighter."""
    return tuple(
        sorted(
            {
                (condition.feature, condition.above): condition for condition in path
            }.values()
        )
    )


def _fit_rule_weights(
    examples: DataFrame, rules: list[Rule], penalty: float
) -> RuleEnsemble:
    """Fit the rule weights with lasso logistic regression.

    Examples with the same label and rule matches are aggregated into one row. Rules that match exactly the same
    examples are deduplicated, keeping the shortest.
    """
    rule_matches = F.expr(
        f"array({', '.join(_sql(rule, 'features') for rule in rules)})"
    ).alias("holding")
    pattern_counts = examples.groupBy(rule_matches, "label").count().toArrow()
    rule_matrix = (
        pattern_counts["holding"]
        .combine_chunks()
        .flatten()
        .to_numpy(False)
        .reshape(-1, len(rules))
    )
    rule_matrix, rule_indices = np.unique(rule_matrix, axis=1, return_index=True)
    coefficients = fit_lasso_logistic(
        rule_matrix,
        pattern_counts["label"].to_numpy(),
        pattern_counts["count"].to_numpy(),
        penalty,
    )
    intercept, *weights = coefficients.round(6).tolist()
    return RuleEnsemble(
        intercept,
        {
            rules[index]: weight
            for index, weight in zip(rule_indices, weights)
            if weight
        },
    )


def _sql(rule: Rule, features_col: str) -> str:
    return " AND ".join(condition.sql(features_col) for condition in rule)
