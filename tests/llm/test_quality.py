import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import table
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tierlake.llm.quality import (
    RuleSettings,
    fit_lasso_logistic,
    score_quality,
    train_rule_ensemble,
)
from tierlake.llm.text_statistics import text_statistics

# Deliberately corrupt text to generate low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:3] * 30),
]
ROWS = [
    (
        n,
        (
            generate_text(n, 40 + n % 90)
            if n % 4
            else TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
        ),
    )
    for n in range(600)
]


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def ensemble(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (9001, 0),
        (7777, 1),
    ]
    return train_rule_ensemble(
        corpus(spark, ROWS + edge_case_rows()),
        labels(spark, label_rows),
        RuleSettings(max_examples=350),
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((500, 30)) < 0.4
    counts = rng.integers(1, 5, 500)
    labels = rng.random(500) < 0.1 + 0.5 * features[:, 0] + 0.3 * features[:, 1]
    intercept, *weights = fit_lasso_logistic(features, labels, counts, 0.02)
    residuals = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
        * counts
        / counts.sum()
    )
    gradient = residuals @ features
    active_set = np.flatnonzero(weights)
    assert (
        gradient[active_set]
        == pytest.approx(-0.02 * np.sign(weights)[active_set], abs=1e-4)
        and abs(residuals.sum()) < 1e-4
    )
    assert (
        np.abs(gradient).max() < 0.0201
        and {0, 1} <= set(active_set)
        and len(active_set) < 10
    )


def test_ensemble_is_sparse_and_accurate_on_held_out_texts(spark, ensemble):
    scored_rows = score_quality(corpus(spark, ROWS[400:]), ensemble).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 4 > 0) for row in scored_rows) >= 196
    assert 0 < len(ensemble.weights) < 60 and max(map(len, ensemble.weights)) <= 3


def test_compiled_expression_matches_python_rule_evaluation(spark, ensemble):
    scored_df = score_quality(corpus(spark, ROWS[:50] + edge_case_rows()), ensemble)
    rows = scored_df.select("score", text_statistics(F.col("text"))).collect()
    for score, statistics in rows:
        matched_rules = [
            r
            for r in ensemble.weights
            if all((statistics[c.feature] > c.threshold) == c.above for c in r)
        ]
        log_odds = ensemble.intercept + sum(
            ensemble.weights[rule] for rule in matched_rules
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))
    assert len(rows) == 50 + len(edge_case_rows())
    assert_preserves_other_columns(scored_df, "score")


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (1, 0)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, known, score):
    docs = corpus(spark, ROWS[:5] + edge_case_rows()[:2])
    constant_model = train_rule_ensemble(docs, labels(spark, known))
    assert [
        row.score for row in score_quality(docs, constant_model).collect()
    ] == pytest.approx([score] * 7)


def test_handles_empty_input(spark):
    docs = corpus(spark, [])
    assert (
        score_quality(docs, train_rule_ensemble(docs, labels(spark, [(1, 1)]))).count()
        == 0
    )
