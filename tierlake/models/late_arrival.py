"""Predict the probability of a late arrival from features known before departure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null
from tierlake.marts.punctuality import LATE_THRESHOLD_MINUTES
from tierlake.models.linear import (
    Settings,
    feature_columns,
    fit_weighted,
    without_feature_derivation,
)
from tierlake.models.registry import save_run
from tierlake.sources.workspace import scratch

DEFAULT_SETTINGS = Settings(
    ("airline", "from_airport", "to_airport", "dep_hour", "season"), shrinkage=20.0
)

# Clipping bound for probabilities, which can round to 0 or 1 even though no outcome is certain.
_LEAST_CHANCE = 1e-6


def label_flights(flights: DataFrame) -> DataFrame:
    """Add the ``is_late`` label, dropping flights with a null date or arrival delay."""
    valid_flights = flights.where(all_not_null("fl_date", "arr_delay"))
    return valid_flights.withColumn(
        "is_late", F.col("arr_delay") >= LATE_THRESHOLD_MINUTES
    )


def outcome_counts(
    flights: DataFrame, features: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Count labelled flights per combination of features and ``label``, returning the count as ``weight``."""
    label = F.col("is_late").cast("double").alias("label")
    return flights.groupBy(*extra_keys, *feature_columns(features), label).agg(
        F.count("*").alias("weight")
    )


def fit(counts: DataFrame, n_flights: int | None, settings: Settings) -> PipelineModel:
    """Fit a logistic regression to the output of :func:`outcome_counts`."""
    estimator = LogisticRegression(family="binomial", maxIter=settings.iterations)
    return fit_weighted(estimator, counts, n_flights, settings, prior_labels=(0.0, 1.0))


def predict(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add ``p_late``, the predicted probability of a late arrival, to the flights."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.greatest(
        F.least(probability, F.lit(1 - _LEAST_CHANCE)), F.lit(_LEAST_CHANCE)
    )
    return model.transform(flights).select(*flights.columns, clipped.alias("p_late"))


def evaluate(model: PipelineModel, counts: DataFrame) -> dict[str, float | None]:
    """Compute the flight count and the model's log loss and Brier score on the output of :func:`outcome_counts`."""
    weight = F.col("weight")
    abs_error = F.abs(F.col("label") - F.col("p_late"))
    metrics = predict(without_feature_derivation(model), counts).agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("n_tested"),
        (F.sum(-F.log(1 - abs_error) * weight) / F.sum(weight)).alias("log_loss"),
        (F.sum(abs_error * abs_error * weight) / F.sum(weight)).alias("brier_score"),
    )
    return metrics.first().asDict()


def train_and_score(
    flights: DataFrame,
    run_path: str,
    test_from: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on flights before ``test_from``, save the run, and score the remaining flights with the saved model."""
    spark = flights.sparkSession
    flights = label_flights(flights)
    train_df = flights.where(F.col("fl_date") < test_from)
    test_df = flights.where(F.col("fl_date") >= test_from)
    with scratch(spark, "training") as scratch_dir:
        fitted_model = fit(
            *scratch_dir.store_measured(
                outcome_counts(train_df, settings.features), F.sum("weight")
            ),
            settings,
        )
    run_settings = {**asdict(settings), "test_from": test_from.isoformat()}
    test_counts = outcome_counts(test_df, settings.features)
    saved_model = save_run(
        spark,
        run_path,
        fitted_model,
        run_settings,
        lambda model: evaluate(model, test_counts),
    )
    return predict(saved_model, test_df)
