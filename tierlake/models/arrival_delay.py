"""Predict a flight's arrival delay at take-off.

Departure delay and taxi-out time are known by then and add directly to the arrival delay. The model only has
to learn the residual: time gained or lost through schedule padding and en-route winds.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null
from tierlake.models.linear import Settings, feature_columns, fit_weighted
from tierlake.models.registry import save_run
from tierlake.sources.workspace import scratch

DEFAULT_SETTINGS = Settings(
    ("airline", "from_airport", "to_airport", "season"), shrinkage=10.0, iterations=12
)


def fit(flights: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> PipelineModel:
    """Fit a ridge regression to the minutes gained or lost after take-off."""
    residual = F.col("arr_delay") - _dep_delay_plus_taxi_out()
    mean_residuals = flights.groupBy(*feature_columns(settings.features)).agg(
        F.avg(residual).alias("label"), F.count("*").alias("weight")
    )
    with scratch(flights.sparkSession, "training") as scratch_dir:
        estimator = LinearRegression(solver="l-bfgs", maxIter=settings.iterations)
        return fit_weighted(
            estimator,
            *scratch_dir.store_measured(mean_residuals, F.sum("weight")),
            settings,
            prior_labels=(0.0,),
        )


def predict(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add a ``predicted_delay`` column to the flights."""
    predicted_delay = _dep_delay_plus_taxi_out() + F.col("prediction")
    return model.transform(flights).select(
        *flights.columns, predicted_delay.alias("predicted_delay")
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the predictions and of a baseline that uses the departure delay."""
    actual = F.col("arr_delay").cast("double")
    metrics = predictions.agg(
        F.count("*").alias("n_tested"),
        F.avg(F.abs(F.col("predicted_delay") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("dep_delay") - actual)).alias(
            "mean_absolute_error_of_dep_delay"
        ),
    )
    return metrics.first().asDict()


def train_and_score(
    flights: DataFrame,
    run_path: str,
    test_from: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on flights before ``test_from``, save the run, and score the remaining flights with the saved model."""
    valid_flights = flights.where(
        all_not_null("fl_date", "dep_delay", "taxi_out", "arr_delay")
    )
    train_df = valid_flights.where(F.col("fl_date") < test_from)
    test_df = valid_flights.where(F.col("fl_date") >= test_from)
    fitted_model = fit(train_df, settings)
    run_settings = {**asdict(settings), "test_from": test_from.isoformat()}
    saved_model = save_run(
        flights.sparkSession,
        run_path,
        fitted_model,
        run_settings,
        lambda model: evaluate(predict(model, test_df)),
    )
    return predict(saved_model, test_df)


def _dep_delay_plus_taxi_out() -> Column:
    return F.col("dep_delay").cast("double") + F.col("taxi_out")
