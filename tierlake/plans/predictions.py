"""ML pipelines that train on earlier flights and evaluate on later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.models import arrival_delay, late_arrival
from tierlake.models.clusters import cluster_origins
from tierlake.models.forecast import forecast_volumes
from tierlake.models.selection import select_model
from tierlake.plans import inputs
from tierlake.sources.workspace import ScratchDir

TEST_FROM = date(2018, 7, 1)
FOLD_STARTS = (date(2018, 1, 1), TEST_FROM)
FORECAST_AFTER = date(2018, 11, 30)


def late_arrival_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted late-arrival probability and actual label for each flight in the test set."""
    run_path = inputs.create_lake(spark).path("gold", "models/late_arrival")
    predictions_df = late_arrival.train_and_score(
        inputs.flights(spark, tables_dir), run_path, TEST_FROM
    )
    return predictions_df.select(
        "flight_id", "fl_date", "carrier", "origin", "is_late", "p_late"
    )


def arrival_delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the arrival delay predicted at take-off and the actual delay for each flight in the test set."""
    run_path = inputs.create_lake(spark).path("gold", "models/arrival_delay")
    predictions_df = arrival_delay.train_and_score(
        inputs.flights(spark, tables_dir), run_path, TEST_FROM
    )
    return predictions_df.select(
        "flight_id", "fl_date", "dep_delay", "arr_delay", "predicted_delay"
    )


def origin_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a four-week forecast of daily flight counts per origin, with the actual counts."""
    return forecast_volumes(
        inputs.flights(spark, tables_dir), ScratchDir(spark, "forecast"), FORECAST_AFTER
    )


def origin_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group origins into four clusters by delay profile."""
    return cluster_origins(
        inputs.flights(spark, tables_dir), ScratchDir(spark, "clusters")
    )


def model_selection_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hyperparameters, metrics and model path for each late-arrival candidate and time-series fold."""
    experiment_path = inputs.create_lake(spark).path("gold", "models/selection")
    return select_model(inputs.flights(spark, tables_dir), experiment_path, FOLD_STARTS)
