"""Model registry that stores trained models in the data lake with their training settings and evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tierlake.sources import files


def save_run(
    spark: SparkSession,
    path: str,
    model: PipelineModel,
    settings: Mapping[str, Any],
    evaluate: Callable[[PipelineModel], Mapping[str, Any]],
) -> PipelineModel:
    """Save a training run to a new directory and return the reloaded model.

    ``evaluate`` runs on the reloaded model, so the recorded metrics reflect the exact files that later jobs load.
    The run metadata is written last and serves as the completion marker.
    """
    model.save(f"{path}/model")
    saved_model = load_model(path)
    files.write_json(
        spark,
        f"{path}/run.json",
        {"settings": dict(settings), "scores": dict(evaluate(saved_model))},
    )
    return saved_model


def describe_run(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the ``settings`` and ``scores`` of a saved run."""
    return files.read_json(spark, f"{path}/run.json")


def load_model(path: str) -> PipelineModel:
    """Load the model of a saved run. It derives its own features, so flight rows need no preprocessing."""
    return PipelineModel.load(f"{path}/model")
