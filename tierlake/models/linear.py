"""Linear models on flight schedule features.

All features are categorical, so flights with the same feature values are interchangeable. Training aggregates
the flights in one pass into one weighted row per combination, and the optimizer iterates over those rows. This
gives the same fit as training on individual flights, at a cost bounded by the number of combinations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are defined as SQL expressions so they can be saved with the model. All are known before departure.
FEATURES = {
    "airline": "carrier",
    "from_airport": "origin",
    "to_airport": "dest",
    "dep_hour": "hour(sched_dep)",
    "season": "month(fl_date)",
    "weekday": "dayofweek(fl_date)",
}


@dataclass(frozen=True)
class Settings:
    """Features and hyperparameters of a linear model.

    ``shrinkage`` is the L2 penalty relative to the loss summed over all flights, so it regularizes rare categories
    and matters less with more data. Categories are hashed into ``slots`` buckets, which needs no vocabulary and
    handles null and unseen values.
    """

    features: Sequence[str]
    shrinkage: float
    slots: int = 1 << 14
    iterations: int = 20


def feature_columns(features: Sequence[str]) -> list[Column]:
    return [F.expr(FEATURES[name]).alias(name) for name in features]


def fit_weighted(
    estimator: LogisticRegression | LinearRegression,
    weighted_df: DataFrame,
    n_flights: int | None,
    settings: Settings,
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Fit on aggregated rows of features, ``label`` and ``weight`` that represent ``n_flights`` flights.

    Each of the ``prior_labels`` adds one pseudo-observation with null features, as in Laplace smoothing. This
    keeps the fit well defined even if the input is empty or all flights have the same label.
    """
    prior_df = weighted_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))).alias("label"), F.lit(1).alias("weight")
    )
    total_weight = (n_flights or 0) + len(prior_labels)
    features = list(settings.features)
    feature_sql = ", ".join(f"{FEATURES[name]} AS {name}" for name in features)
    hasher = FeatureHasher(
        inputCols=features,
        categoricalCols=features,
        numFeatures=settings.slots,
        outputCol="features",
    )
    estimator.setParams(
        weightCol="weight",
        regParam=settings.shrinkage / total_weight,
        standardization=False,
    )
    model = estimator.fit(
        hasher.transform(weighted_df.unionByName(prior_df, allowMissingColumns=True))
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
            hasher,
            model,
        ]
    )


def without_feature_derivation(model: PipelineModel) -> PipelineModel:
    """Return the pipeline without its feature derivation stage, for input that already has the feature columns."""
    return PipelineModel(model.stages[1:])
