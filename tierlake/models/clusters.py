"""Cluster airports by delay profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_not_null
from tierlake.marts.punctuality import LATE_THRESHOLD_MINUTES
from tierlake.session import run_concurrently
from tierlake.sources.workspace import ScratchDir

_MEASURES = ("mean_dep_delay", "mean_taxi_out", "late_share")


def delay_profiles(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Compute mean departure delay, mean taxi-out time and late arrival rate per origin with at least ``min_flights``."""
    return (
        flights.where(all_not_null("origin", "dep_delay", "taxi_out", "arr_delay"))
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_flights"),
            F.avg("dep_delay").alias("mean_dep_delay"),
            F.avg("taxi_out").alias("mean_taxi_out"),
            (
                F.count_if(F.col("arr_delay") >= LATE_THRESHOLD_MINUTES) / F.count("*")
            ).alias("late_share"),
        )
        .where(F.col("n_flights") >= min_flights)
        .drop("n_flights")
    )


def cluster_origins(
    flights: DataFrame, scratch_dir: ScratchDir, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Assign a ``cluster_id`` to each delay profile using k-means on standardized measures.

    K-means can converge to a poor local optimum, so it runs with ``n_init`` seeds and the lowest-cost model is kept.
    """
    profiles, stats = scratch_dir.store_measured(
        delay_profiles(flights), F.array(*map(_mean_and_stddev, _MEASURES))
    )
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MEASURES, stats)
        if stddev
    ]
    if not scaled_cols:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    estimators = [
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        flights.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _mean_and_stddev(measure: str) -> Column:
    """Return a (mean, stddev) struct. The stddev is null for a constant measure, which cannot distinguish airports."""
    return F.struct(
        F.avg(measure), F.when(F.min(measure) < F.max(measure), F.stddev_pop(measure))
    )
