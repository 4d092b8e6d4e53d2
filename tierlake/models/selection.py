"""Model selection for the late-arrival model using time-series cross-validation."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.models import late_arrival
from tierlake.models.linear import Settings
from tierlake.models.registry import describe_run, save_run
from tierlake.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TEXT, build_schema
from tierlake.session import run_concurrently
from tierlake.sources.parquet import publish
from tierlake.sources.tables import create_small_dataframe
from tierlake.sources.workspace import scratch

DEFAULT_CANDIDATES = {
    "carrier_only": Settings(("airline",), shrinkage=20.0),
    "schedule": late_arrival.DEFAULT_SETTINGS,
    "schedule_loose": replace(late_arrival.DEFAULT_SETTINGS, shrinkage=2.0),
}

_RUNS_SCHEMA = build_schema(
    candidate=TEXT,
    settings=TEXT,
    test_from=DATE,
    n_trained=BIGINT,
    n_tested=BIGINT,
    log_loss=DOUBLE,
    brier_score=DOUBLE,
    run_folder=TEXT,
    is_best=BOOLEAN,
)


@dataclass(frozen=True)
class _Fold:
    test_from: date
    training: DataFrame
    test: DataFrame
    n_trained: int


def select_model(
    flights: DataFrame,
    path: str,
    fold_starts: Sequence[date],
    candidates: Mapping[str, Settings] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Evaluate every candidate on every fold, save the best model, and return one row per run.

    Each fold tests on the flights from its start date to the next fold's and trains on all earlier flights; it is
    skipped if either set is empty. Each run's model is saved in its ``run_folder`` under ``path``, and the
    returned table is saved as ``runs``. The candidate with the lowest log loss over all test flights is refit
    on the full dataset and saved as ``best``. The flights are scanned once, regardless of the number of runs.
    """
    spark = flights.sparkSession
    starts = sorted(fold_starts)
    features = sorted(
        {name for settings in candidates.values() for name in settings.features}
    )
    period = sum((F.col("fl_date") >= start).cast("int") for start in starts).alias(
        "period"
    )
    with scratch(spark, "model-selection") as scratch_dir:
        counts = scratch_dir.store(
            late_arrival.outcome_counts(
                late_arrival.label_flights(flights), features, period
            )
        )
        period_sizes = Counter(dict(counts.groupBy("period").sum("weight").collect()))
        trials = product(
            candidates.items(), _generate_folds(counts, period_sizes, starts)
        )
        runs = run_concurrently(
            spark,
            [
                partial(_run_candidate, name, settings, fold, path)
                for (name, settings), fold in trials
            ],
        )
        if runs:
            losses = {
                name: _weighted_mean_loss(
                    [run for run in runs if run["candidate"] == name]
                )
                for name in candidates
            }
            best = min(losses, key=losses.get)
            runs = [run | {"is_best": run["candidate"] == best} for run in runs]
            model = late_arrival.fit(counts, period_sizes.total(), candidates[best])
            params = {"candidate": best, **asdict(candidates[best])}
            save_run(
                spark,
                f"{path}/best",
                model,
                params,
                lambda _: {"log_loss": losses[best]},
            )
    rows = [[run[name] for name in _RUNS_SCHEMA.names] for run in runs]
    return publish(create_small_dataframe(spark, rows, _RUNS_SCHEMA), f"{path}/runs")


def _generate_folds(
    counts: DataFrame, period_sizes: Counter, starts: Sequence[date]
) -> Iterator[_Fold]:
    """Yield expanding-window folds that test on period n (from the n-th start date) and train on earlier periods."""
    for n, start in enumerate(starts, 1):
        n_trained = sum(period_sizes[period] for period in range(n))
        if n_trained and period_sizes[n]:
            yield _Fold(
                start,
                counts.where(F.col("period") < n),
                counts.where(F.col("period") == n),
                n_trained,
            )


def _run_candidate(candidate: str, settings: Settings, fold: _Fold, path: str) -> dict:
    """Train, save and evaluate one candidate on one fold."""
    spark = fold.test.sparkSession
    run_folder = f"candidates/{candidate}/{fold.test_from}"
    train_df = fold.training.groupBy(*settings.features, "label").agg(
        F.sum("weight").alias("weight")
    )
    model = late_arrival.fit(train_df, fold.n_trained, settings)
    save_run(
        spark,
        f"{path}/{run_folder}",
        model,
        asdict(settings),
        partial(late_arrival.evaluate, counts=fold.test),
    )
    return {
        "candidate": candidate,
        "settings": json.dumps(asdict(settings)),
        "test_from": fold.test_from,
        "n_trained": fold.n_trained,
        "run_folder": run_folder,
        **describe_run(spark, f"{path}/{run_folder}")["scores"],
    }


def _weighted_mean_loss(runs: Sequence[dict]) -> float:
    return fmean(
        [run["log_loss"] for run in runs], weights=[run["n_tested"] for run in runs]
    )
