"""Evaluate the models on held-out flights against simple baselines."""

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import records
from tests.comparing import assert_rows_equal, connect, rows_of
from tierlake.models import arrival_delay, late_arrival
from tierlake.models.clusters import cluster_origins
from tierlake.models.forecast import forecast_volumes
from tierlake.models.linear import Settings
from tierlake.models.registry import describe_run, load_model
from tierlake.models.selection import select_model
from tierlake.plans import predictions
from tierlake.plans.predictions import FORECAST_AFTER, TEST_FROM


def _to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def _roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    return (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()


def _create_evening_delays_df(spark):
    """Create daily 2018 flights that are mostly late in the evening, plus two labeled rows with missing features."""
    rng, flights = Random(0), []
    for day in pd.date_range("2018-01-01", "2018-12-31").date:
        for hour, p_late in [(8, 0.1), (20, 0.8)]:
            departure = datetime(day.year, day.month, day.day, hour)
            flights.append(
                dict(
                    fl_date=day,
                    carrier="AA",
                    sched_dep=departure,
                    arr_delay=30 * (rng.random() < p_late),
                )
            )
    return records(
        spark,
        [
            *flights,
            dict(fl_date=date(2018, 12, 1), arr_delay=0, carrier="unseen"),
            dict(arr_delay=0),
        ],
    )


def test_classifier_outperforms_global_and_carrier_baselines(spark, tables):
    scored = _to_pandas(predictions.late_arrival_classifier(spark, tables))
    sql = "SELECT carrier, fl_date, arr_delay >= 15 AS late FROM flights WHERE late NOT NULL"
    labeled = connect(tables).sql(sql).df()
    training = labeled[labeled.fl_date < pd.Timestamp(TEST_FROM)]
    assert len(scored) == (labeled.fl_date >= pd.Timestamp(TEST_FROM)).sum()
    carrier_baseline = scored.carrier.map(
        training.groupby("carrier").late.mean()
    ).fillna(training.late.mean())
    assert _log_loss(scored.is_late, scored.p_late) < _log_loss(
        scored.is_late, training.late.mean()
    )
    assert _roc_auc(scored.is_late, scored.p_late) > _roc_auc(
        scored.is_late, carrier_baseline
    )


def test_run_is_saved_with_settings_and_test_metrics(spark, tmp_path):
    run_path = str(tmp_path / "run")
    scored = _to_pandas(
        late_arrival.train_and_score(
            _create_evening_delays_df(spark), run_path, TEST_FROM
        )
    )
    assert scored.p_late.between(0, 1, inclusive="neither").all()
    metadata = describe_run(spark, run_path)
    assert metadata["settings"]["test_from"] == "2018-07-01" and metadata["scores"][
        "n_tested"
    ] == len(scored)
    assert metadata["scores"]["log_loss"] == pytest.approx(
        _log_loss(scored.is_late, scored.p_late)
    )


def test_holdout_labels_do_not_leak_into_classifier(spark, tmp_path):
    flights = _create_evening_delays_df(spark)
    relabeled = flights.withColumn(
        "arr_delay",
        F.when(F.col("fl_date") < TEST_FROM, F.col("arr_delay")).otherwise(99),
    )
    results = [
        late_arrival.train_and_score(df, str(tmp_path / name), TEST_FROM)
        for name, df in [("true", flights), ("flipped", relabeled)]
    ]
    assert_rows_equal(
        *[result.select("sched_dep", F.round("p_late", 4)) for result in results]
    )


def test_regression_outperforms_departure_delay_baseline(spark, tables):
    scored = _to_pandas(predictions.arrival_delay_regression(spark, tables))
    mae, baseline_mae = (
        (scored[name] - scored.arr_delay).abs().mean()
        for name in ("predicted_delay", "dep_delay")
    )
    assert len(scored) > 1000 and mae <= 0.85 * baseline_mae


@pytest.mark.parametrize(
    "model, output", [(late_arrival, "p_late"), (arrival_delay, "predicted_delay")]
)
def test_predictions_are_finite_without_training_rows_or_categorical_values(
    spark, tmp_path, model, output
):
    flights = records(
        spark,
        [
            dict(
                fl_date=TEST_FROM,
                dep_delay=2**31 - 1,
                taxi_out=2**31 - 1,
                arr_delay=-(2**31),
            )
        ],
    )
    [prediction] = _to_pandas(
        model.train_and_score(flights, str(tmp_path / "run"), TEST_FROM)
    )[output]
    assert np.isfinite(prediction)


def test_model_selection_records_every_run_and_selects_predictive_candidate(
    spark, tmp_path
):
    candidates = {
        "blind": Settings(["airline"], 1.0),
        "hourly": Settings(["dep_hour"], 1.0),
    }
    folds = [date(2017, 1, 1), date(2018, 5, 1), date(2018, 9, 1)]
    flights = _create_evening_delays_df(spark)
    runs = select_model(flights, str(tmp_path), folds, candidates)
    usable_folds = [(folds[1], 240, 246), (folds[2], 486, 245)]
    assert_rows_equal(
        runs.select("candidate", "test_from", "n_trained", "n_tested", "is_best"),
        [
            (name, *fold, name == "hourly")
            for name in candidates
            for fold in usable_folds
        ],
    )
    for run in runs.collect():
        assert (
            describe_run(spark, f"{tmp_path}/{run.run_folder}")["scores"]["log_loss"]
            == run.log_loss
        )
    assert describe_run(spark, f"{tmp_path}/best")["settings"]["candidate"] == "hourly"
    evening_df = late_arrival.predict(
        load_model(f"{tmp_path}/best"), flights.where(F.hour("sched_dep") == 20)
    )
    assert evening_df.first().p_late == pytest.approx(0.8, abs=0.06)


def test_selected_candidate_has_lowest_loss_across_folds(spark, small_tables):
    runs = _to_pandas(predictions.model_selection_runs(spark, small_tables))
    sql = "SELECT count(*) FROM flights WHERE arr_delay NOT NULL AND fl_date < ?"
    sizes = {
        day: connect(small_tables).execute(sql, [day]).fetchone()[0]
        for day in predictions.FOLD_STARTS
    }
    assert (
        len(runs) == runs.candidate.nunique() * len(sizes)
        and (runs.n_trained == runs.test_from.map(sizes)).all()
    )
    losses = (runs.log_loss * runs.n_tested).groupby(runs.candidate).sum()
    assert losses.nunique() > 1 and set(runs[runs.is_best].candidate) == {
        losses.idxmin()
    }


def test_regression_fits_large_airborne_delays(spark):
    flights = records(
        spark,
        [dict(fl_date=TEST_FROM, carrier="AA", dep_delay=0, taxi_out=10, arr_delay=310)]
        * 1000,
    )
    predicted = arrival_delay.predict(arrival_delay.fit(flights), flights)
    assert predicted.first().predicted_delay == pytest.approx(310, abs=3)


@pytest.mark.parametrize("missing_days", [0, 14])
def test_forecast_captures_strong_seasonality_and_ignores_data_gaps(
    spark, work, missing_days
):
    december = pd.date_range("2017-12-02", periods=28).date
    volumes = {
        day: 13 if day in december else 10
        for day in pd.date_range("2017-10-01", FORECAST_AFTER).date
    }
    volumes |= dict.fromkeys(december[:missing_days], 0)
    flights = records(
        spark,
        [
            dict(origin="ABR", fl_date=day)
            for day, n in volumes.items()
            for _ in range(n)
        ],
    )
    forecast = forecast_volumes(flights, work, FORECAST_AFTER)
    assert [row.forecast for row in forecast.collect()] == pytest.approx([13] * 28)


def test_model_selection_returns_no_runs_for_empty_input(spark, empty_tables):
    assert_rows_equal(predictions.model_selection_runs(spark, empty_tables), [])


def test_forecast_outperforms_seasonal_naive_baseline(spark, tables):
    sql = (
        "SELECT origin, fl_date FROM flights WHERE origin NOT NULL AND fl_date NOT NULL"
    )
    counts = Counter(connect(tables).sql(sql).fetchall())
    forecast = rows_of(predictions.origin_volume_forecast(spark, tables))
    origins = {origin for origin, day in counts if day <= FORECAST_AFTER}
    days = pd.date_range("2018-12-01", "2018-12-28").date
    assert_rows_equal(
        [row[:3] for row in forecast],
        [(origin, day, counts[origin, day]) for origin in origins for day in days],
    )
    last_week = {
        day: FORECAST_AFTER - timedelta(days=(FORECAST_AFTER - day).days % 7)
        for day in days
    }
    baseline_sse = sum(
        (counts[origin, last_week[day]] - actual) ** 2
        for origin, day, actual, _ in forecast
    )
    assert (
        sum((predicted - actual) ** 2 for *_, actual, predicted in forecast)
        < baseline_sse
    )


def test_forecast_captures_weekly_seasonality_and_closures_without_leakage(spark, work):
    days = pd.date_range("2018-09-01", FORECAST_AFTER).date
    past = [
        dict(origin="OPEN", fl_date=day)
        for day in days
        for _ in range(20 if day.weekday() == 5 else 60)
    ]
    past += [
        {**flight, "origin": "CLOSED"}
        for flight in past
        if flight["fl_date"] < date(2018, 10, 20)
    ]
    future = [
        dict(origin=origin, fl_date=date(2018, 12, 3))
        for origin in ["OPEN", "NEW"] * 500
    ]
    forecast, forecast_with_future_data = (
        forecast_volumes(records(spark, rows), work, FORECAST_AFTER).drop("n_actual")
        for rows in (past, past + future)
    )
    assert_rows_equal(forecast, forecast_with_future_data)
    for origin, day, predicted in rows_of(forecast):
        assert predicted == pytest.approx(
            0 if origin == "CLOSED" else 20 if day.weekday() == 5 else 60, abs=3
        )


def test_forecast_is_zero_for_single_old_flight(spark, work):
    forecast = forecast_volumes(
        records(spark, [dict(origin="", fl_date=date(2017, 1, 1))]),
        work,
        FORECAST_AFTER,
        days=2,
    )
    assert_rows_equal(forecast, [("", date(2018, 12, day), 0, 0.0) for day in (1, 2)])


def test_four_clusters_explain_at_least_40_percent_of_variance(spark, tables):
    clustered = _to_pandas(predictions.origin_clusters(spark, tables))
    sql = """SELECT origin, avg(dep_delay), avg(taxi_out), avg((arr_delay >= 15)::INT)
             FROM (SELECT origin, dep_delay, taxi_out, arr_delay FROM flights) WHERE COLUMNS(*) NOT NULL
             GROUP BY origin HAVING count(*) >= 20"""
    assert_rows_equal(
        clustered.drop(columns="cluster_id").itertuples(index=False),
        connect(tables).sql(sql).fetchall(),
    )
    features = clustered[["mean_dep_delay", "mean_taxi_out", "late_share"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(clustered.cluster_id).transform("mean")
    assert set(clustered.cluster_id) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.6 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("delays, groups", [([], 0), ([5, 5, 5], 1), ([5, 5, 9], 2)])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, work, delays, groups
):
    flights = [
        dict(origin=f"A{n}", dep_delay=delay, taxi_out=10, arr_delay=0)
        for n, delay in enumerate(delays)
    ] * 20
    clustered = _to_pandas(cluster_origins(records(spark, flights), work))
    assert len(clustered) == len(delays) and clustered.cluster_id.nunique() == groups
