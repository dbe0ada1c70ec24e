"""Test models against reference solutions, for holdout accuracy and for data leakage."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.models import additive, zone_clusters
from curbflow.models.additive import AdditiveModel
from curbflow.models.anomalies import trip_anomaly_scores
from curbflow.models.demand_forecast import forecast_zone_demand
from curbflow.models.driver_pay import fit_driver_pay
from curbflow.models.holdout import HOLDOUT_START, score_long_wait, split_by_day
from curbflow.models.long_wait import fit_long_wait, predict_long_wait, with_long_wait
from curbflow.models.ride_time import fit_ride_time, predict_ride_time
from curbflow.models.zone_clusters import SHARES, cluster_profiles
from curbflow.operators.lineage import checkpoint
from curbflow.plans import models
from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.sources.tables import read_table
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    to_epoch_string,
    make_df,
    make_trip,
    collect_tuples,
    write_tables,
    make_zone_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_trip_ctes(sql)).fetchall()


def test_driver_pay_model_matches_least_squares(spark, data_dir):
    sql = """SELECT business, list([1, trip_length, total_ride_time / 60, driver_total_pay])
        FROM typed WHERE trip_length > 0 AND total_ride_time > 0 AND driver_total_pay > 0
        GROUP BY 1 HAVING count(*) >= 30"""
    trips = {business: np.array(rows) for business, rows in exact(data_dir, sql)}
    for business, *actual in collect_tuples(models.driver_pay_model(spark, data_dir)):
        rows = trips.pop(business)
        weights, (sse,), *_ = np.linalg.lstsq(rows[:, :3], rows[:, 3])
        assert actual == pytest.approx(
            [len(rows), *weights, (sse / len(rows)) ** 0.5], rel=1e-8
        )
    assert not trips


def test_driver_pay_coefficients_are_null_when_rank_deficient(spark):
    rides = [(n / 10, n % 7 + 1.0) for n in range(1, 31)]
    rows = [
        ("exact", miles, 60 * mins, 2 + 1.5 * miles + 0.5 * mins)
        for miles, mins in rides
    ]
    rows += [("collinear", n / 10, 7.0 * n + 5, 3.0 + n % 4) for n in range(1, 31)]
    rows += [("constant", 0.1, 7.0 * n, 3.0 + n) for n in range(1, 31)]
    rows += [("too few", n / 10, 60.0 * (n % 7 + 1), 3.0) for n in range(1, 30)]
    columns = ["business", "trip_length", "total_ride_time", "driver_total_pay"]
    coefficients = fit_driver_pay(spark.createDataFrame(rows, columns))
    actual = {row[0]: row[2:] for row in collect_tuples(coefficients)}
    assert actual.pop("exact") == pytest.approx((2, 1.5, 0.5, 0))
    assert actual == {"collinear": (None,) * 4, "constant": (None,) * 4}


def test_every_holdout_ride_gets_a_positive_finite_prediction(spark, data_dir):
    predictions = models.ride_time_model(spark, data_dir)
    sql = """SELECT pickup_location, dropoff_location, time_of_day, date,
            trip_length, total_ride_time
        FROM typed WHERE date >= '2023-05-01' AND trip_length > 0 AND total_ride_time > 0"""
    valid_df = predictions.where("predicted_ride_time BETWEEN 1 AND 86400")
    assert_matches_sql(
        valid_df.drop("predicted_ride_time"), with_trip_ctes(sql), data_dir
    )


def test_every_holdout_wait_gets_a_valid_probability(spark, data_dir):
    predictions = models.long_wait_classifier(spark, data_dir)
    sql = """SELECT business, pickup_location, time_of_day, date,
            request_to_pickup > 300 AS long_wait
        FROM typed WHERE date >= '2023-05-01' AND request_to_pickup IS NOT NULL"""
    valid_df = predictions.where("probability BETWEEN 0 AND 1")
    assert_matches_sql(valid_df.drop("probability"), with_trip_ctes(sql), data_dir)


def test_forecast_covers_every_zone_and_holdout_day(spark, data_dir):
    forecast = models.zone_demand_forecast(spark, data_dir)
    sql = """SELECT LocationID, date, count(src) AS trip_count
        FROM (SELECT LocationID, DATE '2023-05-01' + unnest(range(31))::INT AS date FROM zones)
        LEFT JOIN (SELECT src AS LocationID, * FROM enriched) USING (LocationID, date)
        GROUP BY 1, 2"""
    valid_df = forecast.where("forecast BETWEEN 0 AND 1e9")
    assert_matches_sql(valid_df.drop("forecast"), with_trip_ctes(sql), data_dir)


@pytest.fixture(scope="module")
def scorecard(spark, sample_dir):
    rows = models.model_scorecard(spark, sample_dir).collect()
    return {row.model: (row.cases, row.value, row.baseline) for row in rows}


def test_ride_time_model_beats_median_baseline(spark, sample_dir, scorecard):
    rides = models.ride_time_model(spark, sample_dir).toArrow().to_pandas()
    sql = """SELECT quantile_disc(total_ride_time, 0.5) FROM typed
        WHERE date < '2023-05-01' AND trip_length > 0 AND total_ride_time > 0"""
    mae = (rides.predicted_ride_time - rides.total_ride_time).abs().mean()
    baseline_mae = (exact(sample_dir, sql)[0][0] - rides.total_ride_time).abs().mean()
    assert mae <= 0.4 * baseline_mae
    assert scorecard["ride_time"] == pytest.approx((len(rides), mae, baseline_mae))


def test_long_wait_classifier_has_high_auc_and_is_calibrated(
    spark, sample_dir, scorecard
):
    trips = models.long_wait_classifier(spark, sample_dir).toArrow().to_pandas()
    positives = trips.long_wait.sum()
    negatives = (~trips.long_wait).sum()
    rank_sum = trips.probability.rank()[trips.long_wait].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.8 and abs(trips.probability.mean() - trips.long_wait.mean()) <= 0.03
    assert scorecard["long_wait"] == pytest.approx((len(trips), auc, 0.5), rel=1e-3)


def test_long_wait_classifier_is_robust_to_replicated_rare_categories(
    spark, sample_dir
):
    trips, zones = (read_table(spark, sample_dir, name) for name in ("trips", "zones"))
    train_df, holdout_df = map(with_long_wait, split_by_day(trips, HOLDOUT_START))
    model = fit_long_wait(train_df.selectExpr("*", "explode(sequence(1, 50))"), zones)
    assert (
        score_long_wait(predict_long_wait(model, holdout_df, zones)).first().value
        >= 0.8
    )


def test_forecast_beats_weekday_mean_baseline(spark, sample_dir, scorecard):
    sql = """SELECT src, isodow(date), count(*) / 16 FROM enriched
        WHERE date BETWEEN '2023-01-09' AND '2023-04-30' GROUP BY 1, 2"""
    means = {(zone, weekday): mean for zone, weekday, mean in exact(sample_dir, sql)}
    rows = collect_tuples(models.zone_demand_forecast(spark, sample_dir))
    mse = np.mean([(forecast - count) ** 2 for *_, count, forecast in rows])
    baseline_mse = np.mean(
        [(means.get((z, day.isoweekday()), 0) - n) ** 2 for z, day, n, _ in rows]
    )
    assert mse <= baseline_mse
    assert scorecard["zone_demand"] == pytest.approx((len(rows), mse, baseline_mse))


@pytest.mark.parametrize(
    "query",
    [models.ride_time_model, models.long_wait_classifier, models.zone_demand_forecast],
)
def test_holdout_trips_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query
):
    tables = make_edge_case_tables()
    outcome = {
        "trip_length": "3",
        "total_ride_time": "50000",
        "request_to_pickup": "9000",
    }
    tables["trips"] += [
        make_trip(1, 2, business="Uber", date=to_epoch_string("2023-05-01"), **outcome)
    ] * 500
    day = F.unix_date("date")
    before, after = (
        {
            tuple(row[:-1]): row[-1]
            for row in query(spark, input_dir)
            .drop("trip_count")
            .withColumn("date", day)
            .collect()
        }
        for input_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert before and {key: after[key] for key in before} == pytest.approx(
        before, rel=1e-6
    )


@pytest.mark.parametrize("earlier", [0, 1])
def test_models_predict_with_zero_or_one_training_row(spark, earlier):
    trip = make_trip(
        1, 1, date="0", trip_length="2", total_ride_time="600", request_to_pickup="1"
    )
    train_df = make_df(spark, "trips", [trip] * earlier)
    holdout_df = make_df(spark, "trips", [trip])
    zones = make_df(spark, "zones", make_zone_rows([1]))
    ride_time_df = predict_ride_time(fit_ride_time(train_df, zones), holdout_df, zones)
    assert ride_time_df.first().predicted_ride_time == pytest.approx(600)
    wait_df = predict_long_wait(
        fit_long_wait(with_long_wait(train_df), zones), holdout_df, zones
    )
    assert wait_df.first().probability == pytest.approx(1 / (2 + earlier))


def test_saved_model_round_trips_and_ignores_unseen_categories(spark, tmp_path):
    effects = spark.createDataFrame(
        [("0=a", 10.0), ("0", 100.0), ("0=", 1000.0)], ["token", "effect"]
    )
    AdditiveModel(1.0, {"x": 2.0}, ["label"], checkpoint(effects)).save(
        spark, str(tmp_path)
    )
    restored = AdditiveModel.load(spark, str(tmp_path))
    df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, ""), (4, "new")], ["x", "label"]
    )
    scored = restored.with_score(df).orderBy("x")
    assert [row.score for row in scored.collect()] == [13, 105, 1007, 9]


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    zones = models.zone_profile_clusters(spark, sample_dir).toArrow().to_pandas()
    profiles = zones[list(SHARES)].to_numpy()
    assert set(zones.cluster) == {0, 1, 2, 3} and np.allclose(profiles.sum(axis=1), 1)
    centroids = zones.groupby("cluster")[list(SHARES)].mean().to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(zones)), zones.cluster]
    assert np.allclose(assigned_distances, distances.min(axis=1))
    assert (assigned_distances**2).sum() <= 0.25 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, kinds):
    shares = [0.0, 1.0, 0.999, 0.9989][:kinds]
    rows = [(share, 1 - share, 0.0, 0.0) for share in [0.0] * 30 + shares]
    clustered = cluster_profiles(spark.createDataFrame(rows, SHARES))
    assert {row.cluster for row in clustered.collect()} == set(range(kinds))


def test_injected_outliers_get_the_highest_anomaly_scores(spark):
    rng = random.Random(5)
    rates = {
        "trip_length": 1,
        "total_ride_time": 240,
        "passenger_fare": 5,
        "driver_total_pay": 4,
    }

    def make_noisy_trip(dropoff, miles, business="ordinary", **factors):
        measures = {
            name: str(miles * rate * rng.uniform(0.9, 1.1) * factors.get(name, 1))
            for name, rate in rates.items()
        }
        return make_trip(0, dropoff, business=business, **measures)

    trips = [make_noisy_trip(zone, zone) for zone in range(1, 20) for _ in range(30)]
    trips += [make_noisy_trip("rare route", 12), {"business": "unreadable"}]
    trips += [
        make_noisy_trip(3, 3, "fare", passenger_fare=10),
        make_noisy_trip(4, 4, "zero", total_ride_time=0),
    ]
    trips += [make_noisy_trip(1, 15, "too long for its route")]
    zones = make_df(spark, "zones", make_zone_rows(range(20)))
    scored = trip_anomaly_scores(make_df(spark, "trips", trips), zones).collect()
    assert len(scored) == len(trips)
    flagged = {row.business: row.main_reason for row in scored if row.anomaly_score > 3}
    assert flagged.keys() == {"fare", "zero", "too long for its route"}
    assert flagged["too long for its route"] == "length" and flagged["fare"].startswith(
        "fare"
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scored = models.trip_anomaly_scores(spark, data_dir).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    assert [(scored.count(),)] == exact(data_dir, "SELECT count(*) FROM trips")


def test_extreme_outlier_does_not_make_driver_pay_fit_rank_deficient(spark):
    miles, minutes = np.random.default_rng(0).uniform(1, 30, (2, 200))
    rows = np.c_[miles, minutes, 2 + 1.5 * miles + 0.5 * minutes]
    rows = np.vstack([rows, [999_999_999, 999_999_999 / 60, 20]])
    trips = spark.createDataFrame(
        [("A", length, 60 * time, pay) for length, time, pay in rows.tolist()],
        ["business", "trip_length", "total_ride_time", "driver_total_pay"],
    )
    weights, (sse,), *_ = np.linalg.lstsq(np.c_[np.ones(201), rows[:, :2]], rows[:, 2])
    expected = [*weights, (sse / 201) ** 0.5]
    assert fit_driver_pay(trips).first()[2:] == pytest.approx(expected, rel=1e-6)


def test_high_cardinality_locations_get_separate_effects(spark):
    trips = spark.range(6000 * 20).selectExpr(
        "string(id % 6000) AS pickup_location",
        "id % 2 = 0 AS long_wait",
        "DATE '2023-01-02' AS date",
        "'A' AS business",
        "'night' AS time_of_day",
    )
    zones = make_df(spark, "zones", [])
    predictions = predict_long_wait(fit_long_wait(trips, zones), trips, zones)
    assert predictions.where(
        "if(long_wait, probability, 1 - probability) < 0.7"
    ).isEmpty()


def test_additive_fit_converges_to_ridge_solution(spark, monkeypatch):
    rng = np.random.default_rng(1)
    zone = rng.integers(0, 8, 200)
    x = rng.normal(size=200)
    label = 3 + 2 * x + zone % 3 + rng.normal(size=200)
    design = np.c_[np.ones(200), x, np.eye(8)[zone], np.eye(2)[zone // 4]]
    ridge = np.linalg.solve(
        design.T @ design + np.diag([0] + [5] * 11), design.T @ label
    )
    df = spark.createDataFrame(np.c_[zone, x, label].tolist(), ["zone", "x", "label"])
    fit_args = (
        df.withColumn("weight", F.lit(1)),
        ["x"],
        ["zone", "zone < 4"],
        additive.SQUARED,
        5,
    )
    scored = additive.fit_additive(*fit_args).with_score(df).sort("x")
    expected = (design @ ridge)[np.argsort(x)]
    assert [row.score for row in scored.collect()] == pytest.approx(expected, abs=0.01)
    monkeypatch.setattr(additive, "MOST_ROUNDS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        additive.fit_additive(*fit_args)


def test_forecast_uses_old_trips_and_tolerates_an_outlier_date(spark):
    def get_mean_forecasts(*extra_days_before):
        def to_trip_date(days_before):
            return to_epoch_string(str(HOLDOUT_START - datetime.timedelta(days_before)))

        rides = [make_trip(1, 1, date=to_trip_date(days)) for days in range(1, 57)] * 10
        rides += [
            make_trip(2, 1, date=to_trip_date(days)) for days in extra_days_before
        ]
        zones = make_df(spark, "zones", make_zone_rows([1, 2]))
        forecast = forecast_zone_demand(
            make_df(spark, "trips", rides), zones, HOLDOUT_START, 7
        )
        return dict(forecast.groupBy("LocationID").avg("forecast").collect())

    assert get_mean_forecasts(19_478) == pytest.approx({"1": 10, "2": 0}, abs=1e-6)
    assert get_mean_forecasts(200)["2"] > 1e-3


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(zone_clusters, "MOST_ROUNDS", 1)
    monkeypatch.setattr(zone_clusters, "MOST_FAILED_RUNS", 0)
    profiles = spark.createDataFrame(
        [(n / 9, 1 - n / 9, 0.0, 0.0) for n in range(10)], SHARES
    )
    with pytest.raises(RuntimeError, match="not converged"):
        cluster_profiles(profiles, restarts=1)
