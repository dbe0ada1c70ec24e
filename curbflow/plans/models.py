"""Queries that fit and apply models. Predictive models train on data before May 2023 by default."""

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession

from curbflow.models import (
    anomalies,
    demand_forecast,
    driver_pay,
    holdout,
    zone_clusters,
)
from curbflow.models.holdout import HOLDOUT_START, split_by_day
from curbflow.models.long_wait import fit_long_wait, predict_long_wait, with_long_wait
from curbflow.models.ride_time import (
    fit_ride_time,
    predict_ride_time,
    filter_valid_rides,
)
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import write_intermediate
from curbflow.schemas import ROUTE_KEY, TRIP_LABELS
from curbflow.sources.tables import read_trips, read_zones


def driver_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a driver pay model per business: base pay, rate per mile and rate per minute."""
    return driver_pay.fit_driver_pay(read_trips(spark, data_dir))


def _predict_holdout_ride_times(
    trips: DataFrame, zones: DataFrame, first_day: datetime.date
) -> DataFrame:
    train_df, holdout_df = split_by_day(trips, first_day)
    return predict_ride_time(
        fit_ride_time(train_df, zones), filter_valid_rides(holdout_df), zones
    )


def _predict_holdout_long_waits(
    trips: DataFrame, zones: DataFrame, first_day: datetime.date
) -> DataFrame:
    train_df, holdout_df = map(with_long_wait, split_by_day(trips, first_day))
    return predict_long_wait(fit_long_wait(train_df, zones), holdout_df, zones)


def _forecast_month(
    trips: DataFrame, zones: DataFrame, first_day: datetime.date
) -> DataFrame:
    _, days_in_month = calendar.monthrange(first_day.year, first_day.month)
    return demand_forecast.forecast_zone_demand(trips, zones, first_day, days_in_month)


def ride_time_model(
    spark: SparkSession, data_dir: str, first_day: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Train on rides before ``first_day`` and predict the duration of the holdout rides."""
    return _predict_holdout_ride_times(
        read_trips(spark, data_dir), read_zones(spark, data_dir), first_day
    ).select(
        *ROUTE_KEY,
        "time_of_day",
        "date",
        "trip_length",
        "total_ride_time",
        "predicted_ride_time"
    )


def long_wait_classifier(
    spark: SparkSession, data_dir: str, first_day: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of a wait over 300 seconds for each holdout trip."""
    return _predict_holdout_long_waits(
        read_trips(spark, data_dir), read_zones(spark, data_dir), first_day
    ).select(
        "business", "pickup_location", "time_of_day", "date", "long_wait", "probability"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Return a one-month forecast of daily pickups per zone, alongside the actuals."""
    return _forecast_month(
        read_trips(spark, data_dir), read_zones(spark, data_dir), first_day
    )


def model_scorecard(
    spark: SparkSession, data_dir: str, first_day: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Evaluate the three predictive models against naive baselines on the holdout set."""
    typed_cols = ("date", "trip_length", "total_ride_time", "request_to_pickup")
    projected_df = with_typed(read_trips(spark, data_dir), *typed_cols).select(
        *TRIP_LABELS, *typed_cols
    )
    trips = write_intermediate(projected_df, "scored-trips")
    zones = read_zones(spark, data_dir)
    train_df, _ = split_by_day(trips, first_day)
    forecast = _forecast_month(trips, zones, first_day)
    return (
        holdout.score_ride_time(
            _predict_holdout_ride_times(trips, zones, first_day),
            filter_valid_rides(train_df),
        )
        .union(
            holdout.score_long_wait(
                _predict_holdout_long_waits(trips, zones, first_day)
            )
        )
        .union(holdout.score_demand_forecast(forecast, trips, first_day))
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by the time-of-day distribution of their pickups."""
    profiles = zone_clusters.build_zone_profiles(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return zone_clusters.cluster_profiles(profiles)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip by how anomalous its length, duration, fare and pay are for its route."""
    return anomalies.trip_anomaly_scores(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
