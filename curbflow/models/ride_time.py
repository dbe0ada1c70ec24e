"""Ride time prediction.

The model is a ridge regression of log ride time on length, time of day, weekend and pickup and
dropoff areas. The log transform targets the typical ride and dampens tenfold recording errors.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import is_weekend
from curbflow.models.additive import SQUARED, AdditiveModel, fit_additive
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import checkpoint
from curbflow.operators.places import ensure_zones

_CATEGORICAL_FEATURES = (
    "time_of_day",
    "weekend",
    "Pickup_Borough",
    "Dropoff_Borough",
    "Pickup_service_zone",
)
_INTERACTIONS = ("time_of_day || weekend",)
# Log time is piecewise linear in log length, with knots at these distances in miles. The outer two
# give outlier lengths their own slopes, so they cannot distort the fit for realistic lengths.
_SPLINE_KNOTS = (0.02, 0.5, 2, 8, 200)
_LENGTH_TERMS = (
    "log_miles",
    *(f"greatest(log_miles - ln({miles}), 0)" for miles in _SPLINE_KNOTS),
)
# Weight, in rides, of the prior that shrinks effects towards zero.
_PRIOR_WEIGHT = 0.5
# Scores are clipped to this magnitude so that exp(score) remains a finite, positive double.
_MAX_EXPONENT = 700
_FALLBACK_MODEL = AdditiveModel(math.log(300), {"log_miles": 1.0})


def _with_features(trips: DataFrame, zones: DataFrame | None) -> DataFrame:
    return with_typed(ensure_zones(trips, zones), "date", "trip_length").withColumns(
        {"log_miles": F.ln("trip_length"), "weekend": is_weekend("date")}
    )


def filter_valid_rides(trips: DataFrame) -> DataFrame:
    """Return trips with a positive length and ride time."""
    typed = with_typed(trips, "trip_length", "total_ride_time")
    return typed.filter("trip_length > 0 AND total_ride_time > 0")


def fit_ride_time(trips: DataFrame, zones: DataFrame | None = None) -> AdditiveModel:
    """Fit the model on all valid rides, aggregating similar ones into weighted groups in one pass.

    With no valid rides, fall back to a model that assumes five minutes per mile.
    """
    groups = checkpoint(
        _with_features(filter_valid_rides(trips), zones)
        .groupBy(*_CATEGORICAL_FEATURES, F.expr("floor(log_miles * 4) AS length_band"))
        .agg(
            F.count("*").alias("weight"),
            F.avg("log_miles").alias("log_miles"),
            F.avg(F.ln("total_ride_time")).alias("label"),
        )
    )
    if not groups.row_count:
        return _FALLBACK_MODEL
    categorical = (*_CATEGORICAL_FEATURES, *_INTERACTIONS)
    return fit_additive(groups.rows, _LENGTH_TERMS, categorical, SQUARED, _PRIOR_WEIGHT)


def predict_ride_time(
    model: AdditiveModel, trips: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Add ``predicted_ride_time``, which is finite and positive for trips of positive length."""
    exponent = f"if(abs(score) > {_MAX_EXPONENT}, sign(score) * {_MAX_EXPONENT}, score)"
    seconds = F.expr(f"exp({exponent}) AS predicted_ride_time")
    return model.with_score(_with_features(trips, zones)).select(
        *trips.columns, seconds
    )
