"""Predict the probability of a long passenger wait.

The model is a logistic regression on business, pickup zone and area, time of day and weekend.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import is_weekend
from curbflow.models.additive import LOGISTIC, AdditiveModel, fit_additive
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import checkpoint
from curbflow.operators.places import ensure_zones, sum_by_place
from curbflow.schemas import LONG_WAIT_SECONDS

_CATEGORICAL_FEATURES = (
    "business",
    "pickup_location",
    "Pickup_Borough",
    "Pickup_service_zone",
    "time_of_day",
    "weekend",
)
# Inverse variance, in log odds, of the normal prior that shrinks rare categories towards zero.
_L2_PENALTY = 4.0


def with_long_wait(trips: DataFrame, seconds: float = LONG_WAIT_SECONDS) -> DataFrame:
    """Drop trips with a null wait and flag waits over ``seconds`` as ``long_wait``."""
    valid_df = with_typed(trips, "request_to_pickup").filter(
        "request_to_pickup IS NOT NULL"
    )
    return valid_df.withColumn("long_wait", F.col("request_to_pickup") > seconds)


def _with_weekend(trips: DataFrame) -> DataFrame:
    return with_typed(trips, "date").withColumn("weekend", is_weekend("date"))


def fit_long_wait(
    training_df: DataFrame, zones: DataFrame | None = None
) -> AdditiveModel:
    """Fit the log odds of ``long_wait`` on all given trips.

    Trips with identical features and label are aggregated in one pass, so the solver iterates only
    over weighted groups. If either class is missing, return an intercept-only model of the smoothed
    log odds.
    """
    examples = _with_weekend(training_df).withColumn(
        "label", F.col("long_wait").cast("int")
    )
    groups = checkpoint(
        sum_by_place(
            examples,
            zones,
            [*_CATEGORICAL_FEATURES, "label"],
            F.count("*").alias("weight"),
        ),
        long=F.expr("coalesce(sum(weight * label), 0)"),
        short=F.expr("coalesce(sum(weight * (1 - label)), 0)"),
    )
    long_count = groups.metrics["long"]
    short_count = groups.metrics["short"]
    if not (long_count and short_count):
        return AdditiveModel(math.log((long_count + 1) / (short_count + 1)))
    return fit_additive(groups.rows, (), _CATEGORICAL_FEATURES, LOGISTIC, _L2_PENALTY)


def predict_long_wait(
    model: AdditiveModel, trips: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Add the predicted ``probability`` of a long wait to each trip."""
    scored = model.with_score(_with_weekend(ensure_zones(trips, zones, "pickup")))
    return scored.select(*trips.columns, F.expr("1 / (1 + exp(-score)) AS probability"))
