"""Model evaluation on a holdout set of trips.

Each ``score_*`` function returns one row: the ``model``, its ``metric``, the number of ``cases``,
the model's ``value`` and that of a naive ``baseline`` which it has to beat to be worth running.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.conform import with_typed
from curbflow.operators.ranking import (
    exact_percentile,
    with_running_totals,
    value_distribution,
)
from curbflow.reports.demand import count_daily_pickups
from curbflow.schemas import ZONE_KEY

HOLDOUT_START = datetime.date(2023, 5, 1)


def split_by_day(
    trips: DataFrame, cutoff_date: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split trips into training (before ``cutoff_date``) and holdout sets, dropping null dates."""
    typed = with_typed(trips, "date")
    return typed.filter(F.col("date") < cutoff_date), typed.filter(
        F.col("date") >= cutoff_date
    )


def score_ride_time(predictions: DataFrame, training_rides: DataFrame) -> DataFrame:
    """Compute mean absolute error in seconds, with the training median as the baseline."""
    distribution = value_distribution(training_rides, [], "total_ride_time")
    median = distribution.agg(exact_percentile("total_ride_time", 50)).scalar()
    return predictions.withColumn("median", median).selectExpr(
        "'ride_time' AS model",
        "'mean_absolute_error' AS metric",
        "count(*) AS cases",
        "avg(abs(predicted_ride_time - total_ride_time)) AS value",
        "avg(abs(median - total_ride_time)) AS baseline",
    )


def score_long_wait(predictions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, counting ties as half, with random guessing as the baseline."""
    class_counts = predictions.groupBy("probability").agg(
        F.expr("count_if(long_wait) AS long"),
        F.expr("count_if(NOT long_wait) AS short"),
    )
    concordant_pairs = "sum(long * (running_total - short / 2))"
    return with_running_totals(class_counts, [], ["probability"], "short").selectExpr(
        "'long_wait' AS model",
        "'roc_area' AS metric",
        "coalesce(sum(long + short), 0) AS cases",
        f"try_divide({concordant_pairs}, double(sum(long)) * sum(short)) AS value",
        "0.5D AS baseline",
    )


def score_demand_forecast(
    forecast: DataFrame,
    trips: DataFrame,
    start_date: datetime.date,
    lookback_weeks: int = 16,
) -> DataFrame:
    """Compute mean squared error, with each zone's trailing weekday mean as the baseline."""
    baseline = (
        count_daily_pickups(trips)
        .filter(F.datediff(F.lit(start_date), "date").between(1, 7 * lookback_weeks))
        .groupBy(ZONE_KEY, F.weekday("date").alias("weekday"))
        .agg((F.sum("trip_count") / lookback_weeks).alias("usual"))
    )
    return (
        forecast.withColumn("weekday", F.weekday("date"))
        .join(baseline, [ZONE_KEY, "weekday"], "left")
        .selectExpr(
            "'zone_demand' AS model",
            "'mean_squared_error' AS metric",
            "count(*) AS cases",
            "avg(pow(forecast - trip_count, 2)) AS value",
            "avg(pow(coalesce(usual, 0) - trip_count, 2)) AS baseline",
        )
    )
