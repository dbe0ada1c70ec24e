"""Reports on passenger wait time from request to pickup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.conform import with_typed
from curbflow.operators.places import ensure_zones
from curbflow.operators.ranking import exact_percentile, value_distribution
from curbflow.schemas import LONG_WAIT_SECONDS

WAIT_COLUMN = "request_to_pickup"


def daily_wait(trips: DataFrame, month: int = 1) -> DataFrame:
    """Return the mean wait for each day of ``month`` across all years, ordered by day."""
    month_trips = with_typed(trips, "date").filter(F.month("date") == month)
    return (
        with_typed(month_trips, WAIT_COLUMN)
        .groupBy(F.dayofmonth("date").alias("day"))
        .agg(F.avg(WAIT_COLUMN).alias("average_waiting_time"))
        .orderBy("day")
    )


def long_wait_days(
    trips: DataFrame, month: int = 1, seconds: float = LONG_WAIT_SECONDS
) -> DataFrame:
    """Filter ``daily_wait`` to days whose mean wait is strictly greater than ``seconds``."""
    return daily_wait(trips, month).filter(F.col("average_waiting_time") > seconds)


def long_wait_streaks(
    trips: DataFrame, seconds: float = LONG_WAIT_SECONDS, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive days on which a pickup location's mean wait exceeded ``seconds``."""
    days_over_threshold = (
        with_typed(trips.filter("pickup_location IS NOT NULL"), "date", WAIT_COLUMN)
        .filter("date IS NOT NULL")
        .groupBy("pickup_location", "date")
        .agg(F.avg(WAIT_COLUMN).alias("daily_wait"))
        .filter(F.col("daily_wait") > seconds)
    )
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    row_number = F.row_number().over(
        Window.partitionBy("pickup_location").orderBy("date")
    )
    return (
        days_over_threshold.withColumn("run", F.unix_date("date") - row_number)
        .groupBy("pickup_location", "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("daily_wait").alias("worst_daily_wait"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def wait_percentiles(
    trips: DataFrame,
    zones: DataFrame | None = None,
    percentiles: Sequence[int] = (50, 90, 99),
    seconds: float = LONG_WAIT_SECONDS,
) -> DataFrame:
    """Return exact wait percentiles and the long-wait share per pickup borough and time of day."""
    group_keys = ("Pickup_Borough", "time_of_day")
    long_wait_count = F.sum(
        F.when(F.col(WAIT_COLUMN) > seconds, F.col("frequency")).otherwise(0)
    )
    return (
        value_distribution(
            with_typed(ensure_zones(trips, zones, "pickup"), WAIT_COLUMN),
            group_keys,
            WAIT_COLUMN,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("wait_count"),
            *(
                exact_percentile(WAIT_COLUMN, pct).alias(f"p{pct}")
                for pct in percentiles
            ),
            (long_wait_count / F.sum("frequency")).alias("long_wait_share"),
        )
    )
