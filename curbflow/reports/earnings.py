"""Driver earnings reports by time of day and zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import HOUR_SECONDS
from curbflow.functions.measures import ratio_of_means
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import broadcast_if_small
from curbflow.schemas import ZONE_KEY


def _mean_by_time_of_day(trips: DataFrame, measure: str) -> DataFrame:
    avg_column = f"average_{measure}"
    return (
        with_typed(trips, measure)
        .groupBy("time_of_day")
        .agg(F.avg(measure).alias(avg_column))
        .orderBy(F.desc(avg_column), "time_of_day")
    )


def avg_pay_by_time_of_day(trips: DataFrame) -> DataFrame:
    """Return mean driver pay per time of day, highest first."""
    return _mean_by_time_of_day(trips, "driver_total_pay")


def avg_length_by_time_of_day(trips: DataFrame) -> DataFrame:
    """Return mean trip length in miles per time of day, longest first."""
    return _mean_by_time_of_day(trips, "trip_length")


def earning_per_mile(trips: DataFrame) -> DataFrame:
    """Return mean driver pay divided by mean trip length for each non-null time of day."""
    return (
        with_typed(
            trips.filter("time_of_day IS NOT NULL"), "driver_total_pay", "trip_length"
        )
        .groupBy("time_of_day")
        .agg(
            ratio_of_means("driver_total_pay", "trip_length").alias(
                "average_earning_per_mile"
            )
        )
    )


def zone_earning_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return driver pay per mile and per hour of ride time, by pickup zone and time of day."""
    pay_per_second = ratio_of_means("driver_total_pay", "total_ride_time")
    rates = (
        with_typed(trips, "driver_total_pay", "trip_length", "total_ride_time")
        .groupBy(F.col("pickup_location").alias(ZONE_KEY), "time_of_day")
        .agg(
            F.count("*").alias("trip_count"),
            ratio_of_means("driver_total_pay", "trip_length").alias("earning_per_mile"),
            (pay_per_second * HOUR_SECONDS).alias("earning_per_hour"),
        )
    )
    return broadcast_if_small(zones.select(ZONE_KEY, "Zone")).join(rates, ZONE_KEY)
