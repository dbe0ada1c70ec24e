"""Queries on driver earnings."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports import earnings
from curbflow.sources.tables import read_trips, read_zones


def avg_pay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean driver pay by time of day."""
    return earnings.avg_pay_by_time_of_day(read_trips(spark, data_dir))


AVG_PAY_BY_TIME_OF_DAY_SQL = with_trip_ctes(
    """
    SELECT time_of_day, avg(driver_total_pay) AS average_driver_total_pay FROM typed GROUP BY 1"""
)


def avg_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip length by time of day."""
    return earnings.avg_length_by_time_of_day(read_trips(spark, data_dir))


AVG_LENGTH_BY_TIME_OF_DAY_SQL = with_trip_ctes(
    """
    SELECT time_of_day, avg(trip_length) AS average_trip_length FROM typed GROUP BY 1"""
)


def earning_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver earnings per mile by time of day."""
    return earnings.earning_per_mile(read_trips(spark, data_dir))


EARNING_PER_MILE_SQL = with_trip_ctes("""
    SELECT time_of_day,
        avg(driver_total_pay) / nullif(avg(trip_length), 0) AS average_earning_per_mile
    FROM typed WHERE time_of_day IS NOT NULL GROUP BY 1""")


def zone_earning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver earnings per mile and per hour by pickup zone and time of day."""
    return earnings.zone_earning_rates(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


ZONE_EARNING_RATES_SQL = with_trip_ctes("""
    SELECT src AS LocationID, Pickup_Zone AS Zone, time_of_day, count(*) AS trip_count,
        avg(driver_total_pay) / nullif(avg(trip_length), 0) AS earning_per_mile,
        3600 * avg(driver_total_pay) / nullif(avg(total_ride_time), 0) AS earning_per_hour
    FROM enriched WHERE src IS NOT NULL GROUP BY ALL""")
