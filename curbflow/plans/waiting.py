"""Queries on passenger wait times."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports import waiting
from curbflow.sources.tables import read_trips, read_zones


def long_wait_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in January with a mean wait above 300 seconds."""
    return waiting.long_wait_days(read_trips(spark, data_dir))


LONG_WAIT_DAYS_SQL = with_trip_ctes("""
    SELECT day(date) AS day, avg(request_to_pickup) AS average_waiting_time
    FROM typed WHERE month(date) = 1 GROUP BY 1 HAVING average_waiting_time > 300""")


def long_wait_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with a mean wait above 300 seconds per pickup location."""
    return waiting.long_wait_streaks(read_trips(spark, data_dir))


LONG_WAIT_STREAKS_SQL = with_trip_ctes("""
    WITH slow AS (
        SELECT pickup_location, date, avg(request_to_pickup) AS wait FROM typed
        WHERE pickup_location IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING wait > 300),
    openings AS (
        SELECT pickup_location, date AS first_day FROM slow s WHERE NOT EXISTS (
            FROM slow b WHERE b.pickup_location = s.pickup_location AND b.date = s.date - 1))
    SELECT s.pickup_location, first_day, max(date) AS last_day, count(*) AS day_count,
        max(wait) AS worst_daily_wait
    FROM slow s ASOF JOIN openings o ON o.pickup_location = s.pickup_location AND date >= first_day
    GROUP BY 1, 2 HAVING count(*) >= 2""")


def wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 wait times per pickup borough and time of day."""
    return waiting.wait_percentiles(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


WAIT_PERCENTILES_SQL = with_trip_ctes("""
    SELECT Pickup_Borough, time_of_day, n AS wait_count, waits[(50 * n + 99) // 100] AS p50,
        waits[(90 * n + 99) // 100] AS p90, waits[(99 * n + 99) // 100] AS p99, long_wait_share
    FROM (
        SELECT Pickup_Borough, time_of_day, count(*) AS n,
            list_sort(list(request_to_pickup)) AS waits,
            avg((request_to_pickup > 300)::INT) AS long_wait_share
        FROM enriched WHERE request_to_pickup IS NOT NULL GROUP BY 1, 2)""")
