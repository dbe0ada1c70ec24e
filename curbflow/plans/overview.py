"""Queries for totals, summaries and distributions across all trips."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports import monthly, overview
from curbflow.sources.tables import read_trips, read_zones


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips after both zone joins. The result must equal the input row count."""
    return overview.trip_row_count(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


TRIP_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM trips"


def monthly_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly trips, fares, pay, profit, margin, market share and growth per business."""
    return monthly.monthly_business_summary(read_trips(spark, data_dir))


MONTHLY_BUSINESS_SUMMARY_SQL = with_trip_ctes("""
    WITH totals AS (
        SELECT business, year(date) AS year, month(date) AS month, count(*) AS trip_count,
            round(sum(passenger_fare), 2) AS total_fare,
            round(sum(driver_total_pay), 2) AS total_earnings,
            round(sum(rideshare_profit), 2) AS total_profit
        FROM typed WHERE date IS NOT NULL GROUP BY ALL)
    SELECT t.*, t.total_profit / nullif(t.total_fare, 0) AS profit_margin,
        t.trip_count / sum(t.trip_count) OVER (PARTITION BY t.year, t.month) AS trip_share,
        t.trip_count / b.trip_count - 1 AS trip_growth
    FROM totals t LEFT JOIN totals b ON b.business IS NOT DISTINCT FROM t.business
        AND b.year * 12 + b.month + 1 = t.year * 12 + t.month""")


def trip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trips, pay and wait by business, month, pickup borough and time of day."""
    return overview.trip_cube(read_trips(spark, data_dir), read_zones(spark, data_dir))


TRIP_CUBE_SQL = with_trip_ctes("""
    SELECT grouping(business, month, Pickup_Borough, time_of_day) AS level,
        business, month, Pickup_Borough, time_of_day, count(*) AS trip_count,
        round(sum(driver_total_pay), 2) AS total_earnings,
        avg(request_to_pickup) AS average_waiting_time
    FROM (SELECT *, month(date) AS month FROM enriched)
    GROUP BY CUBE (business, month, Pickup_Borough, time_of_day) HAVING count(*) > 0""")


def trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of trip length, wait time and driver pay per business."""
    return overview.trip_histograms(read_trips(spark, data_dir))


TRIP_HISTOGRAMS_SQL = with_trip_ctes("""
    SELECT business, measure, if(value < 0, -1, least(floor(value / width), 100))::INT AS bin,
        count(*) AS trip_count,
        count(*) / sum(count(*)) OVER (PARTITION BY business, measure) AS share
    FROM (
        SELECT business, 'trip_length' AS measure, trip_length AS value, 1 AS width FROM typed
        UNION ALL SELECT business, 'request_to_pickup', request_to_pickup, 60 FROM typed
        UNION ALL SELECT business, 'driver_total_pay', driver_total_pay, 5 FROM typed)
    WHERE value IS NOT NULL GROUP BY 1, 2, 3""")
