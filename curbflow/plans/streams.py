"""Streaming queries that process all available files and return their stored output.

When rerun with the same ``output_dir``, each resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from curbflow.jobs.destinations import resolve_output_path
from curbflow.plans.loading import ENRICH_TRIPS_SQL
from curbflow.plans.sql_parts import with_trip_ctes, typed_sql
from curbflow.sources.tables import read_table_stream, read_zones
from curbflow.streaming import feed, trips, waits


def stream_enrich_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming trips and append them to a table exactly once."""
    path = resolve_output_path(spark, output_dir, "live-trips")
    trip_stream = read_table_stream(spark, data_dir, "trips")
    trips.start_enriched_trips(
        trip_stream, read_zones(spark, data_dir), path
    ).awaitTermination()
    return trips.read_enriched_trips(spark, path)


STREAM_ENRICH_TRIPS_SQL = ENRICH_TRIPS_SQL


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly trip counts, profit and driver pay per business from the trip stream."""
    path = resolve_output_path(spark, output_dir, "live-totals")
    trips.start_monthly_totals(
        read_table_stream(spark, data_dir, "trips"), path
    ).awaitTermination()
    return trips.read_monthly_totals(spark, path)


STREAM_MONTHLY_TOTALS_SQL = with_trip_ctes("""
    SELECT business, month(date) AS month, count(*) AS trip_count,
        round(sum(rideshare_profit), 2) AS total_profit,
        round(sum(driver_total_pay), 2) AS total_earnings
    FROM typed GROUP BY ALL""")


def stream_demand_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pickups and mean wait per borough in one-hour windows sliding every 15 minutes."""
    path = resolve_output_path(spark, output_dir, "live-demand")
    trip_stream = read_table_stream(spark, data_dir, "trips")
    trips.start_demand_windows(
        trip_stream, read_zones(spark, data_dir), path
    ).awaitTermination()
    return trips.read_demand_windows(spark, path)


STREAM_DEMAND_WINDOWS_SQL = with_trip_ctes("""
    SELECT Pickup_Borough, to_timestamp((floor(start / 900) - back) * 900) AS window_start,
        count(*) AS trip_count, avg(request_to_pickup) AS average_waiting_time
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM enriched)
    WHERE start IS NOT NULL GROUP BY ALL""")


def stream_top_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the 10 busiest zone-to-zone routes per month from the trip stream."""
    path = resolve_output_path(spark, output_dir, "live-routes")
    trip_stream = read_table_stream(spark, data_dir, "trips")
    trips.start_top_routes(
        trip_stream, read_zones(spark, data_dir), path
    ).awaitTermination()
    return trips.read_top_routes(spark, path)


STREAM_TOP_ROUTES_SQL = with_trip_ctes("""
    SELECT year, month, row_number() OVER (
            PARTITION BY year, month ORDER BY total_count DESC, Route NULLS LAST) AS position,
        Route, uber_count, lyft_count, total_count
    FROM (
        SELECT year(date) AS year, month(date) AS month,
            Pickup_Zone || ' to ' || Dropoff_Zone AS Route,
            count(*) FILTER (business = 'Uber') AS uber_count,
            count(*) FILTER (business = 'Lyft') AS lyft_count, count(*) AS total_count
        FROM enriched WHERE date IS NOT NULL AND business IN ('Uber', 'Lyft') GROUP BY ALL)
    QUALIFY position <= 10""")


def stream_long_wait_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each borough and day with a mean wait above 300 seconds."""
    path = resolve_output_path(spark, output_dir, "live-alerts")
    trip_stream = read_table_stream(spark, data_dir, "trips")
    waits.start_long_wait_alerts(
        trip_stream, read_zones(spark, data_dir), path
    ).awaitTermination()
    return waits.read_long_wait_alerts(spark, path)


STREAM_LONG_WAIT_ALERTS_SQL = with_trip_ctes(
    """
    SELECT Pickup_Borough, date, count(request_to_pickup) AS wait_count,
        avg(request_to_pickup) AS average_waiting_time
    FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2 HAVING average_waiting_time > 300"""
)


def stream_long_wait_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize incoming long-wait trips by pickup location."""
    path = resolve_output_path(spark, output_dir, "live-spells")
    trip_stream = read_table_stream(spark, data_dir, "trips")
    waits.start_long_wait_spells(trip_stream, path).awaitTermination()
    return waits.read_long_wait_spells(spark, path)


STREAM_LONG_WAIT_SPELLS_SQL = with_trip_ctes("""
    SELECT pickup_location, to_timestamp(min(start)) AS first_start,
        to_timestamp(max(start)) AS last_start, count(*) AS trip_count,
        max(request_to_pickup) AS longest_wait
    FROM (
        SELECT *, count(*) FILTER (pause > 1800)
            OVER (PARTITION BY pickup_location ORDER BY start) AS spell
        FROM (
            SELECT *, start - lag(start) OVER (PARTITION BY pickup_location ORDER BY start) AS pause
            FROM typed
            WHERE start IS NOT NULL AND pickup_location IS NOT NULL AND request_to_pickup > 300))
    GROUP BY pickup_location, spell""")


def stream_feed_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once trip feed into a log with exactly one row per message."""
    path = resolve_output_path(spark, output_dir, "message-log")
    feed.start_message_log(
        read_table_stream(spark, data_dir, "trip_feed"), path
    ).awaitTermination()
    return feed.read_message_log(spark, path)


STREAM_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM trip_feed"


def stream_daily_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finalize daily metrics after a one-day grace period, counting late records separately."""
    path = resolve_output_path(spark, output_dir, "daily-close")
    feed.start_daily_close(
        read_table_stream(spark, data_dir, "trip_feed"), path
    ).awaitTermination()
    return feed.read_daily_close(spark, path)


STREAM_DAILY_CLOSE_SQL = f"""
    SELECT date, count(*) FILTER (on_time) AS on_time_count,
        count(*) FILTER (NOT on_time) AS late_count,
        avg(request_to_pickup) FILTER (on_time) AS average_waiting_time
    FROM (
        SELECT *, make_timestamp(epoch_us(sent_at))::DATE <= date + 1 AS on_time
        FROM ({typed_sql("(SELECT DISTINCT * FROM trip_feed WHERE change_type = 'add')")}))
    WHERE date IS NOT NULL GROUP BY date"""
