"""Queries on trip demand and fleet utilization."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import with_trip_ctes, typed_sql
from curbflow.reports import demand, fleet, pooling
from curbflow.sources.tables import read_trips, read_zones


def daily_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily pickups per zone, with a seven-day moving average and week-over-week change."""
    return demand.daily_zone_demand(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


DAILY_ZONE_DEMAND_SQL = with_trip_ctes("""
    SELECT LocationID, d.date, count(*) FILTER (t.date = d.date) AS trip_count,
        count(*) FILTER (t.date > d.date - 7) / 7 AS average_7d,
        trip_count - count(*) FILTER (t.date = d.date - 7) AS week_change
    FROM zones JOIN (SELECT DISTINCT date FROM typed) d ON d.date IS NOT NULL
    LEFT JOIN typed t ON t.pickup_location = LocationID AND t.date BETWEEN d.date - 7 AND d.date
    GROUP BY 1, 2""")


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean wait time and speed by pickup borough, weekday and hour."""
    return demand.weekday_hour_profile(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


WEEKDAY_HOUR_PROFILE_SQL = with_trip_ctes("""
    SELECT Pickup_Borough, isodow(date) AS weekday, hour(make_timestamp(start * 1000000)) AS hour,
        count(*) AS trip_count, avg(request_to_pickup) AS average_waiting_time,
        3600 * sum(trip_length) FILTER (moving) / sum(total_ride_time) FILTER (moving) AS speed_mph
    FROM (SELECT *, trip_length > 0 AND total_ride_time > 0 AS moving FROM enriched)
    WHERE start IS NOT NULL GROUP BY ALL""")


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) for each zone and time of day."""
    return demand.zone_net_flow(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


ZONE_NET_FLOW_SQL = """
    SELECT LocationID, Borough, Zone, time_of_day, count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS dropoffs, dropoffs - pickups AS net_inflow
    FROM zones JOIN (
        SELECT pickup_location AS LocationID, time_of_day, true AS is_pickup FROM trips
        UNION ALL SELECT dropoff_location, time_of_day, false FROM trips) USING (LocationID)
    GROUP BY 1, 2, 3, 4"""


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per business and day."""
    return fleet.peak_concurrent_rides(read_trips(spark, data_dir))


PEAK_CONCURRENT_RIDES_SQL = with_trip_ctes(
    """
    WITH rides AS (FROM typed WHERE start IS NOT NULL AND total_ride_time > 0)
    SELECT s.business, s.date, count(*) AS peak_rides, to_timestamp(s.start) AS peak_at
    FROM (SELECT DISTINCT business, date, start FROM rides) s
    JOIN rides r ON r.business IS NOT DISTINCT FROM s.business
        AND r.start <= s.start AND s.start - r.start < r.total_ride_time
    GROUP BY s.business, s.date, s.start
    QUALIFY row_number() OVER (PARTITION BY s.business, s.date ORDER BY -count(*), s.start) = 1"""
)


def next_pickup_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from a dropoff to the same business's next pickup in each zone."""
    return fleet.next_pickup_gap(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


NEXT_PICKUP_GAP_SQL = with_trip_ctes("""
    SELECT LocationID, count(*) AS dropoff_count, count(*) FILTER (gap <= 3600) AS followed_count,
        avg(gap) FILTER (gap <= 3600) AS average_gap
    FROM (
        SELECT d.dst AS LocationID, (
            SELECT min(p.start) FROM typed p
            WHERE p.business = d.business AND p.pickup_location = d.dst
                AND p.start - d.start >= d.total_ride_time) - d.start - d.total_ride_time AS gap
        FROM enriched d
        WHERE d.business IS NOT NULL AND d.start IS NOT NULL AND d.dst IS NOT NULL
            AND d.total_ride_time > 0)
    GROUP BY 1""")


def ride_pooling_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides each business could save per zone by pooling trips to the same area."""
    return pooling.ride_pooling_potential(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


RIDE_POOLING_POTENTIAL_SQL = f"""
    WITH rides AS (
        SELECT business, pickup_location, start,
            if(Borough || service_zone IS NULL, [LocationID], [Borough, service_zone]) AS area
        FROM ({typed_sql("(SELECT DISTINCT * FROM trips)")})
        JOIN zones ON LocationID = dropoff_location
        WHERE business IS NOT NULL AND start IS NOT NULL
            AND pickup_location IN (SELECT LocationID FROM zones)),
    paused AS (
        SELECT *, start - lag(start)
            OVER (PARTITION BY business, pickup_location, area ORDER BY start) AS pause
        FROM rides),
    chained AS (
        SELECT business, pickup_location, area, count(*) FILTER (pause > 300)
            OVER (PARTITION BY business, pickup_location, area ORDER BY start) AS chain
        FROM paused)
    SELECT business, pickup_location AS LocationID, sum(n)::BIGINT AS trip_count,
        sum(if(n > 1, n, 0))::BIGINT AS poolable_count, sum(n // 2)::BIGINT AS pair_count,
        pair_count / trip_count AS saved_share
    FROM (SELECT *, count(*) AS n FROM chained GROUP BY ALL) GROUP BY 1, 2"""
