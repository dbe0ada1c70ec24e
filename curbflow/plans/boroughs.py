"""Queries by borough."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports import boroughs
from curbflow.sources.tables import read_trips, read_zones


def top_pickup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup boroughs of each month, including ties."""
    return boroughs.top_pickup_boroughs(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


TOP_PICKUP_BOROUGHS_SQL = with_trip_ctes("""
    SELECT Pickup_Borough, month(date) AS Month, count(*) AS trip_count FROM enriched GROUP BY 1, 2
    QUALIFY rank() OVER (PARTITION BY Month ORDER BY trip_count DESC) <= 5""")


def top_dropoff_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff boroughs with the five highest distinct trip counts of each month."""
    return boroughs.top_dropoff_boroughs(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


TOP_DROPOFF_BOROUGHS_SQL = with_trip_ctes("""
    SELECT Dropoff_Borough, month(date) AS Month, count(*) AS trip_count FROM enriched GROUP BY 1, 2
    QUALIFY dense_rank() OVER (PARTITION BY Month ORDER BY trip_count DESC) <= 5""")


def low_volume_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup borough and time-of-day combinations with fewer than 1,000 trips."""
    return boroughs.low_volume_slots(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


LOW_VOLUME_SLOTS_SQL = with_trip_ctes("""
    SELECT Pickup_Borough, time_of_day, count(*) AS trip_count
    FROM enriched GROUP BY ALL HAVING count(*) < 1000""")


def period_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evening trips per pickup borough."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return boroughs.period_trips_by_borough(trips, zones)


PERIOD_TRIPS_BY_BOROUGH_SQL = with_trip_ctes("""
    SELECT Pickup_Borough, time_of_day, count(*) AS trip_count
    FROM enriched WHERE time_of_day = 'evening' GROUP BY ALL""")


def trips_between_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip from Brooklyn to Staten Island, with its pickup zone."""
    return boroughs.trips_between_boroughs(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


TRIPS_BETWEEN_BOROUGHS_SQL = with_trip_ctes(
    """
    SELECT Pickup_Borough, Dropoff_Borough, Pickup_Zone
    FROM enriched WHERE Pickup_Borough = 'Brooklyn' AND Dropoff_Borough = 'Staten Island'"""
)


def trips_between_boroughs_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A preview of any ten trips from Brooklyn to Staten Island."""
    return trips_between_boroughs(spark, data_dir).limit(10)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full borough origin-destination matrix by time of day, with shares per origin."""
    return boroughs.borough_flow_matrix(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


BOROUGH_FLOW_MATRIX_SQL = with_trip_ctes("""
    WITH names AS (SELECT DISTINCT Borough FROM zones WHERE Borough IS NOT NULL)
    SELECT a.Borough AS Pickup_Borough, b.Borough AS Dropoff_Borough, count(e.src) AS trip_count,
        count(*) FILTER (time_of_day = 'morning') AS morning_count,
        count(*) FILTER (time_of_day = 'afternoon') AS afternoon_count,
        count(*) FILTER (time_of_day = 'evening') AS evening_count,
        count(*) FILTER (time_of_day = 'night') AS night_count,
        trip_count / nullif(sum(trip_count) OVER (PARTITION BY a.Borough), 0) AS origin_share
    FROM names a JOIN names b ON true
    LEFT JOIN enriched e ON e.Pickup_Borough = a.Borough AND e.Dropoff_Borough = b.Borough
    GROUP BY a.Borough, b.Borough""")
