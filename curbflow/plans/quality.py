"""Data quality queries for trips."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import number_sql, with_trip_ctes, typed_sql
from curbflow.reports import quality
from curbflow.schemas import TRIP_COLUMNS, TRIP_LABELS
from curbflow.sources.tables import read_table, read_trips, read_zones


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, unparseable and distinct counts, and numeric range."""
    return quality.trip_column_profile(read_trips(spark, data_dir))


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
        count(DISTINCT text) AS distinct_count,
        {"NULL" if name in TRIP_LABELS else "count(text) - count(value)"} AS unreadable_count,
        min(value) AS min_value, max(value) AS max_value
    FROM (
        SELECT {name} AS text, {"NULL" if name in TRIP_LABELS else number_sql(name)} AS value
        FROM trips)""" for name in TRIP_COLUMNS)


def unmatched_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location keys missing from the zone lookup, with their trip counts and total pay."""
    return quality.unmatched_zone_keys(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


UNMATCHED_ZONE_KEYS_SQL = with_trip_ctes("""
    SELECT role, location, count(*) AS trip_count, round(sum(driver_total_pay), 2) AS total_earnings
    FROM (
        SELECT 'pickup' AS role, pickup_location AS location, * FROM enriched WHERE src IS NULL
        UNION ALL SELECT 'dropoff', dropoff_location, * FROM enriched WHERE dst IS NULL)
    GROUP BY 1, 2""")


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip records, which inflate report totals."""
    return quality.repeated_trips(read_trips(spark, data_dir))


REPEATED_TRIPS_SQL = (
    "SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) > 1"
)


def trip_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile derived amounts against their source columns for each business."""
    return quality.trip_amount_reconciliation(read_trips(spark, data_dir))


TRIP_AMOUNT_RECONCILIATION_SQL = with_trip_ctes("""
    SELECT business, column_name, count(off) AS checked_count,
        count(*) - count(off) AS unchecked_count,
        count(*) FILTER (abs(off) > 0.015) AS mismatch_count
    FROM (
        SELECT business, 'rideshare_profit' AS column_name,
            rideshare_profit - (passenger_fare - driver_total_pay) AS off FROM typed
        UNION ALL SELECT business, 'on_scene_to_dropoff',
            on_scene_to_dropoff - (on_scene_to_pickup + total_ride_time) FROM typed
        UNION ALL SELECT business, 'hourly_rate',
            hourly_rate - 3600 * driver_total_pay / nullif(on_scene_to_dropoff, 0) FROM typed
        UNION ALL SELECT business, 'dollars_per_mile',
            dollars_per_mile - driver_total_pay / nullif(trip_length, 0) FROM typed)
    GROUP BY 1, 2""")


def zone_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickups and pay that zone revisions reassign to a different borough."""
    revisions = read_table(spark, data_dir, "zone_revisions")
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return quality.zone_revision_impact(trips, zones, revisions)


ZONE_REVISION_IMPACT_SQL = with_trip_ctes(
    """
    SELECT Pickup_Borough AS lookup_borough, revised[1] AS revised_borough,
        count(DISTINCT pickup_location) AS zone_count, count(*) AS trip_count,
        round(sum(driver_total_pay), 2) AS total_earnings
    FROM (
        SELECT *, (
            SELECT [Borough] FROM zone_revisions
            WHERE LocationID = pickup_location AND valid_from <= date
            ORDER BY valid_from DESC, revision_id DESC LIMIT 1) AS revised
        FROM enriched)
    WHERE revised IS NOT NULL AND revised[1] IS DISTINCT FROM Pickup_Borough GROUP BY 1, 2"""
)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages, redeliveries, corrections, voids and late arrivals per day."""
    return quality.feed_health(read_table(spark, data_dir, "trip_feed"))


_LATE_SQL = (
    "count(DISTINCT message_id) FILTER (change_type = '{}' AND sent_day > date + {})"
)
_OTHER_GRACES_SQL = ", ".join(
    f"{_LATE_SQL.format('add', days)} AS late_with_grace_{days}"
    for days in (0, 2, 3, 7, 14, 30)
)
FEED_HEALTH_SQL = f"""
    SELECT sent_day, count(DISTINCT message_id) AS message_count,
        count(*) - message_count AS redelivery_count,
        count(DISTINCT message_id) FILTER (change_type = 'add') AS add_count,
        count(DISTINCT message_id) FILTER (change_type = 'correct') AS correction_count,
        count(DISTINCT message_id) FILTER (change_type = 'void') AS void_count,
        {_LATE_SQL.format("correct", 1)} AS late_correction_count,
        {_LATE_SQL.format("add", 1)} AS late_count, {_OTHER_GRACES_SQL}
    FROM (
        SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day
        FROM ({typed_sql("trip_feed")}))
    GROUP BY sent_day"""


def raw_input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five raw rows each from trips and zones to confirm that both were read correctly."""
    inputs = {name: read_table(spark, data_dir, name) for name in ("trips", "zones")}
    return quality.preview_inputs(inputs)
