"""Trip demand reports by zone and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.dates import (
    HOUR_SECONDS,
    date_from_epoch,
    hour_from_epoch,
    iso_weekday,
)
from curbflow.operators.conform import with_typed
from curbflow.operators.grids import cross_join_axis
from curbflow.operators.lineage import broadcast_if_small, checkpoint
from curbflow.operators.places import ensure_zones
from curbflow.schemas import ROUTE_KEY, ZONE_KEY


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per pickup location (as ``LocationID``) and date, excluding null dates."""
    return (
        with_typed(trips, "date")
        .filter("date IS NOT NULL")
        .groupBy(F.col("pickup_location").alias(ZONE_KEY), "date")
        .agg(F.count("*").alias("trip_count"))
    )


def daily_zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return daily pickups per zone with a 7-day moving average and week-over-week change.

    Every zone gets a row for each date in ``trips``. The windows span calendar days, so days
    without trips count as 0.
    """
    pickups = checkpoint(count_daily_pickups(trips)).rows
    zone_window = Window.partitionBy(ZONE_KEY).orderBy(F.unix_date("date"))
    sum_7d = F.sum("trip_count").over(zone_window.rangeBetween(-6, 0))
    count_7d_ago = F.zeroifnull(
        F.sum("trip_count").over(zone_window.rangeBetween(-7, -7))
    )
    return (
        cross_join_axis(zones.select(ZONE_KEY), pickups.select("date"))
        .join(pickups, [ZONE_KEY, "date"], "left")
        .fillna(0)
        .withColumns(
            {
                "average_7d": sum_7d / 7,
                "week_change": F.col("trip_count") - count_7d_ago,
            }
        )
    )


def weekday_hour_profile(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return trip count, mean wait and speed per pickup borough, weekday and hour.

    Weekdays and hours are in UTC, and weekday 1 is Monday.
    """
    is_moving = F.expr("trip_length > 0 AND total_ride_time > 0")
    total_miles = F.sum(F.when(is_moving, F.col("trip_length")))
    total_seconds = F.sum(F.when(is_moving, F.col("total_ride_time")))
    start = F.col("start")
    enriched = ensure_zones(trips, zones, "pickup")
    return (
        with_typed(
            enriched, "start", "request_to_pickup", "trip_length", "total_ride_time"
        )
        .filter("start IS NOT NULL")
        .groupBy(
            "Pickup_Borough",
            iso_weekday(date_from_epoch(start)).alias("weekday"),
            hour_from_epoch(start).alias("hour"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("request_to_pickup").alias("average_waiting_time"),
            F.try_divide(total_miles * HOUR_SECONDS, total_seconds).alias("speed_mph"),
        )
    )


def zone_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return net vehicle inflow (dropoffs minus pickups) per zone and time of day."""
    flows = (
        trips.unpivot("time_of_day", list(ROUTE_KEY), "end", ZONE_KEY)
        .groupBy(ZONE_KEY, "time_of_day")
        .agg(
            F.count_if(F.col("end") == "pickup_location").alias("pickups"),
            F.count_if(F.col("end") == "dropoff_location").alias("dropoffs"),
        )
        .withColumn("net_inflow", F.expr("dropoffs - pickups"))
    )
    return broadcast_if_small(zones.select(ZONE_KEY, "Borough", "Zone")).join(
        flows, ZONE_KEY
    )
