"""Route-level queries."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports import routes
from curbflow.sources.tables import read_trips, read_zones


def top_earning_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 borough-to-borough routes by total driver pay."""
    return routes.top_earning_routes(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


TOP_EARNING_ROUTES_SQL = with_trip_ctes("""
    SELECT Pickup_Borough || ' to ' || Dropoff_Borough AS Route,
        sum(driver_total_pay) AS total_profit
    FROM enriched GROUP BY 1
    ORDER BY round(total_profit, 2) DESC NULLS LAST, Route NULLS LAST LIMIT 30""")


def top_routes_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 busiest zone-to-zone routes, with trip counts for the two main businesses."""
    return routes.top_routes_by_business(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


TOP_ROUTES_BY_BUSINESS_SQL = with_trip_ctes("""
    SELECT Pickup_Zone || ' to ' || Dropoff_Zone AS Route,
        count(*) FILTER (business = 'Uber') AS uber_count,
        count(*) FILTER (business = 'Lyft') AS lyft_count, uber_count + lyft_count AS total_count
    FROM enriched GROUP BY 1 ORDER BY total_count DESC, Route NULLS LAST LIMIT 10""")


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations for each pickup zone, including ties."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return routes.top_destinations_per_zone(trips, zones)


TOP_DESTINATIONS_PER_ZONE_SQL = with_trip_ctes("""
    SELECT src AS pickup_location, dst AS dropoff_location,
        p.Zone AS Pickup_Zone, d.Zone AS Dropoff_Zone, n AS trip_count,
        rank() OVER (PARTITION BY src ORDER BY n DESC) AS rank, share
    FROM links JOIN zones p ON p.LocationID = src JOIN zones d ON d.LocationID = dst
    QUALIFY rank <= 5""")


def loss_making_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-to-zone routes with negative total profit for each business."""
    return routes.loss_making_routes(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


LOSS_MAKING_ROUTES_SQL = with_trip_ctes("""
    SELECT business, Pickup_Zone || ' to ' || Dropoff_Zone AS Route, count(*) AS trip_count,
        count(*) FILTER (rideshare_profit < 0) AS loss_trip_count,
        round(sum(rideshare_profit), 2) AS total_profit
    FROM enriched GROUP BY 1, 2 HAVING total_profit < 0""")


def business_route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two main businesses' mean fare and pay by route and time of day."""
    return routes.business_route_comparison(read_trips(spark, data_dir))


BUSINESS_ROUTE_COMPARISON_SQL = with_trip_ctes("""
    WITH means AS (
        SELECT business, pickup_location, dropoff_location, time_of_day, count(*) AS n,
            avg(passenger_fare) AS fare, avg(driver_total_pay) AS pay
        FROM typed WHERE passenger_fare > 0 AND driver_total_pay > 0 GROUP BY ALL)
    SELECT pickup_location, dropoff_location, time_of_day, u.n AS uber_count, l.n AS lyft_count,
        u.fare AS uber_fare, l.fare AS lyft_fare, u.pay AS uber_pay, l.pay AS lyft_pay,
        l.fare / u.fare AS fare_ratio
    FROM means u JOIN means l USING (pickup_location, dropoff_location, time_of_day)
    WHERE u.business = 'Uber' AND l.business = 'Lyft'""")


def route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by trip count and compute their cumulative share of trips."""
    return routes.route_concentration(read_trips(spark, data_dir))


ROUTE_CONCENTRATION_SQL = """
    SELECT pickup_location, dropoff_location, count(*) AS trip_count,
        row_number() OVER by_traffic AS position,
        sum(count(*)) OVER by_traffic / sum(count(*)) OVER () AS cumulative_share
    FROM trips WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL GROUP BY 1, 2
    WINDOW by_traffic AS (ORDER BY count(*) DESC, pickup_location, dropoff_location)"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is more than twice or less than half the route median."""
    return routes.route_fare_outliers(read_trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = with_trip_ctes(
    """
    SELECT business, pickup_location, dropoff_location, date, passenger_fare, median_fare
    FROM typed JOIN (
        SELECT pickup_location, dropoff_location,
            list_sort(list(passenger_fare))[(count(*) + 1) // 2] AS median_fare
        FROM typed WHERE passenger_fare > 0 GROUP BY 1, 2) USING (pickup_location, dropoff_location)
    WHERE passenger_fare > 0 AND passenger_fare NOT BETWEEN median_fare / 2 AND median_fare * 2"""
)
