"""Reports by route.

A ``Route`` column is a label such as ``A to B``. Locations with the same name are grouped together,
and trips with a null pickup or dropoff name are grouped under a null route. Reports without this
column use the pickup and dropoff locations as the route key.
Where ``zones`` is optional, it can be omitted if the trips are already enriched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.measures import (
    round_to_cents,
    count_column_name,
    label_counts,
    sum_money,
    route_label,
    sum_of_label_counts,
)
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import broadcast_if_small, checkpoint
from curbflow.operators.places import ensure_zones, sum_by_route
from curbflow.operators.ranking import (
    exact_percentile,
    with_running_totals,
    top_k,
    top_k_per_group,
    value_distribution,
)
from curbflow.operators.skew import join_lookup
from curbflow.schemas import MAIN_BUSINESSES, ROUTE_KEY, ZONE_KEY


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per non-null (pickup, dropoff) pair, including locations not in the lookup."""
    return (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("trip_count"))
    )


def top_earning_routes(
    trips: DataFrame, zones: DataFrame | None = None, k: int = 30
) -> DataFrame:
    """Return the top ``k`` borough routes by total driver pay.

    Despite its published name, ``total_profit`` is driver pay. Totals equal to the cent are ties.
    """
    total_pay = F.sum("driver_total_pay").alias("total_profit")
    totals = sum_by_route(
        with_typed(trips, "driver_total_pay"), zones, "Borough", [], total_pay
    )
    return top_k(totals, round_to_cents("total_profit"), "Route", k)


def top_routes_by_business(
    trips: DataFrame,
    zones: DataFrame | None = None,
    businesses: Sequence[str] = MAIN_BUSINESSES,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` zone routes by trip count, with a count per business.

    ``total_count`` includes only the given ``businesses``.
    """
    counts = sum_by_route(
        trips, zones, "Zone", [], *label_counts("business", businesses)
    )
    totals = counts.withColumn("total_count", sum_of_label_counts(businesses))
    return top_k(totals, "total_count", "Route", k)


def daily_routes(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return trip count and driver pay per zone route and day."""
    return (
        with_typed(ensure_zones(trips, zones), "date", "driver_total_pay")
        .groupBy(route_label("Zone"), "date")
        .agg(
            F.count("*").alias("trip_count"),
            sum_money("driver_total_pay").alias("total_earnings"),
        )
    )


def loss_making_routes(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return the zone routes on which a business has a net loss of at least one cent."""
    aggs = (
        F.count("*").alias("trip_count"),
        F.count_if(F.col("rideshare_profit") < 0).alias("loss_trip_count"),
        F.sum("rideshare_profit").alias("total_profit"),
    )
    return (
        sum_by_route(
            with_typed(trips, "rideshare_profit"), zones, "Zone", ["business"], *aggs
        )
        .withColumn("total_profit", round_to_cents("total_profit"))
        .filter("total_profit < 0")
    )


def top_destinations_per_zone(
    trips: DataFrame, zones: DataFrame, k: int = 5
) -> DataFrame:
    """Return each zone's top ``k`` destinations, including ties, and their share of its trips.

    Only trips with both locations in the zone lookup are counted.
    """
    zone_names = broadcast_if_small(zones.select(ZONE_KEY, "Zone"))
    pickup_total = F.sum("trip_count").over(Window.partitionBy("pickup_location"))
    shares = (
        route_counts(trips)
        .join(zone_names.toDF("pickup_location", "Pickup_Zone"), "pickup_location")
        .join(zone_names.toDF("dropoff_location", "Dropoff_Zone"), "dropoff_location")
        .withColumn("share", F.col("trip_count") / pickup_total)
    )
    ranked = top_k_per_group(shares, ["pickup_location"], [F.desc("trip_count")], k)
    return ranked.select(
        *ROUTE_KEY, "Pickup_Zone", "Dropoff_Zone", "trip_count", "rank", "share"
    )


def business_route_comparison(
    trips: DataFrame, businesses: tuple[str, str] = MAIN_BUSINESSES
) -> DataFrame:
    """Compare two businesses' mean fare and pay for each route and time of day that both serve.

    Only trips with a positive fare and pay are included. ``fare_ratio`` is the second business's
    mean fare divided by the first's.
    """
    group_keys = (*ROUTE_KEY, "time_of_day")
    amount_columns = {"fare": "passenger_fare", "pay": "driver_total_pay"}
    means = {
        f"{business.lower()}_{label}": F.avg(
            F.when(F.col("business") == business, F.col(column))
        )
        for label, column in amount_columns.items()
        for business in businesses
    }
    first, second = businesses
    eligible_trips = trips.filter(F.col("business").isin(*businesses)).dropna(
        subset=group_keys
    )
    return (
        with_typed(eligible_trips, *amount_columns.values())
        .filter("passenger_fare > 0 AND driver_total_pay > 0")
        .groupBy(*group_keys)
        .agg(
            *label_counts("business", businesses),
            *(m.alias(name) for name, m in means.items()),
        )
        .filter(F.least(count_column_name(first), count_column_name(second)) > 0)
        .withColumn(
            "fare_ratio",
            F.try_divide(f"{second.lower()}_fare", f"{first.lower()}_fare"),
        )
    )


def route_concentration(trips: DataFrame) -> DataFrame:
    """Rank all routes by trip count and compute the cumulative share of trips at each position."""
    sort_order = [F.desc("trip_count"), *ROUTE_KEY]
    return with_running_totals(
        route_counts(trips), [], sort_order, "trip_count"
    ).select(
        *ROUTE_KEY,
        "trip_count",
        "position",
        F.expr("running_total / group_total AS cumulative_share"),
    )


def route_fare_outliers(trips: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return trips whose fare is over ``factor`` times above or below their route's exact median.

    Only positive fares are included. For an even count, the median is the lower middle value.
    """
    fares = with_typed(trips.dropna(subset=ROUTE_KEY), "passenger_fare").filter(
        "passenger_fare > 0"
    )
    medians = checkpoint(
        value_distribution(fares, ROUTE_KEY, "passenger_fare")
        .groupBy(*ROUTE_KEY)
        .agg(exact_percentile("passenger_fare", 50).alias("median_fare"))
    )
    fare = F.col("passenger_fare")
    median = F.col("median_fare")
    outliers = join_lookup(
        fares, medians.rows, ROUTE_KEY, byte_count=medians.byte_count
    ).filter((fare > median * factor) | (fare < median / factor))
    return with_typed(outliers, "date").select(
        "business", *ROUTE_KEY, "date", "passenger_fare", "median_fare"
    )
