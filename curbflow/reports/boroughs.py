"""Borough-level reports. ``zones`` may be omitted if the trips are already enriched."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.measures import label_counts, trip_count
from curbflow.operators.conform import with_typed
from curbflow.operators.grids import cross_join_axis
from curbflow.operators.places import ensure_zones, sum_by_place
from curbflow.operators.ranking import top_k_per_group
from curbflow.schemas import DAY_PERIODS


def _top_boroughs(
    trips: DataFrame,
    zones: DataFrame | None,
    borough_col: str,
    k: int,
    rank_fn: Callable[[], Column],
) -> DataFrame:
    trips_with_month = with_typed(trips, "date").withColumn("Month", F.month("date"))
    counts = sum_by_place(
        trips_with_month, zones, [borough_col, "Month"], trip_count(trips)
    )
    top_k_df = top_k_per_group(counts, ["Month"], [F.desc("trip_count")], k, rank_fn)
    return top_k_df.drop("rank").orderBy("Month", F.desc("trip_count"), borough_col)


def top_pickup_boroughs(
    trips: DataFrame, zones: DataFrame | None = None, k: int = 5
) -> DataFrame:
    """Return each month's top ``k`` pickup boroughs by trip count, using ``rank`` to keep ties."""
    return _top_boroughs(trips, zones, "Pickup_Borough", k, F.rank)


def top_dropoff_boroughs(
    trips: DataFrame, zones: DataFrame | None = None, k: int = 5
) -> DataFrame:
    """Return each month's top ``k`` dropoff boroughs by trip count, using ``dense_rank``."""
    return _top_boroughs(trips, zones, "Dropoff_Borough", k, F.dense_rank)


def _count_trips_by_slot(trips: DataFrame, zones: DataFrame | None) -> DataFrame:
    group_keys = ["Pickup_Borough", "time_of_day"]
    return sum_by_place(trips, zones, group_keys, trip_count(trips))


def low_volume_slots(
    trips: DataFrame, zones: DataFrame | None = None, above: int = 0, below: int = 1000
) -> DataFrame:
    """Return (pickup borough, time of day) pairs where ``above < trip_count < below``."""
    count = F.col("trip_count")
    return _count_trips_by_slot(trips, zones).filter((count > above) & (count < below))


def period_trips_by_borough(
    trips: DataFrame, zones: DataFrame | None = None, period: str = "evening"
) -> DataFrame:
    """Count trips per pickup borough for the given time of day."""
    return _count_trips_by_slot(trips.filter(F.col("time_of_day") == period), zones)


def trips_between_boroughs(
    trips: DataFrame,
    zones: DataFrame | None = None,
    origin: str = "Brooklyn",
    destination: str = "Staten Island",
) -> DataFrame:
    """Return all trips from the origin borough to the destination borough, with pickup zones."""
    return (
        ensure_zones(trips, zones)
        .filter(
            (F.col("Pickup_Borough") == origin)
            & (F.col("Dropoff_Borough") == destination)
        )
        .select("Pickup_Borough", "Dropoff_Borough", "Pickup_Zone")
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips by time of day for every pair of boroughs in the lookup, filling gaps with zero.

    ``origin_share`` is the pair's share of all trips from its pickup borough to any known borough.
    """
    pair_keys = ["Pickup_Borough", "Dropoff_Borough"]
    period_counts = label_counts("time_of_day", DAY_PERIODS)
    flows = sum_by_place(
        trips, zones, pair_keys, F.count("*").alias("trip_count"), *period_counts
    )
    borough_pairs = cross_join_axis(
        zones.select(F.col("Borough").alias("Pickup_Borough")).dropna().distinct(),
        zones.select(F.col("Borough").alias("Dropoff_Borough")),
    )
    origin_total = F.sum("trip_count").over(Window.partitionBy("Pickup_Borough"))
    return (
        borough_pairs.join(flows, pair_keys, "left")
        .fillna(0)
        .withColumn("origin_share", F.try_divide("trip_count", origin_total))
    )
