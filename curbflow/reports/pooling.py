"""Potential ride savings from pooling pairs of trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.parsing import quoted
from curbflow.operators.conform import with_typed
from curbflow.operators.partitioning import estimate_task_count
from curbflow.operators.skew import join_lookup
from curbflow.schemas import ROUTE_KEY, ZONE_KEY

_POOLING_COLUMNS = ("business", *ROUTE_KEY, "date", "start")
_POOLING_KEYS = ("business", "pickup_location", "area")
_SLOTS_PER_PERIOD = 100


def _encode_composite_key(*columns: Column) -> Column:
    """Encode string columns as a single collision-free, null-safe composite key.

    A shuffle adds padding and an offset per column, which can exceed the size of a short string.
    Commas and percent signs are URL-encoded, so a lone percent sign can serve as the null sentinel.
    """
    for char, escaped in (("%", "%25"), (",", "%2C")):
        columns = [F.replace(column, F.lit(char), F.lit(escaped)) for column in columns]
    return F.concat_ws(",", *(F.coalesce(column, F.lit("%")) for column in columns))


def _deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Drop duplicate trips, packing the string columns used only for comparison into one key."""
    detail_columns = [
        name
        for name, dtype in trips.dtypes
        if dtype == "string" and name not in _POOLING_COLUMNS
    ]
    detail_key = _encode_composite_key(
        *(F.col(quoted(name)) for name in detail_columns)
    )
    return (
        trips.select("*", detail_key.alias("_details")).drop(*detail_columns).distinct()
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge ``[first, last]`` spans that are at most ``gap_seconds`` apart, summing ``trips``.

    Spans with null bounds are left unchanged.
    """
    span_window = Window.partitionBy(*keys).orderBy("first")
    running_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def is_boundary(gap: Column) -> Column:
        return F.coalesce(gap > gap_seconds, F.lit(True))

    def forward_fill_from_start(value: Column) -> Column:
        return F.last(F.when(F.col("opens"), value), ignorenulls=True).over(
            running_window
        )

    helper_columns = {
        "opens": is_boundary(F.col("first") - F.lag("last").over(span_window)),
        "closes": is_boundary(F.lead("first").over(span_window) - F.col("last")),
        "total": F.sum("trips").over(running_window),
    }
    merged_columns = {
        "first": forward_fill_from_start(F.col("first")),
        "trips": F.col("total")
        - forward_fill_from_start(F.col("total") - F.col("trips")),
    }
    return (
        spans.withColumns(helper_columns)
        .withColumns(merged_columns)
        .filter("closes")
        .drop(*helper_columns)
    )


def _count_chains_by_size(
    rides: DataFrame, gap_seconds: int, num_partitions: int
) -> DataFrame:
    """Sessionize rides into chains, returning rows of chain size (``trips``) and ``chains`` count.

    Chains are first built within time periods to spread a skewed zone across tasks. Only chains
    near a period boundary can continue into another period. The rest are complete, so they are
    pre-aggregated by size before the shuffle.
    """

    def get_period(epoch_seconds: Column) -> Column:
        return F.floor(epoch_seconds / (gap_seconds * _SLOTS_PER_PERIOD))

    partition_keys = (*_POOLING_KEYS, "period")
    slots = (
        rides.select(
            *_POOLING_KEYS, "start", get_period(F.col("start")).alias("period")
        )
        .repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys, F.floor(F.col("start") / gap_seconds))
        .agg(F.min("start"), F.max("start"), F.count("*"))
        .toDF(*partition_keys, "slot", "first", "last", "trips")
    )
    near_boundary = get_period(F.col("first") - gap_seconds) != get_period(
        F.col("last") + gap_seconds
    )
    chain_counts = (
        _merge_spans(slots, partition_keys, gap_seconds)
        .withColumns(
            {
                name: F.when(near_boundary, F.col(name))
                for name in ("area", "first", "last")
            }
        )
        .groupBy(*_POOLING_KEYS, "first", "last", "trips")
        .agg(F.count("*").alias("chains"))
    )
    return _merge_spans(chain_counts, _POOLING_KEYS, gap_seconds)


def ride_pooling_potential(
    trips: DataFrame, zones: DataFrame, seconds: int = 300
) -> DataFrame:
    """Count trips, poolable trips and the maximum number of pairs per business and pickup zone.

    Two distinct trips can be pooled if they start at most ``seconds`` apart and end in the same
    zone, or in the same borough and service zone. Consecutive trips within that gap form a chain
    (a session), in which at most one trip is left unpaired. Trips in the same time slot of length
    ``seconds`` always belong to one chain and are pre-aggregated before sorting, so the sort size
    is bounded by the number of slots rather than a zone's trip volume.
    """
    if seconds < 1:
        raise ValueError("seconds must be at least 1")
    fallback_key = F.expr(
        f"if(Borough IS NULL OR service_zone IS NULL, {ZONE_KEY}, NULL)"
    )
    areas = zones.select(
        F.col(ZONE_KEY).alias("dropoff_location"),
        _encode_composite_key(
            F.col("Borough"), F.col("service_zone"), fallback_key
        ).alias("area"),
    )
    rides = with_typed(
        _deduplicate_trips(trips.dropna(subset=["business", *ROUTE_KEY])), "start"
    )
    rides = rides.filter("start IS NOT NULL").select("business", *ROUTE_KEY, "start")
    for lookup in (zones.selectExpr(f"{ZONE_KEY} AS pickup_location"), areas):
        rides = join_lookup(rides, lookup, lookup.columns[:1])
    # Double the partition count because each task both aggregates and sorts its rides.
    return (
        _count_chains_by_size(rides, seconds, 2 * estimate_task_count(trips))
        .groupBy("business", F.col("pickup_location").alias(ZONE_KEY))
        .agg(
            F.expr("sum(chains * trips) AS trip_count"),
            F.expr("sum(chains * if(trips > 1, trips, 0)) AS poolable_count"),
            F.expr("sum(chains * (trips DIV 2)) AS pair_count"),
        )
        .withColumn("saved_share", F.expr("pair_count / trip_count"))
    )
