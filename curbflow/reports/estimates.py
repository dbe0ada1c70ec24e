"""Approximate reports that use fixed-size sketches with bounded error."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.conform import with_typed
from curbflow.schemas import ROUTE_KEY

# Pre-merge sketches into this many groups so that no task receives one from every input partition.
_MERGE_GROUPS = 64
# A frequent-items sketch of capacity m over n rows has an error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_wait_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate wait percentiles per pickup location and month, within ``rank_error`` in rank."""
    estimates = F.percentile_approx(
        "request_to_pickup",
        [pct / 100 for pct in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        with_typed(trips, "date", "request_to_pickup")
        .filter("request_to_pickup IS NOT NULL")
        .groupBy("pickup_location", F.month("date").alias("month"))
        .agg(
            F.count("*").alias("wait_count"),
            *(estimates[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )


def approx_distinct_routes(trips: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate each business's distinct route count per day, per month and overall.

    Monthly and overall counts union the daily HyperLogLog sketches, so trips are scanned once. The
    standard error is about ``1.04 / sqrt(2 ** sketch_bits)``, or 0.8% by default.
    """
    daily_sketches = (
        with_typed(trips.dropna(subset=ROUTE_KEY), "date")
        .filter("date IS NOT NULL")
        .groupBy("business", "date")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), sketch_bits).alias("routes"),
        )
    )
    periods_sql = "stack(3, 'day', date, 'month', trunc(date, 'month'), 'all', NULL)"
    return (
        daily_sketches.selectExpr("*", f"{periods_sql} AS (grain, period_start)")
        .groupBy("business", "grain", "period_start")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_count"),
        )
    )


def approx_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate counts for routes that exceed ``min_share`` of the trips with both locations set.

    Memory use and shuffle size are independent of route cardinality. Counts are off by at most
    ``min_share / 4`` of the trips, so the result includes every route above ``min_share`` and none
    below ``min_share / 2``.
    """
    max_error = min_share / 4
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_results = math.ceil(1 / (min_share - 2 * max_error))
    # The length prefix keeps the key unambiguous whatever characters the locations contain.
    route_key_sql = (
        "concat(length(pickup_location), ':', pickup_location, dropoff_location)"
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_results})"
    return (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(F.pmod(F.spark_partition_id(), _MERGE_GROUPS))
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate({route_key_sql}, {capacity}) AS sketch"),
        )
        # Group by a constant key because the sketch merge fails on empty partitions.
        .groupBy(F.lit(True))
        .agg(F.sum("trips").alias("total_trips"), F.expr(f"{top_k_sql} AS routes"))
        .selectExpr("total_trips", "inline(routes) AS (route, estimated_count)")
        .filter(
            F.col("estimated_count") > F.col("total_trips") * (min_share - max_error)
        )
        .withColumn("parts", F.split("route", ":", 2))
        .selectExpr(
            "left(parts[1], int(parts[0])) AS pickup_location",
            "substring(parts[1], int(parts[0]) + 1) AS dropoff_location",
            "estimated_count",
            "total_trips",
        )
    )
