"""Fleet utilization reports based on each business's ride start and end times.

Both reports avoid a self-join by aggregating events per second and running a sweep line over each
day. A window partition holds at most about one day of per-second rows, regardless of trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.dates import DAY_SECONDS, HOUR_SECONDS, date_from_epoch
from curbflow.functions.parsing import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import broadcast_if_small
from curbflow.operators.partitioning import estimate_task_count
from curbflow.schemas import ZONE_KEY

# A ride this long ends after every valid start time, so longer durations can safely be capped.
_MAX_DURATION_SECONDS = MAX_EPOCH_SECONDS - MIN_EPOCH_SECONDS + 1
_EVENT_DAY_SQL = f"floor(second / {DAY_SECONDS})"
_EVENT_PARTITION_KEYS = ("day", ZONE_KEY, "business")


def _build_ride_intervals(trips: DataFrame) -> DataFrame:
    """Drop trips with a null start and add ``finish``, the end time rounded up to a whole second.

    ``finish`` is null unless the ride has a positive duration.
    """
    duration_sql = f"ceil(least(total_ride_time, {_MAX_DURATION_SECONDS}))"
    return (
        with_typed(trips, "start", "total_ride_time")
        .filter("start IS NOT NULL")
        .withColumn(
            "finish", F.expr(f"if(total_ride_time > 0, start + {duration_sql}, NULL)")
        )
    )


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """Return peak concurrent rides per business and day, and the earliest start at that peak.

    The peak is a lower bound on the vehicles needed. Ride intervals exclude their end time and
    carry over past midnight.
    """
    deltas = (
        _build_ride_intervals(trips)
        .filter("finish IS NOT NULL")
        .selectExpr("business", "stack(2, start, 1, finish, -1) AS (second, change)")
        .groupBy("business", "second")
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("has_start"))
        .withColumn("date", date_from_epoch(F.col("second")))
    )
    intraday_window = (
        Window.partitionBy("date", "business")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily_peaks = (
        deltas.withColumn("level", F.sum("change").over(intraday_window))
        .groupBy("date", "business")
        .agg(
            F.sum("change").alias("change"),
            F.expr(
                "min(struct(-level AS depth, second)) FILTER (WHERE has_start) AS peak"
            ),
        )
    )
    prior_days_window = (
        Window.partitionBy("business")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_peaks.withColumn(
            "at_midnight", F.zeroifnull(F.sum("change").over(prior_days_window))
        )
        .filter("peak IS NOT NULL")
        .selectExpr(
            "business",
            "date",
            "at_midnight - peak.depth AS peak_rides",
            "timestamp_seconds(peak.second) AS peak_at",
        )
    )


def _build_trip_events(trips: DataFrame, horizon: int) -> DataFrame:
    """Aggregate pickups and dropoffs per second, partitioned by ``day``, location and business.

    Fractional dropoff times are rounded up to the next second. ``early`` counts those dropoffs,
    and ``lead_time`` sums the fractions of a second added by rounding.
    """
    # Replicate pickups just after midnight to the previous day so its last dropoffs can match them.
    in_overlap_sql = f"lead_time IS NULL AND pmod(second, {DAY_SECONDS}) < {horizon}"
    days_sql = f"explode(if({in_overlap_sql}, array({_EVENT_DAY_SQL}, {_EVENT_DAY_SQL} - 1), array({_EVENT_DAY_SQL})))"
    return (
        _build_ride_intervals(trips.filter("business IS NOT NULL"))
        .selectExpr(
            "business",
            f"""stack(2,
                pickup_location, start, CAST(NULL AS DOUBLE),
                dropoff_location, finish, finish - start - total_ride_time
            ) AS ({ZONE_KEY}, second, lead_time)""",
        )
        .filter(f"{ZONE_KEY} IS NOT NULL AND second IS NOT NULL")
        .withColumn("day", F.expr(days_sql))
        .repartition(estimate_task_count(trips), *_EVENT_PARTITION_KEYS)
        .groupBy(*_EVENT_PARTITION_KEYS, "second")
        .agg(
            F.expr("bool_or(lead_time IS NULL) AS has_pickup"),
            F.expr("count(lead_time) AS dropoffs"),
            F.expr("count_if(lead_time > 0) AS early"),
            F.expr("sum(lead_time) AS lead_time"),
        )
    )


def next_pickup_gap(
    trips: DataFrame, zones: DataFrame, horizon: int = HOUR_SECONDS
) -> DataFrame:
    """Summarize, per zone, the time from a dropoff to the same business's next pickup there.

    ``followed_count`` counts the dropoffs followed by a pickup within ``horizon`` seconds, and
    ``average_gap`` is the mean gap for those dropoffs.
    """
    if not 0 <= horizon <= DAY_SECONDS:
        raise ValueError("horizon must be between 0 seconds and one day")
    # Put the hash first because Spark sorts fastest when the leading key has high cardinality.
    lookahead_window = (
        Window.partitionBy(F.hash(*_EVENT_PARTITION_KEYS), *_EVENT_PARTITION_KEYS)
        .orderBy(F.desc("second"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_pickup = F.min(F.expr("if(has_pickup, second, NULL)")).over(lookahead_window)
    followed_count_sql = f"""CASE
        WHEN gap < {horizon} THEN dropoffs WHEN gap = {horizon} THEN dropoffs - early ELSE 0 END"""
    total_gap_sql = f"followed * gap + if(gap < {horizon}, lead_time, 0)"
    gaps = (
        _build_trip_events(trips, horizon)
        .withColumn("gap", next_pickup - F.col("second"))
        .filter(f"dropoffs > 0 AND day = {_EVENT_DAY_SQL}")
        .withColumn("followed", F.expr(followed_count_sql))
        .groupBy(ZONE_KEY)
        .agg(
            F.sum("dropoffs").alias("dropoff_count"),
            F.sum("followed").alias("followed_count"),
            F.try_divide(F.sum(F.expr(total_gap_sql)), F.sum("followed")).alias(
                "average_gap"
            ),
        )
    )
    return gaps.join(broadcast_if_small(zones.select(ZONE_KEY)), ZONE_KEY)
