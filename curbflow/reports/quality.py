"""Data quality reports for assessing the reliability of the other reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import date_from_epoch
from curbflow.functions.measures import sum_money
from curbflow.functions.parsing import number
from curbflow.operators.conform import with_typed
from curbflow.operators.enrich import ROLES, attach_zones, enrich_trips_as_of
from curbflow.operators.lineage import broadcast_if_small, checkpoint
from curbflow.operators.partitioning import estimate_task_count
from curbflow.schemas import TRIP_COLUMNS, TRIP_LABELS, TRIP_MEASURES, ZONE_KEY

# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4

# SQL expression for the expected value of each derived column.
DERIVED_AMOUNTS = {
    "rideshare_profit": "passenger_fare - driver_total_pay",
    "on_scene_to_dropoff": "on_scene_to_pickup + total_ride_time",
    "hourly_rate": "try_divide(3600 * driver_total_pay, on_scene_to_dropoff)",
    "dollars_per_mile": "try_divide(driver_total_pay, trip_length)",
}


def trip_column_profile(raw_trips: DataFrame) -> DataFrame:
    """Profile each raw trip column: null, distinct and unparseable counts, and numeric range.

    A single scan computes value frequencies for all columns, so only distinct values are parsed.
    """
    frequencies = (
        raw_trips.select(F.posexplode(F.array(*TRIP_COLUMNS)).alias("position", "text"))
        .groupBy("position", "text")
        .agg(F.count("*").alias("frequency"))
    )
    placeholder_rows = raw_trips.sparkSession.range(
        len(TRIP_COLUMNS), numPartitions=1
    ).selectExpr("int(id) AS position", "0L AS frequency")
    is_numeric = ~F.col("column_name").isin(*TRIP_LABELS)
    unparseable_count = F.expr(
        "sum(if(text IS NOT NULL AND value IS NULL, frequency, 0))"
    )
    return (
        frequencies.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("value", number("text"))
        .withColumn("column_name", F.lit(list(TRIP_COLUMNS))[F.col("position")])
        .groupBy("column_name")
        .agg(
            F.sum("frequency").alias("row_count"),
            F.expr("sum(if(text IS NULL, frequency, 0)) AS null_count"),
            F.count("text").alias("distinct_count"),
            F.when(is_numeric, unparseable_count).alias("unreadable_count"),
            F.when(is_numeric, F.min("value")).alias("min_value"),
            F.when(is_numeric, F.max("value")).alias("max_value"),
        )
    )


def unmatched_zone_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count and pay per pickup or dropoff location missing from the zone lookup."""
    endpoints = trips.withColumnsRenamed(
        {f"{role}_location": role for role in ROLES}
    ).unpivot("driver_total_pay", list(ROLES), "role", "location")
    zone_keys = broadcast_if_small(zones.select(F.col(ZONE_KEY).alias("location")))
    return (
        with_typed(
            endpoints.join(zone_keys, "location", "left_anti"), "driver_total_pay"
        )
        .groupBy("role", "location")
        .agg(
            F.count("*").alias("trip_count"),
            sum_money("driver_total_pay").alias("total_earnings"),
        )
    )


def repeated_trips(raw_trips: DataFrame) -> DataFrame:
    """Return records duplicated across all 15 trip columns, with their count in ``copies``.

    Records are repartitioned before counting to balance the tasks. Hot keys frequent enough to fill
    a task are salted and counted in two stages, so heavy duplication does not cause skew.
    """
    num_partitions = estimate_task_count(raw_trips)
    row_hash = F.xxhash64(*TRIP_COLUMNS).alias("digest")
    support = max(1 / (2 * num_partitions), _MIN_SUPPORT)
    (hot_hashes,) = raw_trips.select(row_hash).freqItems(["digest"], support).first()
    salt = F.when(row_hash.isin(hot_hashes), F.spark_partition_id())
    return (
        raw_trips.select(*TRIP_COLUMNS, salt.alias("part"))
        .repartition(num_partitions, *TRIP_COLUMNS, "part")
        .groupBy(*TRIP_COLUMNS, "part")
        .count()
        .filter("count > 1 OR part IS NOT NULL")
        .groupBy(*TRIP_COLUMNS)
        .agg(F.sum("count").alias("copies"))
        .filter("copies > 1")
    )


def trip_amount_reconciliation(trips: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Count mismatches between stored and recomputed values per business and derived column.

    A trip is unchecked if the derived value or either input is not a number, or a divisor is 0.
    """
    measures = [name for name in TRIP_MEASURES if name != "request_to_pickup"]
    errors = [
        f"abs({name} - ({expr})) AS {name}_error"
        for name, expr in DERIVED_AMOUNTS.items()
    ]
    check_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(f"{name}_error").alias("checked_count"),
            F.count_if(F.isnull(f"{name}_error")).alias("unchecked_count"),
            F.count_if(F.col(f"{name}_error") > tolerance).alias("mismatch_count"),
        )
        for name in DERIVED_AMOUNTS
    ]
    return (
        with_typed(trips, *measures)
        .selectExpr("business", *errors)
        .groupBy("business")
        .agg(F.array(*check_results).alias("verdicts"))
        .select("business", F.inline("verdicts"))
    )


def zone_revision_impact(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return the pickups and pay that change borough under the revisions in effect on each date.

    There is one row per pair of differing original and revised boroughs; either may be null.
    """
    daily_totals = (
        with_typed(trips, "date", "driver_total_pay")
        .groupBy("pickup_location", "date")
        .agg(F.count("*").alias("trips"), F.sum("driver_total_pay").alias("pay"))
    )
    baseline = attach_zones(daily_totals, zones, "pickup").selectExpr(
        *daily_totals.columns, "Pickup_Borough AS lookup_borough"
    )
    return (
        enrich_trips_as_of(baseline, zones, revisions, "pickup")
        .filter("Pickup_Borough IS DISTINCT FROM lookup_borough")
        .groupBy("lookup_borough", F.col("Pickup_Borough").alias("revised_borough"))
        .agg(
            F.count_distinct("pickup_location").alias("zone_count"),
            F.sum("trips").alias("trip_count"),
            sum_money("pay").alias("total_earnings"),
        )
    )


def feed_health(
    feed: DataFrame,
    grace_days: int = 1,
    alt_grace_days: Sequence[int] = (0, 2, 3, 7, 14, 30),
) -> DataFrame:
    """Count messages, redeliveries, corrections, voids and late arrivals per UTC send date.

    ``late_count`` counts the messages that the daily close excludes as late: ``add`` messages sent
    more than ``grace_days`` after the trip date. ``late_with_grace_<n>`` is the same count for a
    grace period of n days. Late corrections are counted separately because no grace period admits
    them.
    """
    sent_day = date_from_epoch(F.unix_seconds("sent_at")).alias("sent_day")
    messages = feed.groupBy("message_id", sent_day, "change_type", "date").count()

    def count_late(change_type: str, max_delay_days: int) -> Column:
        delay_days = F.datediff("sent_day", "date")
        return F.count_if(
            (F.col("change_type") == change_type) & (delay_days > max_delay_days)
        )

    return (
        with_typed(messages, "date")
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("message_count"),
            F.expr("sum(count - 1) AS redelivery_count"),
            F.expr("count_if(change_type = 'add') AS add_count"),
            F.expr("count_if(change_type = 'correct') AS correction_count"),
            F.expr("count_if(change_type = 'void') AS void_count"),
            count_late("correct", grace_days).alias("late_correction_count"),
            count_late("add", grace_days).alias("late_count"),
            *(
                count_late("add", days).alias(f"late_with_grace_{days}")
                for days in alt_grace_days
            ),
        )
    )


def preview_inputs(inputs: Mapping[str, DataFrame], row_count: int = 5) -> DataFrame:
    """Print a few raw rows from each named input and return them unpivoted, one row per cell."""
    previews = []
    for source, df in inputs.items():
        first_rows = df.limit(row_count).coalesce(1)
        sample = checkpoint(
            first_rows.withColumn("row_no", F.monotonically_increasing_id())
        ).rows
        print(f"Raw {source}")
        sample.drop("row_no").show(row_count, truncate=False)
        id_columns = [
            F.lit(source).alias("source"),
            F.expr("int(row_no + 1) AS row_no"),
        ]
        previews.append(sample.unpivot(id_columns, df.columns, "column_name", "value"))
    return reduce(DataFrame.union, previews)
