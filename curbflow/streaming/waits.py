"""Streaming long-wait detection: daily borough alerts and sessions (spells) per pickup location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.dates import DAY_SECONDS, date_from_epoch, year_month
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import checkpoint
from curbflow.operators.places import sum_by_place
from curbflow.schemas import LONG_WAIT_SECONDS
from curbflow.sources.store import Store, Table
from curbflow.streaming.sinks import merge_increments, start_store_sink

_DAILY_WAITS = Table("daily_waits", partition_by=("year_month",))
_ALERTS = Table("alerts", partition_by=("year_month",))
_SPELLS = Table("spells", partition_by=("first_month", "last_month"))
_SPELL_COLUMNS = (
    "pickup_location",
    "first_start",
    "last_start",
    "trip_count",
    "longest_wait",
)


def start_long_wait_alerts(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    interval: str | None = None,
    threshold_seconds: float = LONG_WAIT_SECONDS,
) -> StreamingQuery:
    """Maintain an alert for each borough and day whose mean wait exceeds the threshold.

    Alerts are raised, updated or cleared as new trips change the mean.
    """
    keys = ["Pickup_Borough", "date"]
    waits = (
        with_typed(trips, "date", "request_to_pickup")
        .dropna(subset=["date", "request_to_pickup"])
        .select("pickup_location", "date", "request_to_pickup")
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        aggs = (
            F.count("*").alias("wait_count"),
            F.sum("request_to_pickup").alias("wait_sum"),
        )
        daily_totals = sum_by_place(batch_df, zones, keys, *aggs)
        increments = daily_totals.withColumn("year_month", year_month("date"))
        mean_wait = F.expr("wait_sum / wait_count")
        merged = merge_increments(
            store, _DAILY_WAITS, increments, keys, average_waiting_time=mean_wait
        )
        alerts = merged.rows.filter(
            F.col("average_waiting_time") > threshold_seconds
        ).drop("wait_sum")
        store.replace(_ALERTS, alerts, merged.partitions)

    return start_store_sink(waits, path, process_batch, interval)


def read_long_wait_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the active long-wait alerts."""
    return Store(spark, path).read(_ALERTS).drop("year_month")


def _month_of(timestamp_col: str, offset_seconds: int = 0) -> Column:
    return year_month(date_from_epoch(F.unix_seconds(timestamp_col) + offset_seconds))


def _aggregate_spells(sessions: DataFrame, key: Column | str) -> DataFrame:
    """Aggregate partial sessions into one session per pickup location and key."""
    return (
        sessions.groupBy("pickup_location", key)
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("trip_count").alias("trip_count"),
            F.max("longest_wait").alias("longest_wait"),
        )
        .select(*_SPELL_COLUMNS)
    )


def _merge_spells(sessions: DataFrame, gap: int) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap`` seconds apart."""
    window = Window.partitionBy("pickup_location").orderBy("first_start")
    prev_end = F.max(F.unix_seconds("last_start")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = sessions.withColumn(
        "opens", F.unix_seconds("first_start") > prev_end + gap
    ).withColumn("spell", F.count_if("opens").over(window))
    return _aggregate_spells(numbered, "spell").withColumns(
        {"first_month": _month_of("first_start"), "last_month": _month_of("last_start")}
    )


def start_long_wait_spells(
    trips: DataFrame,
    path: str,
    interval: str | None = None,
    threshold_seconds: float = LONG_WAIT_SECONDS,
    gap: int = 1800,
) -> StreamingQuery:
    """Sessionize long waits per pickup location, with at most ``gap`` seconds between trip starts.

    A late-arriving trip may extend a stored session or merge two. Trips in the same ``gap``-second
    bucket always share a session and are pre-aggregated before the shuffle, so busy locations do
    not skew the sort.
    """
    if not 0 < gap <= DAY_SECONDS:
        raise ValueError("gap must be between one second and one day")
    long_waits = with_typed(trips, "request_to_pickup").filter(
        F.col("request_to_pickup") > threshold_seconds
    )
    single_trip_sessions = (
        with_typed(long_waits, "start")
        .dropna(subset=["pickup_location", "start"])
        .withColumn("start", F.timestamp_seconds("start"))
        .selectExpr("pickup_location", "start", "start", "1L", "request_to_pickup")
        .toDF(*_SPELL_COLUMNS)
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        sessions = _aggregate_spells(
            batch_df, F.floor(F.unix_seconds("first_start") / gap)
        )
        partitions = None
        if store.has(_SPELLS):
            month_range = F.array(
                _month_of("first_start", -gap), _month_of("last_start", gap)
            )
            incoming = checkpoint(sessions, months=F.collect_set(month_range))
            partitions = [
                (first, last)
                for first, last in store.partitions(_SPELLS)
                if any(
                    first <= high and low <= last
                    for low, high in incoming.metrics["months"]
                )
            ]
            sessions = (
                store.read(_SPELLS, partitions)
                .select(*_SPELL_COLUMNS)
                .union(incoming.rows)
            )
        store.replace(_SPELLS, _merge_spells(sessions, gap), partitions)

    return start_store_sink(single_trip_sessions, path, process_batch, interval)


def read_long_wait_spells(spark: SparkSession, path: str) -> DataFrame:
    """Read all long-wait sessions, including single-trip sessions and those that are still open."""
    return Store(spark, path).read(_SPELLS).select(*_SPELL_COLUMNS)
