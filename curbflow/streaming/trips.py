"""Live tables of enriched trips, monthly totals, demand and busiest routes.

Each ``start_*`` function takes a stream of raw trips and the path of its own store, and the
matching ``read_*`` function returns the current result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.dates import date_from_epoch, year_month
from curbflow.functions.measures import label_counts, sum_of_label_counts
from curbflow.operators.conform import with_typed
from curbflow.operators.enrich import attach_zones, enrich_trips
from curbflow.operators.places import sum_by_route
from curbflow.operators.ranking import top_k_per_group
from curbflow.reports.monthly import monthly_totals
from curbflow.schemas import MAIN_BUSINESSES, ROUTE_KEY
from curbflow.sources.store import Store, Table
from curbflow.streaming.sinks import (
    merge_increments,
    build_checkpointed_writer,
    start_store_sink,
)

_ENRICHED_TRIPS = "enriched_trips"
_MONTHLY_TOTALS = Table("monthly_totals")
_DEMAND_WINDOWS = Table("demand_windows", partition_by=("year_month",))
_ROUTE_COUNTS = Table("route_counts", partition_by=("year", "month"))
_LEADERBOARD = Table("leaderboard", partition_by=("year", "month"))


def start_enriched_trips(
    trips: DataFrame, zones: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append enriched trips to a table. Spark's file sink commits each micro-batch exactly once."""
    writer = build_checkpointed_writer(enrich_trips(trips, zones), path, interval)
    return writer.format("parquet").start(f"{path}/{_ENRICHED_TRIPS}")


def read_enriched_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the enriched trips from all committed micro-batches."""
    return spark.read.parquet(f"{path}/{_ENRICHED_TRIPS}")


def start_monthly_totals(
    trips: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the monthly report. Months are aggregated across years, so state stays small."""

    def overwrite_report(store: Store, report: DataFrame) -> None:
        store.replace(_MONTHLY_TOTALS, report)

    return start_store_sink(
        monthly_totals(trips), path, overwrite_report, interval, "complete"
    )


def read_monthly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read trip counts, profit and driver pay per business and month."""
    return Store(spark, path).read(_MONTHLY_TOTALS)


def _aggregate_sliding_windows(
    pickups: DataFrame, slide_seconds: int, slides_per_window: int
) -> DataFrame:
    """Pre-aggregate trips per slide, then explode only those totals into overlapping windows."""
    sum_cols = ("trip_count", "wait_sum", "wait_count")
    slide = F.col("slide")
    return (
        pickups.groupBy("Pickup_Borough", F.floor(F.col("start") / slide_seconds))
        .agg(F.count("*"), F.sum("request_to_pickup"), F.count("request_to_pickup"))
        .toDF("Pickup_Borough", "slide", *sum_cols)
        .withColumn(
            "slide", F.explode(F.sequence(slide - slides_per_window + 1, slide))
        )
        .groupBy("Pickup_Borough", "slide")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "Pickup_Borough",
            F.timestamp_seconds(slide * slide_seconds).alias("window_start"),
            year_month(date_from_epoch(slide * slide_seconds)).alias("year_month"),
            *sum_cols,
        )
    )


def start_demand_windows(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    interval: str | None = None,
    slide_seconds: int = 900,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Maintain pickup counts and mean wait per borough in sliding windows (one hour by default)."""
    pickups = (
        attach_zones(with_typed(trips, "start", "request_to_pickup"), zones, "pickup")
        .filter("start IS NOT NULL")
        .select("Pickup_Borough", "start", "request_to_pickup")
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        windows = _aggregate_sliding_windows(batch_df, slide_seconds, slides_per_window)
        mean_wait = F.try_divide("wait_sum", "wait_count")
        keys = ["Pickup_Borough", "window_start"]
        merge_increments(
            store, _DEMAND_WINDOWS, windows, keys, average_waiting_time=mean_wait
        )

    return start_store_sink(pickups, path, process_batch, interval)


def read_demand_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-empty demand windows, including those that are still open."""
    windows = Store(spark, path).read(_DEMAND_WINDOWS)
    return windows.select(
        "Pickup_Borough", "window_start", "trip_count", "average_waiting_time"
    )


def start_top_routes(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    interval: str | None = None,
    businesses: Sequence[str] = MAIN_BUSINESSES,
    k: int = 10,
) -> StreamingQuery:
    """Maintain each month's top ``k`` zone routes by trip count for the given businesses.

    Counts are stored for all routes, since any could enter the top ``k``. Only affected months are
    reranked.
    """
    filtered_trips = with_typed(
        trips.filter(F.col("business").isin(*businesses)), "date"
    )
    routes = filtered_trips.filter("date IS NOT NULL").select(
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        *ROUTE_KEY,
        "business",
    )
    month_keys = ["year", "month"]

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        business_counts = label_counts("business", businesses)
        increments = sum_by_route(batch_df, zones, "Zone", month_keys, *business_counts)
        total = sum_of_label_counts(businesses)
        counts = merge_increments(
            store, _ROUTE_COUNTS, increments, [*month_keys, "Route"], total_count=total
        )
        order_by = [F.desc("total_count"), F.asc_nulls_last("Route")]
        ranked = top_k_per_group(
            counts.rows, month_keys, order_by, k, F.row_number, "position"
        )
        leaderboard = ranked.select(
            *month_keys, "position", *counts.rows.drop(*month_keys).columns
        )
        store.replace(_LEADERBOARD, leaderboard, counts.partitions)

    return start_store_sink(routes, path, process_batch, interval)


def read_top_routes(spark: SparkSession, path: str) -> DataFrame:
    """Read the top routes for each calendar month."""
    return Store(spark, path).read(_LEADERBOARD)
