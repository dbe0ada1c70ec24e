"""Typed, enriched trips partitioned by calendar month, so reports avoid reparsing raw text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import date_from_epoch, year_month
from curbflow.functions.measures import sum_money
from curbflow.operators.conform import conform_trips, with_typed
from curbflow.operators.enrich import attach_zones
from curbflow.sources.store import Partition, Store, Table

ENRICHED_TRIPS = Table("enriched_trips", partition_by=("year", "month"))
UNDATED_PARTITION: Partition = (None, None)


def load_months(
    store: Store,
    raw_trips: DataFrame,
    zones: DataFrame,
    months: Sequence[Partition] | None = None,
) -> None:
    """Overwrite the whole enriched trips table, or only the given ``(year, month)`` partitions.

    A reloaded month that no longer has trips becomes empty. Trips are not shuffled: each input
    split writes its own files, so a large partition is written by many tasks.
    """
    trips = with_typed(raw_trips, "start").withColumn(
        "date", date_from_epoch(F.col("start"))
    )
    if months is not None:
        month_keys = [
            year * 100 + month
            for year, month in months
            if (year, month) != UNDATED_PARTITION
        ]
        month_filter = F.coalesce(year_month("date"), F.lit(0)).isin(
            month_keys + [0] * (UNDATED_PARTITION in months)
        )
        trips = trips.filter(month_filter)
    enriched = attach_zones(conform_trips(trips, "start"), zones).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    with store.transaction():
        store.replace(ENRICHED_TRIPS, enriched, months)


def read_stored_trips(
    store: Store, months: Sequence[Partition] | None = None
) -> DataFrame:
    """Read the stored trips, which every report accepts in place of raw or enriched trips."""
    return store.read(ENRICHED_TRIPS, months)


def compute_month_totals(store: Store) -> DataFrame:
    """Compute monthly control totals: trips, trips with both boroughs known, and driver pay."""
    return (
        read_stored_trips(store)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("count(Pickup_Borough, Dropoff_Borough) AS located_count"),
            sum_money("driver_total_pay").alias("total_earnings"),
        )
    )
