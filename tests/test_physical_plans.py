"""Test the physical plan properties that determine query scalability."""

import io
import re
from contextlib import redirect_stdout

import pytest

from curbflow.catalog import discover_queries
from curbflow.maintenance import feed, month_store
from curbflow.operators import lineage
from curbflow.operators.enrich import attach_zones
from curbflow.plans import loading, maintenance, routes
from curbflow.sources.store import Store
from curbflow.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows

QUERIES = discover_queries()
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explained(df, mode="formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "name", ["enrich_trips", "enrich_trips_as_of", "graph_triplets", "csv_scan_trips"]
)
def test_small_lookups_are_broadcast_with_auto_broadcast_off(
    spark, settings, sample_dir, name
):
    with settings(NO_AUTOMATIC_BROADCAST):
        plan = explained(QUERIES[name](spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loading.enrich_trips_as_of, loading.ENRICH_TRIPS_AS_OF_SQL),
        (loading.csv_scan_trips, loading.CSV_SCAN_TRIPS_SQL),
        (routes.route_fare_outliers, routes.ROUTE_FARE_OUTLIERS_SQL),
        (maintenance.trip_feed_upsert, maintenance.TRIP_FEED_UPSERT_SQL),
    ],
    ids=["zone history", "file headers", "route medians", "delivered trips"],
)
def test_joins_shuffle_above_broadcast_limit(
    spark, settings, monkeypatch, awkward_dir, query, sql
):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 0)
    with settings(NO_AUTOMATIC_BROADCAST):
        result = query(spark, awkward_dir)
        assert "Broadcast" not in explained(result)
        assert_matches_sql(result, sql, awkward_dir)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_pickup_boroughs", {"pickup_location", "date"}),
        ("earning_per_mile", {"time_of_day", "driver_total_pay", "trip_length"}),
        ("borough_flow_matrix", {"pickup_location", "dropoff_location", "time_of_day"}),
        ("peak_concurrent_rides", {"business", "date", "total_ride_time"}),
        (
            "approx_distinct_routes",
            {"business", "pickup_location", "dropoff_location", "date"},
        ),
        ("graph_degrees", {"pickup_location", "dropoff_location"}),
    ],
)
def test_trips_are_scanned_once_with_column_pruning(spark, sample_dir, name, columns):
    plan = explained(QUERIES[name](spark, sample_dir))
    (schema,) = re.findall(
        r"trips\.parquet\]\n(?:.*\n)??ReadSchema: struct<(.*)>", plan
    )
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_categorical_filters_are_pushed_down(spark, sample_dir):
    plan = explained(QUERIES["period_trips_by_borough"](spark, sample_dir))
    assert "EqualTo(time_of_day,evening)" in plan
    plan = explained(QUERIES["business_route_comparison"](spark, sample_dir))
    assert "In(business, [Lyft,Uber])" in plan


def test_filters_do_not_reparse_strings(spark, sample_dir):
    plan = explained(QUERIES["driver_pay_model"](spark, sample_dir))
    conditions = re.findall(r"Condition : .*", plan)
    assert conditions and not any("RLIKE" in condition for condition in conditions)


def test_feed_deduplication_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = explained(
        feed.deciding_messages(read_table(spark, sample_dir, "trip_feed")), "simple"
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_month_filter_prunes_store_partitions(spark, awkward_dir, tmp_path):
    QUERIES["enriched_trip_store"](spark, awkward_dir, str(tmp_path))
    february = month_store.read_stored_trips(Store(spark, tmp_path)).filter(
        "year = 2023 AND month = 2"
    )
    assert re.search(r"PartitionFilters: .*month#\d+ = 2", explained(february))


def test_skewed_join_key_is_split_when_lookup_exceeds_broadcast_limit(
    spark, settings, monkeypatch, sample_dir
):
    zones = read_table(spark, sample_dir, "zones")
    trips = spark.range(30_000).selectExpr(
        "id",
        "string(CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 280 END) AS pickup_location",
    )
    broadcast_result = attach_zones(trips, zones, "pickup")
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 1000)
    with settings({**NO_AUTOMATIC_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        shuffle_result = attach_zones(trips, zones, "pickup")
        assert "SortMergeJoin" in explained(shuffle_result)
        partition_sizes = (
            shuffle_result.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in partition_sizes.collect()) < 7000
        assert_same_rows(shuffle_result, broadcast_result)
