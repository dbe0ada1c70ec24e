"""Aggregations on high-cardinality keys must not buffer an entire input split in one task."""

import re

import pytest

from curbflow.maintenance import message_log
from curbflow.operators import partitioning
from curbflow.plans import demand, quality
from curbflow.session import using_settings
from curbflow.sources.store import Store
from curbflow.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    parse_utc_datetime,
    make_trip,
    collect_tuples,
    write_tables,
    make_zone_rows,
)
from tests.test_physical_plans import explained


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 1000)


def first_buffering_or_shuffle_node(df) -> str:
    """Return the Aggregate, Sort or Exchange node closest above the plan's first file scan."""
    plan_above_scan = explained(df, "simple").split("FileScan")[0]
    return re.findall(r"Aggregate|Sort|Exchange", plan_above_scan)[-1]


def test_task_count_scales_with_input_size_and_defaults_when_unknown(
    spark, small_shares
):
    task_counts = [
        partitioning.estimate_task_count(spark.range(num_rows))
        for num_rows in (1, 10**5, 10**6)
    ]
    assert task_counts == [spark.sparkContext.defaultParallelism, 800, 8000]
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id int")
    assert partitioning.estimate_task_count(unknown_size_df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_next_pickup_gap_repartitions_before_aggregating(spark, tmp_path, small_shares):
    trips = [
        make_trip(
            n % 3,
            n % 4,
            business="A",
            date=str(n * 601),
            total_ride_time=str(900 + n / 2),
        )
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path, trips=trips, zones=make_zone_rows(range(4)))
    gaps_df = demand.next_pickup_gap(spark, data_dir)
    assert first_buffering_or_shuffle_node(gaps_df) == "Exchange"
    assert_matches_sql(gaps_df, demand.NEXT_PICKUP_GAP_SQL, data_dir)


def test_repeated_trips_repartitions_first_and_sums_partial_counts(
    spark, tmp_path, small_shares
):
    for file_index in range(4):
        rare_trips = [make_trip(n, n % 2 * file_index) for n in range(300)]
        data_dir = write_tables(
            tmp_path,
            trips=[*rare_trips, *[make_trip("hot", 0)] * (1 + 900 * (file_index % 2))],
        )
    duplicates_df = quality.repeated_trips(spark, data_dir)
    assert first_buffering_or_shuffle_node(duplicates_df) == "Exchange"
    assert_matches_sql(duplicates_df, quality.REPEATED_TRIPS_SQL, data_dir)


def test_log_repartitions_first_and_compacts_one_month_per_task_without_sorting(
    spark, tmp_path
):
    class SpyStore(Store):
        def replace_folders(self, table, df, folders):
            task_months_df = df.selectExpr(
                "spark_partition_id()", "sent_month"
            ).distinct()
            max_writers = int(
                spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            )
            writes.append(
                (
                    first_buffering_or_shuffle_node(df),
                    sorted(collect_tuples(task_months_df)),
                    max_writers,
                )
            )
            return super().replace_folders(table, df, folders)

    days = [
        parse_utc_datetime(f"2023-{month:02}-0{day}")
        for month in range(1, 13)
        for day in (1, 2)
    ]
    messages = [
        {"message_id": n, "trip_id": n, "sent_at": day} for n, day in enumerate(days)
    ]
    feed_df = read_table(
        spark, write_tables(tmp_path, trip_feed=messages * 2), "trip_feed"
    )
    store = SpyStore(spark, tmp_path / "log")
    writes = []
    with using_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        message_log.log_messages(store, feed_df)
        compaction_stats_df = message_log.compact_log(store)
    (ingest_node, _, _), (_, compaction_tasks, compaction_max_writers) = writes
    assert ingest_node == "Exchange" and compaction_max_writers > 1
    assert compaction_tasks == list(enumerate(range(202301, 202313)))
    assert (
        collect_tuples(compaction_stats_df.select("message_count", "files_after"))
        == [(2, 1)] * 12
    )
