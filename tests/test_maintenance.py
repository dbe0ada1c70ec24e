"""Tests for batch load idempotency, out-of-order delivery and crash recovery."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from curbflow.maintenance import (
    cleaning,
    feed,
    file_ingest,
    message_log,
    month_close,
    month_store,
    monthly_totals,
)
from curbflow.plans import boroughs as borough_plans
from curbflow.plans import demand, maintenance
from curbflow.reports import boroughs, fleet
from curbflow.schemas import TRIP_SCHEMA
from curbflow.sources.store import Store
from curbflow.sources.tables import read_table
from tests.awkward import make_edge_case_tables
from tests.stops import stop_at_publish
from tests.support import (
    assert_matches_sql,
    to_epoch_string,
    make_df,
    parse_utc_datetime,
    make_trip,
    collect_tuples,
    make_zone_rows,
)


def message(message_id, change_type, day, trip_id=1, **payload):
    metadata = {
        "message_id": message_id,
        "sent_at": parse_utc_datetime(f"2023-06-{day:02}"),
    }
    return {**metadata, "trip_id": trip_id, "change_type": change_type, **payload}


def test_files_are_ingested_exactly_once_despite_reruns_and_crash(
    spark, awkward_dir, tmp_path
):
    lines = read_table(spark, awkward_dir, "trip_lines")
    writer = Store(spark, tmp_path)
    file_ingest.ingest_lines(writer, lines.filter("file_id < 2"))
    with stop_at_publish():
        file_ingest.ingest_lines(writer, lines)
    file_ingest.ingest_lines(writer, lines)
    file_ingest.ingest_lines(Store(spark, tmp_path), lines)

    store = Store(spark, tmp_path)
    totals = file_ingest.control_totals(store)
    assert_matches_sql(totals, maintenance.TRIP_FILE_INGEST_SQL, awkward_dir)
    trips = file_ingest.read_loaded_trips(store)
    quarantine = collect_tuples(file_ingest.quarantine(store))
    assert trips.drop("file_id", "line_no").schema == TRIP_SCHEMA
    assert {row[:3] for row in quarantine} <= set(collect_tuples(lines))
    written_counts = Counter((file_id, status) for file_id, _, _, status in quarantine)
    written_counts.update((row.file_id, "loaded") for row in trips.collect())
    assert written_counts == {
        (row.file_id, row.status): row.line_count for row in totals.collect()
    }


def test_ingests_only_new_files(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    for name, pay in [("a", 1), ("b", 2)]:
        (tmp_path / f"{name}.csv").write_text(
            f"date,passenger_fare,driver_total_pay\n0,9,{pay}\n"
        )
        file_ingest.ingest_files(store, f"{tmp_path}/*.csv")
    loaded = file_ingest.read_loaded_trips(store).select("line_no", "driver_total_pay")
    assert sorted(collect_tuples(loaded)) == [(2, 1.0), (2, 2.0)]


def test_reload_overwrites_only_specified_month_partitions(spark, tmp_path):
    def make_trips(*days):
        return make_df(
            spark, "trips", [{"date": day and to_epoch_string(day)} for day in days]
        )

    def read_monthly_counts():
        return {
            row[:2]: row[2]
            for row in collect_tuples(
                month_store.compute_month_totals(Store(spark, tmp_path))
            )
        }

    zones = make_df(spark, "zones", [])
    first_batch = make_trips(
        "2023-01-31", "2023-02-01", "2023-03-01", "2024-02-01", None
    )
    month_store.load_months(Store(spark, tmp_path), first_batch, zones)
    initial_counts = read_monthly_counts()
    second_batch = make_trips(
        "2023-01-05", "2023-01-06", "2023-02-01", "2023-02-02", None, None, None
    )
    months = [(2023, 2), (2023, 3), month_store.UNDATED_PARTITION]
    with stop_at_publish():
        month_store.load_months(Store(spark, tmp_path), second_batch, zones, months)
    assert read_monthly_counts() == initial_counts
    for _ in range(2):
        month_store.load_months(Store(spark, tmp_path), second_batch, zones, months)
        assert read_monthly_counts() == {
            (2023, 1): 1,
            (2023, 2): 2,
            (2024, 2): 1,
            (None, None): 3,
        }


def test_reports_run_on_stored_trips(spark, awkward_dir, tmp_path):
    maintenance.enriched_trip_store(spark, awkward_dir, str(tmp_path))
    stored = month_store.read_stored_trips(Store(spark, tmp_path))
    zones = read_table(spark, awkward_dir, "zones")
    for report, sql in [
        (boroughs.top_pickup_boroughs(stored), borough_plans.TOP_PICKUP_BOROUGHS_SQL),
        (
            boroughs.borough_flow_matrix(stored, zones),
            borough_plans.BOROUGH_FLOW_MATRIX_SQL,
        ),
        (
            boroughs.trips_between_boroughs(stored, zones),
            borough_plans.TRIPS_BETWEEN_BOROUGHS_SQL,
        ),
        (fleet.peak_concurrent_rides(stored), demand.PEAK_CONCURRENT_RIDES_SQL),
    ]:
        assert_matches_sql(report, sql, awkward_dir)


@pytest.mark.parametrize(
    ("apply", "read", "sql"),
    [
        (feed.upsert_trips, feed.current_trips, maintenance.TRIP_FEED_UPSERT_SQL),
        (
            monthly_totals.update_monthly_totals,
            monthly_totals.stored_monthly_totals,
            maintenance.INCREMENTAL_MONTHLY_TOTALS_SQL,
        ),
    ],
    ids=["current trips", "monthly totals"],
)
def test_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path, apply, read, sql
):
    messages = make_edge_case_tables()["trip_feed"]
    first, second, third = (
        make_df(spark, "trip_feed", messages[offset::3]) for offset in range(3)
    )
    apply(Store(spark, tmp_path), first)
    rows_before_crash = set(collect_tuples(read(Store(spark, tmp_path))))
    with stop_at_publish():
        apply(Store(spark, tmp_path), second)
    assert set(collect_tuples(read(Store(spark, tmp_path)))) == rows_before_crash
    for batch in (third, second, first, make_df(spark, "trip_feed", [])):
        apply(Store(spark, tmp_path), batch)
    assert_matches_sql(read(Store(spark, tmp_path)), sql, awkward_dir)


def test_only_newer_message_restores_voided_trip(spark, tmp_path):
    store = Store(spark, tmp_path)
    for msg, expected_ids in [
        (message(5, "void", 2), []),
        (message(9, "add", 1), []),
        (message(4, "correct", 2), []),
        (message(6, None, 2), [6]),
    ]:
        feed.upsert_trips(store, make_df(spark, "trip_feed", [msg]))
        assert [
            trip.message_id for trip in feed.current_trips(store).collect()
        ] == expected_ids


def test_upsert_does_not_rewrite_other_buckets(spark, tmp_path):
    store = Store(spark, tmp_path)
    feed.upsert_trips(store, make_df(spark, "trip_feed", [message(1, "add", 1)]))
    files = set(feed.current_trips(store).inputFiles())
    feed.upsert_trips(
        store, make_df(spark, "trip_feed", [message(2, "add", 1, feed.IDS_PER_RANGE)])
    )
    assert files < set(feed.current_trips(store).inputFiles())


def test_retracted_values_are_fully_removed_from_totals(spark, tmp_path):
    def update_and_read_totals(*messages):
        monthly_totals.update_monthly_totals(
            store, make_df(spark, "trip_feed", list(messages))
        )
        return set(collect_tuples(monthly_totals.stored_monthly_totals(store)))

    store = Store(spark, tmp_path)
    january_trip = {"business": "A", "date": to_epoch_string("2023-01-01")}
    update_and_read_totals(
        message(1, "add", 1, 1, **january_trip, rideshare_profit="0.25"),
        message(
            2,
            "add",
            1,
            2,
            **january_trip,
            rideshare_profit="1e200",
            driver_total_pay="3",
        ),
    )
    correction = message(3, "correct", 2, 2, business="B", rideshare_profit="1")
    assert update_and_read_totals(correction) == {
        ("A", 1, 1, 0.25, None),
        ("B", None, 1, 1.0, None),
    }
    assert update_and_read_totals(message(4, "void", 3, 2)) == {("A", 1, 1, 0.25, None)}


def test_upsert_writes_only_changed_rows_and_compaction_preserves_trips(
    spark, tmp_path
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    def read_current_message_ids():
        trips = feed.current_trips(Store(spark, tmp_path))
        return dict(collect_tuples(trips.select("trip_id", "message_id")))

    store = Store(spark, tmp_path)
    ids = range(0, 10 * feed.IDS_PER_RANGE, feed.IDS_PER_RANGE // 64)
    added = [message(n, "add", 1, trip_id) for n, trip_id in enumerate(ids)]
    corrected = [
        message(-n, "correct", 2, trip_id) for n, trip_id in enumerate(ids[::64], 1)
    ]
    voided = [message(1000, "void", 3, 0)]
    for batch, expected_count in [
        (added, 640),
        (added, 640),
        (corrected + added, 650),
        (voided, 651),
    ]:
        feed.upsert_trips(store, make_df(spark, "trip_feed", batch))
        assert count_rows_on_disk() == expected_count
    expected = {
        msg["trip_id"]: msg["message_id"] for msg in added + corrected if msg["trip_id"]
    }
    with stop_at_publish():
        feed.compact_recent_messages(store)
    assert read_current_message_ids() == expected
    feed.compact_recent_messages(store)
    feed.upsert_trips(store, make_df(spark, "trip_feed", corrected))
    assert read_current_message_ids() == expected
    assert not any("recent" in file for file in feed.current_trips(store).inputFiles())


def test_compacted_log_preserves_rows_and_deduplicates_replays(spark, tmp_path):
    def read_logged_ids():
        messages = message_log.read_logged_messages(Store(spark, tmp_path))
        return sorted(row.message_id for row in messages.collect())

    batch = [message(day, "add", day, day % 2) for day in (1, 2, 3)]
    batch += [
        {**message(4, "void", 1), "sent_at": parse_utc_datetime("2023-05-31T23:59:59")}
    ]
    store = Store(spark, tmp_path)
    message_log.log_messages(store, make_df(spark, "trip_feed", batch * 2))
    with stop_at_publish():
        message_log.compact_log(store)
    assert read_logged_ids() == [1, 2, 3, 4]

    monthly_stats = message_log.compact_log(store)
    store.discard_superseded()
    counts = monthly_stats.drop("first_sent_at", "last_sent_at", "bytes_after")
    assert sorted(collect_tuples(counts)) == [
        (2023, 5, 1, 1, 1, 1),
        (2023, 6, 3, 2, 3, 1),
    ]
    files = set(tmp_path.rglob("*.parquet"))
    assert sum(row.bytes_after for row in monthly_stats.collect()) == sum(
        f.stat().st_size for f in files
    )
    message_log.compact_log(store)
    assert (
        set(tmp_path.rglob("*.parquet")) == files
        and len(list(tmp_path.rglob("*.json"))) == 1
    )

    reopened_store = Store(spark, tmp_path)
    message_log.log_messages(
        reopened_store, make_df(spark, "trip_feed", [*batch, message(5, "add", 2)])
    )
    message_log.compact_log(reopened_store)
    reopened_store.discard_superseded()
    assert read_logged_ids() == [1, 2, 3, 4, 5] and all(file.exists() for file in files)


def test_cleaning_repairs_quarantines_and_accounts_for_every_row(spark, tmp_path):
    measures = {"trip_length": "1", "total_ride_time": "9", "passenger_fare": "5"}
    valid_trip = make_trip(
        12, 7, business="Uber", date="0", driver_total_pay="2", **measures
    )
    overrides = [
        {"business": " uBER\t", "pickup_location": "012", "time_of_day": "Night"},
        {"business": "uber", "date": "?", "dropoff_location": None},
        {"dropoff_location": "7.0", "trip_length": "0"},
        {"business": None, "driver_total_pay": "NaN"},
    ]
    trips = make_df(
        spark,
        "trips",
        [valid_trip] * 10_003 + [{**valid_trip, **override} for override in overrides],
    )
    store = Store(spark, tmp_path)
    zones = make_df(spark, "zones", make_zone_rows([12, 7, "07"]))
    with stop_at_publish(after=True):
        cleaning.clean_trips(store, trips, zones)
    cleaning.clean_trips(store, trips, zones)
    assert set(collect_tuples(cleaning.compute_cleaning_totals(store))) == {
        ("Uber", "clean", 1, 2.0),
        ("Uber", "repeat", 10_002, 20_004.0),
        ("Uber", "repaired", 1, 2.0),
        ("Uber", "bad_date", 1, 2.0),
        ("Uber", "unknown_zone", 1, 2.0),
        (None, "bad_measure", 1, None),
    }
    repaired = cleaning.read_cleaned_trips(store).filter("status = 'repaired'").first()
    assert (repaired.pickup_location, repaired.time_of_day) == ("12", "night")
    assert repaired.trip_length == 1
    assert (
        cleaning.read_quarantined_trips(store)
        .filter("status = 'bad_date'")
        .first()
        .business
        == "uber"
    )


def test_quarantine_preserves_raw_values_of_repairable_invalid_and_empty_duplicates(
    spark, tmp_path
):
    # The malformed values are synthetic test data.
    measures = {
        "trip_length": " 1.50",
        "total_ride_time": "9e0",
        "passenger_fare": "+5",
    }
    repairable_trip = make_trip(
        "012", 12, business="uber ", date="0.5", driver_total_pay="2", **measures
    )
    repairable_trip |= {"time_of_day": "", "hourly_rate": "N/A"}
    invalid_trip = {**repairable_trip, "dropoff_location": None}
    store = Store(spark, tmp_path)
    zones = make_df(spark, "zones", make_zone_rows([12]))
    cleaning.clean_trips(
        store, make_df(spark, "trips", [repairable_trip, invalid_trip, {}] * 2), zones
    )

    rejected = [(repairable_trip, "repeat"), (invalid_trip, "repeat"), ({}, "repeat")]
    rejected += [(invalid_trip, "unknown_zone"), ({}, "bad_date")]
    expected = [
        (*map(trip.get, TRIP_SCHEMA.names), status) for trip, status in rejected
    ]
    quarantine = cleaning.read_quarantined_trips(store)
    cleaned = cleaning.read_cleaned_trips(store)
    assert sorted(collect_tuples(quarantine), key=str) == sorted(expected, key=str)
    assert (
        cleaned.columns[0] == "status" and cleaned.drop("status").schema == TRIP_SCHEMA
    )
    columns = (
        "status",
        "business",
        "pickup_location",
        "time_of_day",
        "trip_length",
        "hourly_rate",
    )
    assert collect_tuples(cleaned.select(*columns)) == [
        ("repaired", "Uber", "12", "", 1.5, None)
    ]


def test_month_closes_after_first_day_of_next_month(spark, tmp_path):
    def make_payload(day, profit):
        return {
            "business": "A",
            "date": to_epoch_string(day),
            "rideshare_profit": profit,
        }

    messages = [
        message(trip_id, "add", 1, trip_id, **make_payload("2023-05-31", "1"))
        for trip_id in (1, 2, 3, 4)
    ]
    messages += [
        message(5, "correct", 1, 1, **make_payload("2023-05-31", "2")),
        message(6, "correct", 2, 2, **make_payload("2023-05-30", "5")),
        message(7, "void", 2, 3),
        message(8, "correct", 2, 4, **make_payload("2023-06-01", "7")),
        message(9, "add", 2, 5, **make_payload("2023-05-01", "9")),
    ]
    store = Store(spark, tmp_path)
    for _ in range(2):
        totals = month_close.close_months(
            store, make_df(spark, "trip_feed", messages * 2)
        )
    assert {row[2:7] for row in collect_tuples(totals)} == {
        (5, "unchanged", 1, 2.0, 2.0),
        (5, "corrected", 1, 1.0, 5.0),
        (5, "removed", 2, 2.0, None),
        (5, "added", 1, None, 9.0),
        (6, "unchanged", 1, 7.0, 7.0),
    }
    expected_closed = [("A", 2023, 5, 4, 5.0, None), ("A", 2023, 6, 1, 7.0, None)]
    assert sorted(collect_tuples(month_close.closed_months(store))) == expected_closed
    ledger = dict(
        collect_tuples(
            month_close.restatement_ledger(store).select("trip_id", "movement")
        )
    )
    assert ledger == {2: "corrected", 3: "removed", 4: "removed", 5: "added"}
