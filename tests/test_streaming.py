"""Streaming tests across multiple micro-batches, covering late data, failures and replays."""

import os
import time
from collections import Counter

import pytest

from curbflow.plans import streams
from curbflow.sources.store import Store
from curbflow.sources.tables import read_table_stream
from curbflow.streaming import feed, trips
from tests.awkward import make_edge_case_tables
from tests.stops import stop_at_publish
from tests.support import (
    assert_matches_sql,
    to_epoch_string,
    parse_utc_datetime,
    make_trip,
    collect_tuples,
    write_tables,
    make_zone_rows,
)

TABLES = make_edge_case_tables()


def write_input_batch(data_dir, batch_index):
    tables = {name: TABLES[name][batch_index::3] for name in ("trips", "trip_feed")}
    return write_tables(
        data_dir, **tables, zones=[] if batch_index else TABLES["zones"]
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_monthly_totals",
        "stream_demand_windows",
        "stream_top_routes",
        "stream_long_wait_alerts",
        "stream_long_wait_spells",
        "stream_feed_dedup",
        "stream_daily_close",
    ],
)
def test_stream_recovers_from_failures_before_and_after_publish(spark, tmp_path, name):
    query = getattr(streams, name)
    data_dir = tmp_path / "data"
    output_dir = f"{tmp_path}/output"
    query(spark, write_input_batch(data_dir, 0), output_dir)
    with stop_at_publish():
        query(spark, write_input_batch(data_dir, 1), output_dir)
    with stop_at_publish(after=True):
        query(spark, str(data_dir), output_dir)
    result_df = query(spark, write_input_batch(data_dir, 2), output_dir)
    assert_matches_sql(
        result_df, getattr(streams, f"{name.upper()}_SQL"), str(data_dir)
    )
    assert Store(spark, output_dir).version == 3


@pytest.mark.parametrize("name", ["stream_top_routes", "stream_daily_close"])
def test_large_backlog_is_split_into_micro_batches(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr("curbflow.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for batch_index in range(3):
        data_dir = write_input_batch(tmp_path / "data", batch_index)
    result_df = getattr(streams, name)(spark, data_dir, f"{tmp_path}/output")
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), data_dir)
    assert Store(spark, f"{tmp_path}/output").version == 3


def test_batch_replay_does_not_duplicate_enriched_trips(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for batch_index in (0, 1):
        streams.stream_enrich_trips(
            spark, write_input_batch(data_dir, batch_index), str(output_dir)
        )
    for commit_file in (output_dir / "_progress" / "commits").glob("*1*"):
        commit_file.unlink()
    result_df = streams.stream_enrich_trips(
        spark, write_input_batch(data_dir, 2), str(output_dir)
    )
    assert_matches_sql(result_df, streams.STREAM_ENRICH_TRIPS_SQL, str(data_dir))


def test_long_wait_alert_is_raised_updated_and_cleared(spark, tmp_path):
    write_tables(tmp_path, zones=make_zone_rows([1]))
    for wait, expected in [("400", [(1, 400.0)]), ("300", [(2, 350.0)]), ("200", [])]:
        data_dir = write_tables(
            tmp_path, trips=[make_trip(1, 1, date="0", request_to_pickup=wait)]
        )
        alerts_df = streams.stream_long_wait_alerts(
            spark, data_dir, f"{tmp_path}/output"
        )
        assert (
            collect_tuples(alerts_df.select("wait_count", "average_waiting_time"))
            == expected
        )


def test_late_trips_merge_and_extend_sessions_across_month_boundary(spark, tmp_path):
    midnight = int(to_epoch_string("2023-02-01"))
    for offsets, expected in [
        ([-1800, 1800, 3601], {(-1800, -1800, 1), (1800, 1800, 1), (3601, 3601, 1)}),
        ([0], {(-1800, 1800, 3), (3601, 3601, 1)}),
        ([-3600], {(-3600, 1800, 4), (3601, 3601, 1)}),
        ([3600], {(-3600, 3601, 6)}),
    ]:
        new_trips = [
            make_trip(1, 1, date=str(midnight + offset), request_to_pickup="301")
            for offset in offsets
        ]
        data_dir = write_tables(tmp_path, trips=new_trips)
        sessions_df = streams.stream_long_wait_spells(
            spark, data_dir, f"{tmp_path}/output"
        )
        bound_exprs = (
            f"unix_seconds({bound}_start) - {midnight}" for bound in ("first", "last")
        )
        assert Counter(
            collect_tuples(sessions_df.selectExpr(*bound_exprs, "trip_count"))
        ) == Counter(expected)


def test_late_and_undated_messages_are_quarantined_once(spark, tmp_path):
    def make_add_message(message_id, sent_at, date=to_epoch_string("2023-01-01T12:00")):
        ids = {"message_id": message_id, "trip_id": 1}
        return {
            **ids,
            "change_type": "add",
            "sent_at": parse_utc_datetime(sent_at),
            "date": date,
        }

    messages = [
        make_add_message(1, "2023-01-02T23:59:59"),
        make_add_message(2, "2023-01-03"),
    ]
    messages += [make_add_message(3, "2023-01-01", date="?")]
    for _ in range(2):
        data_dir = write_tables(tmp_path, trip_feed=messages * 2)
        daily_close_df = streams.stream_daily_close(
            spark, data_dir, f"{tmp_path}/output"
        )
    assert collect_tuples(daily_close_df.select("on_time_count", "late_count")) == [
        (1, 1)
    ]
    quarantined_df = feed.read_quarantined_messages(spark, f"{tmp_path}/output").select(
        "message_id", "verdict"
    )
    assert sorted(collect_tuples(quarantined_df)) == [(2, "late"), (3, "undated")]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    output_dir = f"{tmp_path}/output"
    streams.stream_monthly_totals(spark, write_tables(tmp_path, trips=[{}]), output_dir)
    data_dir = write_tables(tmp_path, trips=[{}])
    os.utime(tmp_path / "trips.parquet" / "1.parquet", (1e9, 1e9))
    assert (
        streams.stream_monthly_totals(spark, data_dir, output_dir).first().trip_count
        == 2
    )


def test_query_with_trigger_interval_keeps_running(spark, tmp_path):
    output_dir = f"{tmp_path}/output"
    stream_df = read_table_stream(spark, write_tables(tmp_path, trips=[]), "trips")
    query = trips.start_monthly_totals(stream_df, output_dir, "100 milliseconds")
    try:
        for expected_count in (1, 2):
            write_tables(tmp_path, trips=[{}])
            time.sleep(0.3)
            query.processAllAvailable()
            assert (
                trips.read_monthly_totals(spark, output_dir).first().trip_count
                == expected_count
            )
    finally:
        query.stop()


def test_store_with_missing_checkpoint_is_rejected(spark, tmp_path):
    Store(spark, f"{tmp_path}/output").publish(batch_id=4)
    with pytest.raises(RuntimeError, match="progress"):
        streams.stream_monthly_totals(
            spark, write_tables(tmp_path, trips=[]), f"{tmp_path}/output"
        )
