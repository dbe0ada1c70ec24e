"""Test catalog queries against hand-computed results on a dataset of four zones and six trips."""

from datetime import date

import pyarrow as pa
import pytest

from curbflow.catalog import discover_queries
from curbflow.schemas import TRIP_COLUMNS, ZONE_REVISION_SCHEMA, ZONE_SCHEMA
from tests.support import (
    assert_same_rows,
    to_epoch_string,
    parse_utc_datetime,
    make_trip,
    collect_tuples,
    write_tables,
    make_zone_rows,
)

QUERIES = discover_queries()
ZONES = [
    ("1", "North", "Mill", "Core"),
    ("2", "North", "Park", "Core"),
    ("3", "South", "Dock", "Outer"),
    ("4", None, "Moor", None),
]
REVISIONS = [
    (1, date(2023, 1, 30), "1", "East"),
    (2, date(2023, 1, 30), "1", "South"),
    (3, date(2023, 2, 7), "2", "South"),
    (4, date(2023, 1, 1), "3", "North"),
]
INPUT_COLUMNS = (
    "business pickup_location dropoff_location time_of_day date trip_length request_to_pickup "
    "total_ride_time passenger_fare driver_total_pay rideshare_profit dollars_per_mile"
).split()
MONDAY = to_epoch_string("2023-01-30T08:10")
A_WEEK_LATER = to_epoch_string("2023-02-06T23:50")
TRIPS = [
    ("Uber", "1", "2", "morning", MONDAY, "2", "60", "600", "10", "8", "2", "4"),
    ("Uber", "1", "2", "morning", MONDAY, "2", "60", "600", "10", "8", "2", "4"),
    ("Lyft", "1", "2", "morning", MONDAY, "5", "300", "600", "25", "29", "-4", "6"),
    ("Uber", "2", "3", "night", A_WEEK_LATER, "0", "-5", "900", "20", "15", "5", "1"),
    ("Uber", "3", "1", None, None, "N/A", None, None, None, None, None, None),
    (None, "01", None, "night", "?", None, None, None, None, "3", None, None),
]


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    zones = [dict(zip(ZONE_SCHEMA.names, zone)) for zone in ZONES]
    trips = [dict(zip(INPUT_COLUMNS, trip)) for trip in TRIPS]
    revisions = [
        dict(zip(ZONE_REVISION_SCHEMA.names, revision)) for revision in REVISIONS
    ]
    data_dir = tmp_path_factory.mktemp("city")
    return write_tables(data_dir, trips=trips, zones=zones, zone_revisions=revisions)


def assert_rows(actual_df, expected):
    assert_same_rows(
        actual_df, pa.table(list(map(list, zip(*expected))), actual_df.columns)
    )


# Query name -> (filter condition selecting the rows to compare, expected rows).
WORKED_EXAMPLES = {
    "trip_column_profile": (
        "column_name IN ('business', 'trip_length', 'hourly_rate')",
        [
            ("business", 6, 1, 2, None, None, None),
            ("trip_length", 6, 1, 4, 1, 0.0, 5.0),
            ("hourly_rate", 6, 6, 0, 0, None, None),
        ],
    ),
    "trip_amount_reconciliation": (
        "checked_count > 0 OR column_name = 'hourly_rate' AND business IS NULL",
        [
            ("Uber", "rideshare_profit", 3, 1, 0),
            ("Uber", "dollars_per_mile", 2, 2, 0),
            ("Lyft", "rideshare_profit", 1, 0, 0),
            ("Lyft", "dollars_per_mile", 1, 0, 1),
            (None, "hourly_rate", 0, 1, 0),
        ],
    ),
    "unmatched_zone_keys": (
        "true",
        [("pickup", "01", 1, 3.0), ("dropoff", None, 1, 3.0)],
    ),
    "zone_revision_impact": ("true", [("North", "South", 1, 3, 45.0)]),
    "repeated_trips": (
        "true",
        [(*map(dict(zip(INPUT_COLUMNS, TRIPS[0])).get, TRIP_COLUMNS), 2)],
    ),
    "monthly_business_summary": (
        "true",
        [
            ("Uber", 2023, 1, 2, 20.0, 16.0, 4.0, 0.2, 2 / 3, None),
            ("Lyft", 2023, 1, 1, 25.0, 29.0, -4.0, -0.16, 1 / 3, None),
            ("Uber", 2023, 2, 1, 20.0, 15.0, 5.0, 0.25, 1.0, -0.5),
        ],
    ),
    "trip_cube": (
        "level IN (11, 13, 15)",
        [
            (11, None, 1, None, None, 3, 45.0, 140.0),
            (11, None, 2, None, None, 1, 15.0, -5.0),
            (11, None, None, None, None, 2, 3.0, None),
            (13, None, None, "North", None, 4, 60.0, 103.75),
            (13, None, None, "South", None, 1, None, None),
            (13, None, None, None, None, 1, 3.0, None),
            (15, None, None, None, None, 6, 63.0, 103.75),
        ],
    ),
    "trip_histograms": (
        "business = 'Uber'",
        [
            ("Uber", "trip_length", 2, 2, 2 / 3),
            ("Uber", "trip_length", 0, 1, 1 / 3),
            ("Uber", "request_to_pickup", 1, 2, 2 / 3),
            ("Uber", "request_to_pickup", -1, 1, 1 / 3),
            ("Uber", "driver_total_pay", 1, 2, 2 / 3),
            ("Uber", "driver_total_pay", 3, 1, 1 / 3),
        ],
    ),
    "borough_flow_matrix": (
        "true",
        [
            ("North", "North", 3, 3, 0, 0, 0, 0.75),
            ("North", "South", 1, 0, 0, 0, 1, 0.25),
            ("South", "North", 1, 0, 0, 0, 0, 1.0),
            ("South", "South", 0, 0, 0, 0, 0, 0.0),
        ],
    ),
    "daily_zone_demand": (
        "LocationID != '3'",
        [
            ("1", date(2023, 1, 30), 3, 3 / 7, 3),
            ("1", date(2023, 2, 6), 0, 0.0, -3),
            ("2", date(2023, 1, 30), 0, 0.0, 0),
            ("2", date(2023, 2, 6), 1, 1 / 7, 1),
            ("4", date(2023, 1, 30), 0, 0.0, 0),
            ("4", date(2023, 2, 6), 0, 0.0, 0),
        ],
    ),
    "weekday_hour_profile": (
        "true",
        [("North", 1, 8, 3, 140.0, 18.0), ("North", 1, 23, 1, -5.0, None)],
    ),
    "zone_net_flow": (
        "true",
        [
            ("1", "North", "Mill", "morning", 3, 0, -3),
            ("1", "North", "Mill", None, 0, 1, 1),
            ("2", "North", "Park", "morning", 0, 3, 3),
            ("2", "North", "Park", "night", 1, 0, -1),
            ("3", "South", "Dock", "night", 0, 1, 1),
            ("3", "South", "Dock", None, 1, 0, -1),
        ],
    ),
    "zone_earning_rates": (
        "true",
        [
            ("1", "Mill", "morning", 3, 5.0, 90.0),
            ("2", "Park", "night", 1, None, 60.0),
            ("3", "Dock", None, 1, None, None),
        ],
    ),
    "loss_making_routes": ("true", [("Lyft", "Mill to Park", 1, 1, -4.0)]),
    "business_route_comparison": (
        "true",
        [("1", "2", "morning", 2, 1, 10.0, 25.0, 8.0, 29.0, 2.5)],
    ),
    "route_fare_outliers": (
        "true",
        [("Lyft", "1", "2", date(2023, 1, 30), 25.0, 10.0)],
    ),
    "top_destinations_per_zone": (
        "true",
        [
            ("1", "2", "Mill", "Park", 3, 1, 1.0),
            ("2", "3", "Park", "Dock", 1, 1, 1.0),
            ("3", "1", "Dock", "Mill", 1, 1, 1.0),
        ],
    ),
    "graph_degrees": (
        "true",
        [
            ("1", 3, 1, 0, 1, 1),
            ("2", 1, 3, 0, 1, 1),
            ("3", 1, 1, 0, 1, 1),
            ("4", 0, 0, 0, 0, 0),
        ],
    ),
    "graph_triangles": (
        "true",
        [("1", 2, 1, 1.0), ("2", 2, 1, 1.0), ("3", 2, 1, 1.0), ("4", 0, 0, 0.0)],
    ),
    "graph_same_area_links": ("true", [("1", "2", "North", "Core", 3)]),
    # In January, zone 2 receives 0.83 of zone 1's initial rank and has no outgoing edges.
    "pagerank_by_month": (
        "id IN ('2', '3')",
        [
            (1, "2", 4 * 1.83 / 4.83),
            (1, "3", 4 / 4.83),
            (2, "2", 4 / 4.83),
            (2, "3", 4 * 1.83 / 4.83),
        ],
    ),
    # The random walk cycles 3 -> 1 -> 2, so its position depends only on the number of steps
    # since the last restart.
    "personalized_pagerank": (
        "home_borough = 'South'",
        [
            ("South", "3", sum(0.17 * 0.83**steps for steps in range(0, 20, 3))),
            ("South", "1", sum(0.17 * 0.83**steps for steps in range(1, 20, 3))),
            (
                "South",
                "2",
                sum(0.17 * 0.83**steps for steps in range(2, 20, 3)) + 0.83**20,
            ),
            ("South", "4", 0.0),
        ],
    ),
    "stream_demand_windows": (
        "trip_count > 1",
        [
            ("North", parse_utc_datetime(f"2023-01-30T{start}"), 3, 140.0)
            for start in ("07:15", "07:30", "07:45", "08:00")
        ],
    ),
    "stream_top_routes": (
        "true",
        [(2023, 1, 1, "Mill to Park", 2, 1, 3), (2023, 2, 1, "Park to Dock", 1, 0, 1)],
    ),
    "profit_change_bridge": (
        "true",
        [("Uber", 2023, 2, 1, 2, 5.0, 4.0, -2.0, 0.0, 3.0)],
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_hand_computed_result(spark, city, name):
    condition, expected = WORKED_EXAMPLES[name]
    assert_rows(QUERIES[name](spark, city).filter(condition), expected)


def test_top_destinations_includes_ties_at_rank_five(spark, tmp_path):
    trip_counts = {1: 5, 2: 4, 3: 3, 4: 3, 5: 2, 6: 2, 7: 1, "unknown": 9}
    trips = [
        make_trip(1, zone) for zone, count in trip_counts.items() for _ in range(count)
    ]
    data_dir = write_tables(tmp_path, trips=trips, zones=make_zone_rows(range(8)))
    result_df = QUERIES["top_destinations_per_zone"](spark, data_dir).select(
        "rank", "share"
    )
    assert_rows(
        result_df, [(1, 0.25), (2, 0.2), (3, 0.15), (3, 0.15), (5, 0.1), (5, 0.1)]
    )


def test_feed_health_late_count_matches_daily_close(spark, tmp_path):
    def make_message(message_id, change_type, day):
        base_fields = {
            "message_id": message_id,
            "trip_id": message_id,
            "sent_at": parse_utc_datetime("2023-01-10T23:00"),
        }
        return {
            **base_fields,
            "change_type": change_type,
            "date": day and to_epoch_string(day),
        }

    days = ["2023-01-10", "2023-01-09", "2023-01-07", "1970-01-01", None]
    messages = [
        make_message(message_id, "add", day) for message_id, day in enumerate(days)
    ]
    messages += [
        messages[2],
        make_message(7, "correct", "2023-01-01"),
        make_message(8, "void", None),
    ]
    data_dir = write_tables(tmp_path, trip_feed=messages)
    health_df = QUERIES["feed_health"](spark, data_dir)
    assert collect_tuples(health_df) == [
        (date(2023, 1, 10), 7, 1, 5, 1, 1, 1, 2, 3, 2, 1, 1, 1, 1)
    ]
    daily_close_rows = QUERIES["stream_daily_close"](spark, data_dir).collect()
    assert (
        sum(day.late_count for day in daily_close_rows) == health_df.first().late_count
    )


def test_drift_is_max_distance_between_monthly_cdfs(spark, tmp_path):
    lengths_by_month = {
        "2022-11": "1 2",
        "2022-12": "1.0 2 1e0 2",
        "2023-01": "1 2 2 3 x",
        "2023-02": "9",
    }
    trips = [
        {"date": to_epoch_string(f"{month}-01"), "trip_length": length}
        for month, lengths in {**lengths_by_month, "2023-04": "9"}.items()
        for length in lengths.split()
    ]
    drift_df = QUERIES["monthly_measure_drift"](
        spark, write_tables(tmp_path, trips=trips)
    )
    expected = [(2022, 12, 4, 2, 0.0), (2023, 1, 4, 4, 0.25), (2023, 2, 1, 4, 1.0)]
    assert sorted(collect_tuples(drift_df)) == [
        (None, "trip_length", *row) for row in expected
    ]


def test_ride_pooling_pairs_consecutive_trips_to_same_area(spark, tmp_path):
    dropoff_start_pairs = [
        (1, -300),
        (2, -50),
        (1, 0),
        (2, 300),
        (2, 300),
        (1, 601),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, 2),
    ]
    trips = [
        make_trip(1, zone, business="A", date=str(start))
        for zone, start in dropoff_start_pairs
    ]
    zones = [dict(zip(ZONE_SCHEMA.names, zone)) for zone in [*ZONES, ("5",)]]
    pooling_df = QUERIES["ride_pooling_potential"](
        spark, write_tables(tmp_path, trips=trips, zones=zones)
    )
    assert collect_tuples(pooling_df) == [("A", "1", 9, 6, 3, 1 / 3)]


def test_raw_input_preview_returns_complete_rows(spark, city, capsys):
    rows = {}
    for source, row_number, column, value in collect_tuples(
        QUERIES["raw_input_preview"](spark, city)
    ):
        rows.setdefault((source, row_number), {})[column] = value
    zones = [rows.pop(("zones", row_number)) for row_number in (1, 2, 3, 4)]
    assert sorted(tuple(map(zone.get, ZONE_SCHEMA.names)) for zone in zones) == ZONES
    unmatched_trips = list(TRIPS)
    for row_number in range(1, 6):
        unmatched_trips.remove(
            tuple(map(rows.pop(("trips", row_number)).get, INPUT_COLUMNS))
        )
    assert not rows and "Raw zones" in capsys.readouterr().out


def test_stratified_sample_is_unchanged_after_file_rename(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=[make_trip(1, zone) for zone in range(500)])
    original_sample = set(
        collect_tuples(QUERIES["stratified_trip_sample"](spark, data_dir))
    )
    (parquet_file,) = tmp_path.glob("trips.parquet/*")
    parquet_file.rename(parquet_file.with_name("renamed.parquet"))
    assert (
        set(collect_tuples(QUERIES["stratified_trip_sample"](spark, data_dir)))
        == original_sample
    )
