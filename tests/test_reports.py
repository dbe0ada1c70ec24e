"""Test reports against hand-computed results for ties, boundaries, nulls and sort order."""

import datetime
from collections import Counter

import pytest

from curbflow.catalog import discover_queries
from curbflow.operators.enrich import enrich_trips, enrich_trips_as_of
from curbflow.plans.boroughs import (
    trips_between_boroughs,
    trips_between_boroughs_sample,
)
from curbflow.reports import (
    boroughs,
    earnings,
    fleet,
    monthly,
    overview,
    routes,
    waiting,
)
from tests.support import (
    to_epoch_string,
    make_df,
    make_trip,
    collect_tuples,
    make_zone_rows,
)

NEW_YEAR = int(to_epoch_string("2023-01-01"))


def make_trips_df(spark, *rows):
    return make_df(spark, "trips", list(rows))


@pytest.mark.parametrize(
    ("counts", "pickups", "dropoffs"),
    [([9, 9, 8, 7, 6, 5, 4], 5, 6), ([9, 8, 7, 6, 5, 5, 1], 6, 6)],
)
def test_borough_rankings_treat_ties_differently(spark, counts, pickups, dropoffs):
    zones = make_df(
        spark, "zones", [{"LocationID": str(n), "Borough": f"B{n}"} for n in range(7)]
    )
    trips = make_trips_df(
        spark,
        *(make_trip(n, n) for n, count in enumerate(counts) for _ in range(count)),
    )
    reports = {
        boroughs.top_pickup_boroughs: pickups,
        boroughs.top_dropoff_boroughs: dropoffs,
    }
    for report, row_count in reports.items():
        assert [row.trip_count for row in report(trips, zones).collect()] == counts[
            :row_count
        ]


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("top_pickup_boroughs", lambda row: (row.Month or 0, -row.trip_count)),
        ("top_dropoff_boroughs", lambda row: (row.Month or 0, -row.trip_count)),
        ("top_earning_routes", lambda row: -row.total_profit),
        ("top_routes_by_business", lambda row: -row.total_count),
        ("avg_pay_by_time_of_day", lambda row: -row[1]),
        ("avg_length_by_time_of_day", lambda row: -row[1]),
        ("long_wait_days", lambda row: row.day),
        ("graph_same_area_links", lambda row: -row["count"]),
    ],
)
def test_reports_have_expected_sort_order(spark, sample_dir, name, key):
    rows = discover_queries()[name](spark, sample_dir).collect()
    assert rows and rows == sorted(rows, key=key)


def test_routes_tied_to_the_cent_sort_by_name_with_nulls_last(spark):
    zones = make_df(
        spark, "zones", [{"LocationID": name, "Borough": name} for name in "abc"]
    )
    pay_by_zone = {"b": "5.004", "?": "5", "a": "5.001", "c": "x"}
    trips = make_trips_df(
        spark,
        *(
            make_trip(zone, zone, driver_total_pay=pay)
            for zone, pay in pay_by_zone.items()
        ),
    )
    ranked = [row.Route for row in routes.top_earning_routes(trips, zones).collect()]
    assert ranked == ["a to a", "b to b", None, "c to c"]


def test_route_totals_exclude_other_businesses(spark):
    trips = make_trips_df(
        spark, *(make_trip(1, 1, business=name) for name in ("Uber", "Uber", "Other"))
    )
    report = routes.top_routes_by_business(
        trips, make_df(spark, "zones", make_zone_rows([1]))
    )
    assert collect_tuples(report) == [("Zone 1 to Zone 1", 2, 0, 2)]


def test_location_join_keys_match_as_exact_strings(spark):
    trips = make_trips_df(spark, make_trip("01", 1))
    (trip,) = enrich_trips(
        trips, make_df(spark, "zones", make_zone_rows([1]))
    ).collect()
    assert (trip.Pickup_Zone, trip.Dropoff_Zone) == (None, "Zone 1")


def test_row_count_reflects_join_fanout_from_duplicate_zone_key(spark):
    zones = make_df(spark, "zones", make_zone_rows([1, 1, 2]))
    assert collect_tuples(
        overview.trip_row_count(make_trips_df(spark, make_trip(1, 2)), zones)
    ) == [(2,)]


def test_reports_support_point_in_time_boroughs(spark):
    revision = {
        "revision_id": 1,
        "valid_from": datetime.date(2023, 2, 1),
        "LocationID": "1",
    }
    trips = make_trips_df(
        spark,
        *(
            make_trip(1, 1, date=to_epoch_string(day))
            for day in ("2023-01-31", "2023-02-01")
        ),
    )
    revisions = make_df(spark, "zone_revisions", [{**revision, "Borough": "New"}])
    enriched = enrich_trips_as_of(
        trips, make_df(spark, "zones", make_zone_rows([1])), revisions
    )
    assert collect_tuples(boroughs.top_pickup_boroughs(enriched)) == [
        ("B", 1, 1),
        ("New", 2, 1),
    ]


def test_monthly_totals_default_to_32_bit_precision(spark):
    amounts = ("16777217", "-16777216", "x")
    trips = make_trips_df(
        spark, *({"rideshare_profit": a, "driver_total_pay": a} for a in amounts)
    )
    assert monthly.monthly_profit(trips).first().total_profit == 1
    assert monthly.monthly_driver_earnings(trips).first().total_earnings == 0
    assert monthly.monthly_driver_earnings(trips, "double").first().total_earnings == 1
    assert monthly.monthly_profit(trips.limit(1)).first().total_profit == 16777216


def test_earning_per_mile_is_a_ratio_of_means(spark):
    rows = [("a", "10", "1"), ("a", "20", "4"), ("a", "30", None)]
    rows += [("b", "5", "0"), (None, "1", "1")]
    trips = spark.createDataFrame(
        rows, ["time_of_day", "driver_total_pay", "trip_length"]
    )
    assert dict(collect_tuples(earnings.earning_per_mile(trips))) == {
        "a": 8.0,
        "b": None,
    }


def test_thresholds_are_exclusive(spark):
    waits = {"2023-01-01": "300", "2024-01-02": "300.5", "2023-02-03": "900"}
    trips = make_trips_df(
        spark,
        *(
            {"date": to_epoch_string(d), "request_to_pickup": w}
            for d, w in waits.items()
        ),
    )
    assert collect_tuples(waiting.long_wait_days(trips)) == [(2, 300.5)]
    slots = make_trips_df(
        spark, *[{"time_of_day": "a"}] * 999, *[{"time_of_day": "b"}] * 1000
    )
    assert collect_tuples(
        boroughs.low_volume_slots(slots, make_df(spark, "zones", []))
    ) == [(None, "a", 999)]


def test_streak_spans_year_boundary_but_breaks_on_a_day_without_trips(spark):
    days = ("2022-12-31", "2023-01-01", "2023-01-03")
    trips = make_trips_df(
        spark,
        *(
            make_trip(1, 1, date=to_epoch_string(d), request_to_pickup="301")
            for d in days
        ),
    )
    assert collect_tuples(waiting.long_wait_streaks(trips)) == [
        ("1", datetime.date(2022, 12, 31), datetime.date(2023, 1, 1), 2, 301.0)
    ]


def test_concurrent_ride_intervals_span_midnight_and_are_end_exclusive(spark):
    rides = [(-10, "200000"), (-5, "5"), (0, "0.5"), (1, "9"), (86400, "1")]
    trips = make_trips_df(
        spark, *({"date": str(NEW_YEAR + s), "total_ride_time": t} for s, t in rides)
    )
    peaks = fleet.peak_concurrent_rides(trips).orderBy("date")
    assert collect_tuples(
        peaks.selectExpr("peak_rides", f"unix_seconds(peak_at) - {NEW_YEAR}")
    ) == [
        (2, -5),
        (2, 0),
        (2, 86400),
    ]


def test_next_pickup_matches_across_midnight_within_one_hour(spark):
    base_trip = {"business": "Uber", "date": str(NEW_YEAR - 101)}
    dropoffs = [
        make_trip(9, 1, **base_trip, total_ride_time=t)
        for t in ("99.5", "100", "100.5", "3700")
    ]
    pickup = make_trip(1, 9, business="Uber", date=str(NEW_YEAR + 3599))
    lyft_pickup = make_trip(1, 9, business="Lyft", date=str(NEW_YEAR))
    zones = make_df(spark, "zones", make_zone_rows([1]))
    gaps = fleet.next_pickup_gap(
        make_trips_df(spark, *dropoffs, pickup, lyft_pickup), zones
    )
    assert collect_tuples(gaps) == [("1", 4, 3, (3600 + 3599.5 + 0) / 3)]


def test_preview_returns_ten_matching_trips(spark, sample_dir):
    preview = Counter(collect_tuples(trips_between_boroughs_sample(spark, sample_dir)))
    assert preview.total() == 10
    assert preview <= Counter(collect_tuples(trips_between_boroughs(spark, sample_dir)))
