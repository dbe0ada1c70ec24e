"""Test ride pooling: trip deduplication, pairing in chains of any length, and shuffle volume."""

import itertools
import random

import pytest

from curbflow.operators.conform import with_typed
from curbflow.reports.pooling import ride_pooling_potential
from tests.support import make_df, make_trip, collect_tuples, make_zone_rows


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def make_trips_starting_at(spark, starts):
    return make_df(
        spark,
        "trips",
        [make_trip(1, 1, business="A", date=str(start)) for start in starts],
    )


@pytest.fixture
def zones(spark):
    return make_df(spark, "zones", make_zone_rows([1]))


def test_unpoolable_trips_are_shuffled_only_twice(spark, settings, zones):
    trips = make_trips_starting_at(spark, range(0, 2000 * 701, 701))
    with settings({"spark.sql.adaptive.enabled": "false"}):
        pooling = ride_pooling_potential(trips, zones)
        assert collect_tuples(pooling) == [("A", "1", 2000, 0, 0, 0.0)]
        assert shuffled_rows(pooling._jdf.queryExecution().executedPlan()) < 2.1 * 2000


@pytest.mark.parametrize("seconds", [1, 7, 300])
def test_short_and_long_chains_match_sequential_greedy_pairing(spark, zones, seconds):
    random_gaps = random.Random(seconds).choices([1, seconds, seconds + 1], k=1500)
    gaps = [*random_gaps, *[seconds] * 350, *random_gaps]
    starts = list(itertools.accumulate(gaps, initial=-1200 * seconds))
    candidate_pairs = [
        (a, b) for a, b in itertools.pairwise(starts) if b - a <= seconds
    ]
    paired = set()
    for pair in candidate_pairs:
        if paired.isdisjoint(pair):
            paired.update(pair)
    (row,) = collect_tuples(
        ride_pooling_potential(make_trips_starting_at(spark, starts), zones, seconds)
    )
    assert row[2:5] == (
        len(starts),
        len(set(itertools.chain(*candidate_pairs))),
        len(paired) // 2,
    )


def test_trips_are_deduplicated_on_all_columns(spark, zones):
    # The malformed amounts are synthetic test data.
    amounts = [None, "", ",", "%", "%2C", "%25", "1", "1.0", "1,", ",1", "%,"]
    distinct_trips = [
        make_trip(
            1, 1, business="A", date=date, passenger_fare=fare, driver_total_pay=pay
        )
        for date, fare, pay in itertools.product(["0", "0.0"], amounts, amounts)
    ]
    keys = ("business", "pickup_location", "dropoff_location", "date")
    invalid_trips = [{}, *({**distinct_trips[0], key: None} for key in keys)]
    trips = make_df(spark, "trips", [*distinct_trips, *invalid_trips] * 2)
    assert collect_tuples(ride_pooling_potential(trips, zones)) == [
        ("A", "1", 242, 242, 121, 0.5)
    ]
    typed = with_typed(trips, "start", "date", "passenger_fare")
    assert collect_tuples(ride_pooling_potential(typed, zones)) == [
        ("A", "1", 22, 22, 11, 0.5)
    ]


def test_duplicate_zone_key_multiplies_trip_counts(spark):
    zones = make_df(spark, "zones", [*make_zone_rows([1]), {"LocationID": "1"}])
    pooling = ride_pooling_potential(make_trips_starting_at(spark, [0, 0]), zones)
    assert collect_tuples(pooling) == [("A", "1", 4, 4, 2, 0.5)]
