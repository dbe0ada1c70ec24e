"""Tests for sketch accuracy against exact results and for stratified sampling."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from curbflow.operators.sampling import stratified_sample
from curbflow.plans import estimates
from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports.estimates import approx_frequent_routes
from tests.support import assert_same_rows, connect_duckdb, collect_tuples, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_trip_ctes(sql)).fetchall()


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT pickup_location, month(date), list_sort(list(request_to_pickup))
        FROM typed WHERE request_to_pickup IS NOT NULL GROUP BY 1, 2"""
    waits_by_group = {
        (location, month): waits for location, month, waits in exact(data_dir, sql)
    }
    for location, month, count, *quantiles in collect_tuples(
        estimates.approx_wait_quantiles(spark, data_dir)
    ):
        waits = waits_by_group.pop((location, month))
        assert (
            count == len(waits)
            and waits[0] <= quantiles[0] <= quantiles[1] <= quantiles[2] <= waits[-1]
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(waits, estimate) <= (probability + 0.005) * count + 1
            assert bisect_right(waits, estimate) >= (probability - 0.005) * count - 1
    assert not waits_by_group


def test_distinct_route_estimates_are_within_five_percent(spark, data_dir):
    sql = """SELECT business, grain, period, count(*), count(DISTINCT route) FROM (
        SELECT business, [pickup_location, dropoff_location] AS route,
            unnest(['day', 'month', 'all']) AS grain,
            unnest([date, date_trunc('month', date)::DATE, NULL]) AS period
        FROM typed WHERE date IS NOT NULL AND pickup_location || dropoff_location IS NOT NULL)
        GROUP BY 1, 2, 3"""
    exact_counts = {row[:3]: row[3:] for row in exact(data_dir, sql)}
    for *key, trip_count, estimate in collect_tuples(
        estimates.approx_distinct_routes(spark, data_dir)
    ):
        exact_trips, exact_routes = exact_counts.pop(tuple(key))
        assert trip_count == exact_trips and abs(estimate - exact_routes) <= max(
            2, 0.05 * exact_routes
        )
    assert not exact_counts


def assert_frequent_routes(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {row.total_trips for row in rows} == {total}
    estimated_counts = {
        (row.pickup_location, row.dropoff_location): row.estimated_count for row in rows
    }
    assert all(
        route in estimated_counts
        for route, count in exact_counts.items()
        if count > 0.001 * total
    )
    for route, estimate in estimated_counts.items():
        assert (
            exact_counts[route] >= 0.0005 * total >= abs(estimate - exact_counts[route])
        )


def test_frequent_routes_meet_error_bounds(spark, data_dir):
    sql = """SELECT pickup_location, dropoff_location FROM typed
        WHERE pickup_location || dropoff_location IS NOT NULL"""
    rows = estimates.approx_frequent_routes(spark, data_dir).collect()
    assert_frequent_routes(rows, Counter(exact(data_dir, sql)))


def test_frequent_routes_meet_error_bounds_beyond_sketch_capacity(spark):
    trips = spark.range(300_000, numPartitions=3).selectExpr(
        "string(if(id % 3 = 0, int(sqrt(id)), id)) AS pickup_location",
        "'1' AS dropoff_location",
    )
    assert_frequent_routes(
        approx_frequent_routes(trips).collect(), Counter(collect_tuples(trips))
    )


def test_sample_is_subset_of_input_with_exact_sizes_and_weights(spark, data_dir):
    sample = collect_tuples(estimates.stratified_trip_sample(spark, data_dir))
    stratum_sizes = Counter(exact(data_dir, "SELECT business, month(date) FROM typed"))
    assert Counter((row[0], *row[-2:]) for row in sample) == {
        (*stratum, n / min(n, 100)): min(n, 100) for stratum, n in stratum_sizes.items()
    }
    assert Counter(row[:-2] for row in sample) <= Counter(exact(data_dir, "FROM trips"))


def test_sample_depends_on_seed_but_not_partitioning(spark, settings, sample_dir):
    sample = estimates.stratified_trip_sample(spark, sample_dir)
    with settings({"spark.sql.files.maxPartitionBytes": "50000"}):
        assert_same_rows(estimates.stratified_trip_sample(spark, sample_dir), sample)
    reseeded_sample = estimates.stratified_trip_sample(spark, sample_dir, seed=2)
    assert set(collect_tuples(reseeded_sample)) != set(collect_tuples(sample))


def test_duplicate_records_are_sampled_independently(spark, tmp_path):
    trips = [
        {"business": str(business), "trip_length": "copy" if n < 500 else str(n)}
        for business in range(10)
        for n in range(1500)
    ]
    sample = estimates.stratified_trip_sample(
        spark, write_tables(tmp_path, trips=trips)
    )
    duplicate_counts = Counter(
        row.business for row in sample.collect() if row.trip_length == "copy"
    )
    assert len(duplicate_counts) == 10 and all(
        15 <= count <= 52 for count in duplicate_counts.values()
    )
    assert 280 <= duplicate_counts.total() <= 390


def test_sample_reaches_target_size_when_all_draws_are_high(spark):
    df = spark.range(5000).selectExpr(
        "id", "'a' AS stratum", "0.5 + id / 10000 AS draw"
    )
    sample = stratified_sample(df, ["stratum"], 3, "draw")
    assert sorted(row.id for row in sample.collect()) == [0, 1, 2]
