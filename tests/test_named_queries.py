"""Test named queries against their reference SQL on sample, edge-case and empty tables."""

import inspect
from pathlib import Path

import pytest

from curbflow.catalog import discover_queries
from tests.awkward import ZONES
from tests.support import assert_matches_sql

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def run_and_check_columns(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_COLUMNS[name]
    return result


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name, sql in REFERENCE_SQL.items() if sql])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        run_and_check_columns(spark, name, data_dir), REFERENCE_SQL[name], data_dir
    )


@pytest.mark.parametrize(
    "name", [name for name, sql in REFERENCE_SQL.items() if not sql]
)
def test_query_without_reference_sql_handles_empty_trips(spark, empty_dir, name):
    num_zones = len(ZONES)
    row_counts = {
        "zone_communities": num_zones,
        "zone_demand_forecast": 31 * num_zones,
        "model_scorecard": 3,
    }
    row_counts["raw_input_preview"] = 5 * 4
    assert len(
        run_and_check_columns(spark, name, empty_dir).collect()
    ) == row_counts.get(name, 0)
