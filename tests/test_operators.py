import itertools
import math
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from curbflow.operators import lineage
from curbflow.operators.lineage import checkpoint
from curbflow.operators.ranking import (
    exact_percentile,
    with_running_totals,
    value_distribution,
)
from curbflow.sources.tables import read_zones
from curbflow.sources.workspace import new_temp_path, shared_folder
from tests.support import collect_tuples, write_tables, make_zone_rows

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed_values():
    rng = random.Random(3)
    groups = (
        ["hot"] * 3000 + [None] * 700 + [f"g{n % 40}" for n in range(300)] + ["single"]
    )
    return [(group, rng.choice([rng.random(), 0.5, -1.0])) for group in groups]


def test_running_totals_continue_across_partitions(spark, settings):
    rows = [
        (group, n, n % 7)
        for group, size in [("a", 900), (None, 300)]
        for n in range(size)
    ]
    df = spark.createDataFrame(rows, "g string, n int, w long")
    with settings(MANY_PARTITIONS):
        actual = with_running_totals(df, ["g"], [F.desc("n")], "w").collect()
    for group in ("a", None):
        weights = [w for g, _, w in reversed(rows) if g == group]
        group_rows = sorted(
            (row for row in actual if row.g == group), key=lambda row: -row.n
        )
        assert [row.position for row in group_rows] == list(range(1, len(weights) + 1))
        assert [row.running_total for row in group_rows] == list(
            itertools.accumulate(weights)
        )
        assert {row.group_total for row in group_rows} == {sum(weights)}


def test_percentiles_are_exact_when_a_group_spans_partitions(
    spark, settings, skewed_values
):
    percents = (1, 50, 90, 100)
    df = spark.createDataFrame(skewed_values, "g string, v double")
    with settings(MANY_PARTITIONS):
        groups = value_distribution(df, ["g"], "v").groupBy("g")
        actual = collect_tuples(
            groups.agg(*(exact_percentile("v", percent) for percent in percents))
        )
    assert len(actual) == 43
    for group, *percentiles in actual:
        values = sorted(value for g, value in skewed_values if g == group)
        assert percentiles == [
            values[math.ceil(p * len(values) / 100) - 1] for p in percents
        ]


def test_checkpoint_reports_row_count_size_and_metrics(spark):
    result = checkpoint(
        spark.range(10).withColumn("text", F.lit("x" * 1000)), top=F.max("id")
    )
    assert (result.row_count, result.metrics, result.rows.count()) == (
        10,
        {"top": 9},
        10,
    )
    assert 10_000 < result.byte_count < 11_000


def test_checkpoint_is_reliable_and_truncates_lineage(spark, tmp_path):
    source = read_zones(spark, write_tables(tmp_path, zones=make_zone_rows(range(5))))
    result = checkpoint(source.groupBy("Borough").count())
    (tmp_path / "zones.parquet" / "1.parquet").write_bytes(b"")
    lineage_text = result.rows.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage_text and "Shuffled" not in lineage_text
    assert collect_tuples(result.rows) == [("B", 5)]


def test_size_estimates_stay_finite_in_iterative_self_joins(spark):
    df = spark.range(5)
    for _ in range(8):
        df = checkpoint(df.join(df.toDF("id"), "id").join(df.toDF("id"), "id")).rows
        assert math.isfinite(lineage.estimate_size_bytes(df))
    assert df.count() == 5


def test_temp_paths_are_unique_and_under_shared_directory(spark):
    first = new_temp_path(spark, "test")
    second = new_temp_path(spark, "test")
    assert first != second and first.startswith(shared_folder(spark))


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_only_intermediate_tables_can_be_deleted(spark, tmp_path, intermediates):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source = spark.read.parquet(f"{tmp_path}/given")
    retained = lineage.write_intermediate(source, "kept")
    lineage.delete_intermediates(
        source, retained.select("id"), lineage.write_intermediate(source, "spent")
    )
    assert intermediates() == ["kept"]
    assert source.count() == retained.count() == 3
