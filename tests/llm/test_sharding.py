"""Test extendible hashing against a reference implementation that splits buckets recursively."""

import random

from pyspark.sql import functions as F

from curbflow.llm import queries
from curbflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_conflicting_columns, documents
from tests.support import assert_same_rows, collect_tuples


def split(rows, max_bytes, prefix=""):
    """Recursively split ``(doc_id, hash bits, bytes)`` rows and map each ID to its shard."""
    if (
        sum(size for *_, size in rows) <= max_bytes
        or len({bits for _, bits, _ in rows}) == 1
    ):
        return {doc_id: f"b{prefix}" for doc_id, *_ in rows}
    zero_bucket, one_bucket = (
        [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
    )
    return split(zero_bucket, max_bytes, prefix + "0") | split(
        one_bucket, max_bytes, prefix + "1"
    )


def test_only_oversized_buckets_are_split_until_within_limit(spark):
    rng = random.Random(1)
    docs = documents(spark, ["é" * rng.choice([1, 5, 50, 300]) for _ in range(2000)])
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    expected = split(
        collect_tuples(docs.select("doc_id", hash_bits, F.octet_length("text"))), 1000
    )
    assigned = assign_shards(docs, 1000).collect()
    assert {row.doc_id: row.shard for row in assigned} == expected
    assert all(
        row.shard_bytes <= 1000 and row.local_depth == len(row.shard) - 1
        for row in assigned
    )
    assert max(row.local_depth for row in assigned) > 12


def test_edge_case_rows_are_written_once_and_only_single_key_shards_exceed_limit(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "a" * 60, "a" * 60, "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), -5, -5, None]
    docs = documents(
        spark,
        texts,
        ids,
        **make_conflicting_columns("hash row bucket slot shard", len(texts)),
    )
    written = write_shards(docs, f"{tmp_path}/shards", 100)
    assert_same_rows(written.select(docs.drop("shard").columns), docs.drop("shard"))
    oversized = written.filter("oversized").select("doc_id", "shard_bytes")
    assert sorted(collect_tuples(oversized)) == [
        (-5, 120),
        (-5, 120),
        (len(EDGE_CASE_TEXTS) - 1, 5000),
    ]
    partition_dirs = [file.parent.name for file in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard={row.shard}" for row in written.collect()}
    )


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        collect_tuples(write_shards(documents(spark, []), f"{tmp_path}/shards")) == []
    )


def test_corpus_below_size_limit_produces_single_shard(spark, sample_dir):
    shards = queries.document_shards(spark, sample_dir)
    ((shard, shard_bytes, total_bytes),) = collect_tuples(
        shards.groupBy("shard", "shard_bytes").sum("n_bytes")
    )
    assert shard == "b" and shard_bytes == total_bytes
