"""Sharding by extendible hashing.

A shard contains the documents whose ``doc_id`` hashes share a bit prefix. Starting from a single
bucket, a bucket is split on its next bit only if it exceeds the byte limit. As the corpus grows,
shards that stay within the limit therefore keep their names and existing documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.operators.lineage import Checkpoint, checkpoint, write_intermediate
from curbflow.operators.skew import join_lookup

SHARD_BYTES = 64 * 2**20
_HASH_BITS = 64
_BITS_PER_LEVEL = 12


@dataclass(frozen=True)
class _DirectoryLevel:
    """Maps each occupied hash prefix to a bucket, or to null if a deeper level resolves it."""

    depth: int
    slots: Checkpoint

    def route(self, df: DataFrame) -> DataFrame:
        """Assign a ``bucket`` to unassigned rows whose ``hash`` resolves at this level."""
        entries = self.slots.rows.select("slot", F.col("bucket").alias("entry"))
        df = df.withColumn("slot", _hash_prefix(F.col("hash"), F.lit(self.depth)))
        routed = join_lookup(
            df, entries, ["slot"], ["hash"], "left", self.slots.byte_count
        )
        return routed.withColumn("bucket", F.coalesce("bucket", "entry")).drop(
            "slot", "entry"
        )


def _hash_prefix(hash_col: Column, depth: Column) -> Column:
    shifted = F.call_function("shiftrightunsigned", hash_col, _HASH_BITS - depth)
    return F.when(depth > 0, shifted).otherwise(0)


def _build_directory_level(
    df: DataFrame, min_depth: int, depth: int, limit: int
) -> _DirectoryLevel:
    """Map each ``depth``-bit prefix to its shortest ancestor that needs no further splitting."""
    slots = df.groupBy(_hash_prefix(F.col("hash"), F.lit(depth)).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    ancestors = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(depth)))
    )
    bucket_window = Window.partitionBy(
        "depth", _hash_prefix(F.col("low"), F.col("depth"))
    )
    bucket_bytes = F.sum("n_bytes").over(bucket_window)
    has_single_key = F.min("low").over(bucket_window) == F.max("high").over(
        bucket_window
    )
    prefix_bits = F.left(F.lpad(F.bin("low"), _HASH_BITS, "0"), F.col("depth"))
    bucket = F.struct(
        F.col("depth").alias("local_depth"),
        F.concat(F.lit("b"), prefix_bits).alias("shard"),
        bucket_bytes.alias("shard_bytes"),
    )
    slot_buckets = (
        ancestors.withColumn(
            "bucket", F.when((bucket_bytes <= limit) | has_single_key, bucket)
        )
        .groupBy("slot", "n_bytes")
        .agg(F.min("bucket").alias("bucket"))
    )
    max_unresolved_bytes = F.max(F.when(F.col("bucket").isNull(), F.col("n_bytes")))
    return _DirectoryLevel(
        depth, checkpoint(slot_buckets, largest_open=max_unresolved_bytes)
    )


def _build_directory(sizes: DataFrame, limit: int) -> list[_DirectoryLevel]:
    """Build levels of increasing depth, each covering only the buckets that still need splitting.

    Each level adds as many bits as its largest bucket is likely to need, so one pass replaces up to
    twelve rounds of splitting and the directory has only a few slots per shard.
    """
    levels, depth = [], 0
    max_unresolved_bytes = sizes.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
    while max_unresolved_bytes is not None:
        bits = math.ceil(math.log2(max(max_unresolved_bytes / limit, 1))) + 1
        level = _build_directory_level(
            sizes, depth, min(depth + min(bits, _BITS_PER_LEVEL), _HASH_BITS), limit
        )
        levels.append(level)
        sizes = level.route(sizes).filter(F.col("bucket").isNull())
        depth = level.depth
        max_unresolved_bytes = level.slots.metrics["largest_open"]
    return levels


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard containing at most ``limit`` bytes of ``text``.

    Adds or replaces ``shard`` (``b`` followed by the hash prefix bits), ``local_depth``,
    ``shard_bytes`` and ``oversized``. A null text counts as zero bytes. Rows with the same
    ``doc_id``, including null, go to the same shard. If they alone exceed the limit, they get a
    dedicated shard flagged ``oversized``. Empty input produces no shards.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    hashed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.col("doc_id").cast("long")).alias("hash"),
        F.zeroifnull(F.octet_length("text")).alias("n_bytes"),
    )
    sizes = write_intermediate(hashed.select("hash", "n_bytes"), "shard-sizes")
    routed = hashed.withColumn("bucket", F.lit(None))
    for level in _build_directory(sizes.withColumn("bucket", F.lit(None)), limit):
        routed = level.route(routed)
    row = F.col("row")
    for name in ("shard", "local_depth", "shard_bytes"):
        row = row.withField(name, F.col("bucket")[name])
    row = row.withField("oversized", F.col("bucket.shard_bytes") > limit)
    return routed.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write each shard as one Parquet file in ``path/shard=<name>``, and return the written rows.

    Each file is sorted by ``doc_id``. ``path`` must not already exist.
    """
    assigned = assign_shards(docs, limit)
    sorted_docs = assigned.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_docs.write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, assigned.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the shards at ``path``. Filtering on ``shard`` enables partition pruning."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
