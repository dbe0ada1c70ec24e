"""Near-duplicate clustering using MinHash LSH, candidate verification and connected components."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.buckets import SharedBuckets
from curbflow.llm.minhash import SKETCH_SCHEMA, MinHash
from curbflow.llm.words import sanitise_text
from curbflow.llm.workers import make_arrow_udf
from curbflow.operators.lineage import Checkpoint, checkpoint, write_intermediate
from curbflow.operators.skew import join_lookup

TILE_BYTES = 4 * 2**20
_MIN_TARGETS_PER_TILE = 48


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch(texts: pa.Array) -> pa.Array:
        return minhash.sketch(texts)

    sketches = docs.select(
        F.col("doc_id").cast("long"),
        make_arrow_udf(sketch, SKETCH_SCHEMA)(sanitise_text()).alias("s"),
    )
    return write_intermediate(sketches.select("doc_id", "s.*"), "sketches")


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add ``id``: the smallest ``doc_id`` with the same shingle set, or null if not linkable."""
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    duplicate_sets = checkpoint(
        sketches.filter(is_linkable)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("last"))
        .filter(F.col("id") != F.col("last"))
        .drop("last")
    )
    joined = join_lookup(
        sketches,
        duplicate_sets.rows,
        ["set_digest"],
        ["doc_id"],
        "left",
        duplicate_sets.byte_count,
    )
    return joined.withColumn("id", F.when(is_linkable, F.coalesce("id", "doc_id")))


def _verify_candidates(
    roles: DataFrame, texts: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Return the verified links between the probes and targets of each ``group``.

    Both sides are split into blocks of about ``tile_bytes``, and a task processes one pair of
    blocks at a time. When probes are few and cheap to replicate, targets use smaller blocks.
    """

    def count_blocks(role: str) -> Column:
        total_bytes = F.sum(F.when(F.col(role), F.least("n_bytes", F.lit(tile_bytes))))
        return F.greatest(F.ceil(total_bytes / tile_bytes), F.lit(1))

    def get_tile_ids(role: str, count_column: str, to_tile_id) -> Column:
        ids = F.transform(F.sequence(F.lit(0), F.col(count_column) - 1), to_tile_id)
        return F.when(F.col(role), ids).otherwise(F.array())

    def confirm(tile: pa.Table) -> pa.Table:
        return minhash.confirm(tile)

    members = checkpoint(roles.join(texts.select("id", "n_bytes"), "id"))
    targets_per_tile = F.greatest(F.count_if("is_probe"), F.lit(_MIN_TARGETS_PER_TILE))
    min_target_blocks = F.ceil(F.count_if("is_target") / targets_per_tile)
    grids = members.rows.groupBy("group").agg(
        count_blocks("is_probe").alias("height"),
        F.greatest(count_blocks("is_target"), min_target_blocks).alias("width"),
    )
    grid_members = join_lookup(
        members.rows, grids, ["group"], ["id"], "inner", members.byte_count
    )
    width, tile = F.col("width"), F.col("tile")
    row = F.pmod(F.xxhash64("id"), "height")
    column = F.pmod(F.xxhash64("id"), width)
    tile_ids = F.array_union(
        get_tile_ids(
            "is_probe", "width", lambda column_index: row * width + column_index
        ),
        get_tile_ids(
            "is_target", "height", lambda row_index: row_index * width + column
        ),
    )
    tiled = texts.join(members.sized(grid_members), ["id", "n_bytes"]).withColumn(
        "tile", F.explode(tile_ids)
    )
    return (
        tiled.select(
            "group",
            "tile",
            "id",
            "label",
            "signature",
            "text",
            (F.col("is_probe") & (F.floor(tile / width) == row)).alias("is_probe"),
            (F.col("is_target") & (tile % width == column)).alias("is_target"),
        )
        .groupBy("group", "tile")
        .applyInArrow(confirm, "id long, other long")
    )


def _assign_hub_roles(hubs: Checkpoint) -> DataFrame:
    """Mark each hub as a probe and the documents assigned to it as targets."""
    spokes = hubs.rows.filter(F.col("id") != F.col("hub"))
    members = spokes.union(spokes.select(F.col("hub").alias("id"), "hub").distinct())
    return members.select(
        F.col("hub").alias("group"),
        "id",
        F.col("id").alias("label"),
        (F.col("id") == F.col("hub")).alias("is_probe"),
        (F.col("id") != F.col("hub")).alias("is_target"),
    )


def _assign_outsider_roles(unresolved: Checkpoint) -> DataFrame:
    """Mark outsiders (``label != anchor``) as probes and all members as targets.

    Buckets with the same anchor are merged to avoid shuffling a text once per bucket.
    """
    return unresolved.rows.select(
        F.col("anchor").alias("group"),
        "id",
        "label",
        (F.col("label") != F.col("anchor")).alias("is_probe"),
        F.lit(True).alias("is_target"),
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    the one kept. Documents with identical shingle sets share one representative. Only those that
    share an LSH band are read a second time, and every link is verified on the full shingle sets.

    Rows with no words or a null ``doc_id`` are never linked and always kept. The result has one
    row per input row, even for duplicate ``doc_id`` values. Empty input returns an empty result.
    """
    sketches = _with_representatives(_compute_sketches(docs, minhash))
    representatives = sketches.filter(F.col("id") == F.col("doc_id"))
    buckets = SharedBuckets.of(
        representatives.select(F.explode("bands").alias("bucket"), "id")
    )
    hubs = buckets.hubs()
    signatures = checkpoint(
        representatives.join(hubs.sized(), "id", "left_semi")
        .select("id", "signature")
        .distinct()
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitise_text().alias("text")
    )
    texts = texts.join(signatures.sized(), "id").distinct()
    texts = write_intermediate(
        texts.withColumn("n_bytes", F.octet_length("text") + minhash.size), "candidates"
    )
    components = buckets.groups(
        _verify_candidates(_assign_hub_roles(hubs), texts, minhash, tile_bytes),
        lambda unresolved: _verify_candidates(
            _assign_outsider_roles(unresolved), texts, minhash, tile_bytes
        ),
    )
    labelled = join_lookup(
        sketches.select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")),
        components.rows,
        ["id"],
        ["doc_id"],
        "left",
        components.byte_count,
    )
    component_id = F.coalesce("component", "id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster, preserving all input columns.

    Rows with the same ``doc_id`` are all kept if any of them is.
    """
    groups = near_duplicate_groups(docs, minhash)
    keep_flags = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"))
    duplicate_ids = checkpoint(
        keep_flags.filter(~F.col("kept")).select("doc_id")
    ).sized()
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
