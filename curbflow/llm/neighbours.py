"""Approximate nearest neighbour search by cosine similarity over ``(vec_id, embedding)`` rows."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import flatten
from curbflow.llm.collision_index import CollisionSearch, TopKNeighbours, Vectors
from curbflow.llm.workers import prepare_workers
from curbflow.operators.ranking import top_k_per_group

Search = Callable[[Vectors, Vectors, int], list[TopKNeighbours]]
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(table: pa.Table) -> Vectors:
    ids = table["vec_id"].to_numpy()
    embeddings = flatten(table["embedding"].combine_chunks())[0].reshape(len(ids), -1)
    index_by_key = {
        (id_, row.tobytes()): i for i, (id_, row) in enumerate(zip(ids, embeddings))
    }
    unique_indices = list(index_by_key.values())
    return Vectors.of(ids[unique_indices], embeddings[unique_indices])


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: Search = CollisionSearch(),
    segment_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by ascending
    ``vec_id``. Vectors are hash-partitioned by id into segments and queries into blocks, so
    duplicate embeddings cause no skew. Each task indexes one segment and searches it with one
    block of queries; nothing is broadcast.

    A query never matches its own ``vec_id`` or a vector of a different dimension. Rows with a null
    id are ignored, as are vectors that are null, zero or contain a null or non-finite component.
    Duplicate rows count once, and queries with the same id share one ranking. Empty input returns
    an empty result.
    """
    prepare_workers(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_segments = max(math.ceil(vectors.count() / segment_rows), 1)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(segment) and len(block)):
            return _MATCH_SCHEMA.empty_table()
        results = search(_deduplicate_vectors(segment), _deduplicate_vectors(block), k)
        columns = [
            (np.full(len(top_k.ids), top_k.query_id), top_k.ids, top_k.scores)
            for top_k in results
        ]
        return pa.table(list(map(np.concatenate, zip(*columns))), _MATCH_SCHEMA)

    def group_by_tile(df: DataFrame, segment: Column, block: Column):
        keys = {"dimension": F.size("embedding"), "segment": segment, "block": block}
        return df.select("*", *(key.alias(name) for name, key in keys.items())).groupBy(
            *keys
        )

    matches = (
        group_by_tile(
            vectors,
            _hash_partition_id(num_segments),
            _explode_partition_ids(num_blocks),
        )
        .cogroup(
            group_by_tile(
                queries,
                _explode_partition_ids(num_segments),
                _hash_partition_id(num_blocks),
            )
        )
        .applyInArrow(search_segment, "query_id long, vec_id long, score double")
    )
    order = [F.desc("score"), F.asc("vec_id")]
    ranked = top_k_per_group(matches, ["query_id"], order, k, F.row_number)
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
