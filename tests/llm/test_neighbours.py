"""Test collision-counting nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from curbflow.llm import queries
from curbflow.llm.collision_index import CollisionSearch, Vectors, exhaustive_search
from curbflow.llm.neighbours import nearest_neighbours, recall
from tests.support import collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def test_sample_neighbours_have_exact_scores_and_high_recall(spark, sample_dir):
    vectors = queries.read_corpus_table(spark, sample_dir, "embeddings")
    unit_vectors = {
        row.vec_id: row.embedding / np.linalg.norm(row.embedding)
        for row in vectors.collect()
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in unit_vectors
        if query_id % 50 == 0
        for vec_id in sorted(
            unit_vectors.keys() - {query_id},
            key=lambda id_: -unit_vectors[id_] @ unit_vectors[query_id],
        )[:5]
    }
    actual = queries.embedding_neighbours(spark, sample_dir).cache()
    rows = actual.sort("query_id", "rank").collect()
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * (len(ground_truth) // 5)
    cosines = [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(cosines, abs=1e-14)
    recall_at_k = len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) / len(ground_truth)
    assert recall_at_k >= 0.9

    query_vectors = vectors.filter("vec_id % 50 = 0")
    exact = nearest_neighbours(
        vectors, query_vectors, 5, exhaustive_search, segment_rows=100, block_rows=4
    )
    assert set(collect_tuples(exact.select("query_id", "vec_id"))) == ground_truth
    assert recall(actual, exact) == pytest.approx(recall_at_k)


def test_search_verifies_few_candidates_for_nearly_equidistant_vectors():
    values = np.random.default_rng(0).standard_normal((8000, 64))
    vectors = Vectors.of(np.arange(8000), values)
    query_vectors = Vectors.of(np.arange(100), values[:100])
    approximate = CollisionSearch()(vectors, query_vectors, 5)
    exact = exhaustive_search(vectors, query_vectors, 5)
    assert (
        np.mean(
            [
                np.isin(expected.ids, actual.ids)
                for actual, expected in zip(approximate, exact)
            ]
        )
        >= 0.95
    )
    assert np.mean([result.verified for result in approximate]) <= 0.25


def test_invalid_vectors_are_ignored_and_ties_break_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0])
    ]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1e300, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
    ]
    rows += [(5, [-1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS segment", "2 AS score"
    )
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id NOT IN (3, 5, 7)"), segment_rows=2
    )
    assert sorted(collect_tuples(actual)) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_tuples(nearest_neighbours(empty_df, empty_df)) == []
