"""Test near-duplicate grouping and connected components against brute force."""

import itertools
import random
import string

import pytest

from curbflow.llm import queries
from curbflow.llm.components import connected_components
from curbflow.llm.minhash import MinHash
from curbflow.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from curbflow.operators import lineage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    make_random_words,
    prose,
    reference_connected_components,
    split_words,
)
from tests.support import collect_tuples

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(texts: dict, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(LOWER_CASE))
        shingles[doc_id] = set(
            zip(*(words[i:] for i in range(min(shingle_size, len(words)))))
        )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(shingles.items(), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    labels = reference_connected_components(shingles, edges)
    return sorted(
        (id_, len(shingles[id_]), label, id_ == label) for id_, label in labels.items()
    )


def test_groups_match_brute_force_for_edge_cases_chains_and_borderline_pairs(spark):
    rng = random.Random(0)
    base = make_random_words(120, 1)
    chain = make_random_words(600, 2)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two words", "É a", "é a", None, ""]
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts += [prose(60_000, 3), prose(50_000, 3), prose(39_000, 3)]
    texts += [
        " ".join(chain[start : start + 100])
        for start in rng.sample(range(0, 500, 10), 50)
    ]
    for variant in range(300):
        changed = rng.sample(range(120), rng.randint(3, 6))
        texts.append(
            " ".join(f"{w}{variant}" if i in changed else w for i, w in enumerate(base))
        )
    texts += [texts[-1]] * 150
    actual = near_duplicate_groups(
        documents(spark, texts), MinHash(2), tile_bytes=60_000
    )
    expected = brute_force_duplicate_groups(dict(enumerate(texts)), 2)
    assert sorted(collect_tuples(actual)) == expected
    assert 20 < sum(is_canonical for *_, is_canonical in expected[-450:]) < 280


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = brute_force_duplicate_groups(
        dict(docs.select("doc_id", "text").collect()), 2
    )
    assert (
        sorted(collect_tuples(queries.near_duplicates(spark, sample_dir))) == expected
    )


def test_dedup_keeps_one_document_per_group_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 0)
    text = prose(100, 1)
    texts = [text, text, f"{text} more", text.upper(), text, None, None]
    extra_columns = make_conflicting_columns("id kept signature", len(texts))
    docs = documents(spark, texts, [2, 2, 3, 4, None, 5, 6], **extra_columns)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.sort("doc_id").collect()] == [
        None,
        2,
        2,
        5,
        6,
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize("broadcast_bytes", [lineage.BROADCAST_BYTES, 0])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(40), 40)))
    edges += [(999, leaf) for leaf in range(500, 999)] + [(7, 7), (999, 500)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    labels = reference_connected_components(range(1000), edges)
    actual = connected_components(
        spark.createDataFrame([*edges, (1, None)], "id long, other long")
    )
    assert sorted(collect_tuples(actual.rows)) == [
        (id_, label) for id_, label in labels.items() if label < id_
    ]
