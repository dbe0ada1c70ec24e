"""Test the forward algorithm against brute force, and language ID against held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from curbflow.llm import queries
from curbflow.llm.language import fit_language_model
from curbflow.llm.lattice import PieceTrie
from tests.llm.corpus import EDGE_CASE_TEXTS, make_conflicting_columns, documents, prose
from tests.support import collect_tuples

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"aba",
    b"baba",
    "é".encode(),
]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = [
        (piece_id, len(piece))
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, size in prefixes
        for rest in enumerate_segmentations(data[size:])
    ]


def test_lattice_likelihoods_and_piece_counts_match_brute_force():
    words = ["ababab", "", "b", "BABAÉ", "aabab"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in words:
        segmentations = enumerate_segmentations(f" {word.lower()}".encode())
        likelihoods.append(sum(probs[piece_ids].prod() for piece_ids in segmentations))
        for piece_ids in segmentations:
            np.add.at(
                expected_counts, piece_ids, probs[piece_ids].prod() / likelihoods[-1]
            )
    (lattice,) = PieceTrie(PIECES).lattices(pa.array(words))
    weights = np.log(probs)[lattice.pieces]
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    actual_counts = np.bincount(
        lattice.pieces, lattice.edge_shares(weights), len(PIECES)
    )
    assert actual_counts == pytest.approx(expected_counts)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two synthetic languages (one with two labels) plus uninformative rows."""
    texts = [
        prose(500, 1, "aeklm"),
        prose(500, 2, "ioßtr"),
        prose(500, 2, "ioßtr"),
        "xyz",
        None,
        "12",
    ]
    return fit_language_model(
        documents(spark, texts, lang=["ka", "ti", "to", None, "no", "no"])
    )


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    texts = [
        prose(5, 3, "aeklm").upper(),
        f"{prose(40_000, 4, 'ioßtr')} {prose(90_000, 5, 'aeklm')}",
    ]
    texts += [
        "kalme" * 60_000,
        prose(20, 6, "ioßtr"),
        None,
        "",
        "12 + 3 = 15 🙂",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).select("doc_id", model.identify().alias("found"))
    actual = collect_tuples(docs.sort("doc_id").select("found.*"))
    assert [language for language, _ in actual[:7]] == [
        "ka",
        "ka",
        "ka",
        "ti",
        "und",
        "und",
        "und",
    ]
    assert [score for _, score in actual[:7]] == pytest.approx([1, 1, 1, 0.5, 0, 0, 0])
    assert all(0 <= score <= 1 for _, score in actual)


def test_keep_filters_by_confidence_and_language(spark, model):
    texts = [prose(9, 7, "aeklm"), prose(9, 7, "aeklm"), prose(9, 8, "ioßtr"), None]
    docs = documents(
        spark,
        texts,
        [1, 1, 2, 3],
        **make_conflicting_columns("score lang_pred", len(texts)),
    )
    assert (
        collect_tuples(model.keep(docs, 0.9))
        == [(1, texts[0], "score", "lang_pred")] * 2
    )
    assert [row.doc_id for row in model.keep(docs, 0.4, ["ti"]).collect()] == [2]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], lang=[]))
    assert tuple(
        documents(spark, ["some text"]).select(model.identify()).first()[0]
    ) == ("und", 0)
    assert collect_tuples(model.keep(documents(spark, []))) == []


def test_sample_predictions_match_held_out_labels(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(docs.drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
