"""Test the serialised SentencePiece model against tiktoken."""

import hashlib
import random
import struct
import unicodedata

import pytest
import tiktoken

from curbflow.llm import byte_bpe, queries
from curbflow.llm.vocabulary import BYTE_RANKS_FILE, parse_rank_file, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_conflicting_columns, documents, prose
from tests.support import collect_tuples

PIECES = parse_rank_file(read_vocabulary(None, BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    ranks = {piece: rank for rank, piece in enumerate(PIECES)}
    return tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, expected_ids):
    rng = random.Random(0)
    characters = [
        c
        for c in map(chr, range(0x35000))
        if unicodedata.category(c) not in ("Cs", "Cn")
    ]
    texts = [*EDGE_CASE_TEXTS, prose(100_000, 1), " " * 3000 + "a", "ab" * 20_000]
    texts += ["".join(rng.choices(" \n'stl1é.\x1f　", k=40)) for _ in range(300)]
    texts += ["".join(f"{c}'s " for c in characters[i::50]) for i in range(50)]
    texts += ["\n".join(piece.decode(errors="ignore") for piece in PIECES)]
    docs = documents(spark, texts, **make_conflicting_columns("token_ids", len(texts)))
    encoded = docs.select("doc_id", byte_bpe.encode("text").alias("token_ids"))
    actual = (
        encoded.withColumn("decoded", byte_bpe.decode("token_ids"))
        .toArrow()
        .sort_by("doc_id")
    )
    for text, row in zip(texts, actual.to_pylist(), strict=True):
        assert row["token_ids"] == expected_ids(text or ""), row["doc_id"]
        assert row["decoded"] == (text or "").encode(), row["doc_id"]


def test_decode_returns_null_for_invalid_token_ids(spark):
    a_id = PIECES.index(b"a")
    rows = [
        ([a_id, a_id],),
        (None,),
        ([],),
        ([a_id, -1],),
        ([len(PIECES)],),
        ([None, a_id],),
        ([a_id],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    decoded = [row[0] for row in ids_df.select(byte_bpe.decode("ids")).collect()]
    assert decoded == [b"aa", b"", b"", None, None, None, b"a"]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            documents(spark, []).select(byte_bpe.decode(byte_bpe.encode("text")))
        )
        == []
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, expected_ids):
    expected = set()
    for row in queries.read_corpus_table(spark, sample_dir, "documents").collect():
        ids = expected_ids(row.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        expected.add(
            (row.doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in payloads))
        )
    assert (
        set(collect_tuples(queries.byte_bpe_round_trip(spark, sample_dir))) == expected
    )
