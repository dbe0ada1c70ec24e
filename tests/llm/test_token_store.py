"""Round-trip tests for Elias-Fano encoding and the token store."""

import io
import itertools
import math
import os
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import queries
from curbflow.llm.elias_fano import EliasFano
from curbflow.llm.token_store import (
    TokenShard,
    read_manifest,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    prose,
    token_ids,
)
from tests.support import collect_tuples


def serialise(values) -> bytes:
    stream = io.BytesIO()
    EliasFano.of(np.array(values, np.uint64)).write(stream)
    return stream.getvalue()


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), min_size=1), st.data())
def test_elias_fano_round_trips_any_slice_of_sorted_values(values, data):
    values = sorted(values * data.draw(st.sampled_from([1, 100])))
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    encoded = EliasFano.read(io.BytesIO(serialise(values)))
    assert encoded.values(start, stop).tolist() == values[start:stop]


def test_elias_fano_overhead_is_about_two_bits_per_offset():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert 8 * len(serialise(offsets)) / len(offsets) <= math.log2(1000) + 2.2


def test_elias_fano_rejects_descending_values():
    with pytest.raises(ValueError):
        EliasFano.of(np.array([2, 1]))


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, tokenizer):
    texts = [
        "first",
        "same id a",
        "same id b",
        "same id b",
        *EDGE_CASE_TEXTS,
        prose(30_000, 1),
    ]
    texts += [prose(n % 7, n) for n in range(600)]
    ids = [-(2**63), -1, -1, -1, *range(len(texts) - 5), 2**63 - 1]
    extra_columns = make_conflicting_columns("start shard", len(texts) + 1)
    docs = documents(
        spark, ["no id", *texts[::-1]], [None, *ids[::-1]], **extra_columns
    )
    store_dir = tmp_path / "a store"
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{tokenizer}"
    write_token_store(docs, str(store_dir), tokenizer_path, shard_tokens=3000)
    (store_dir / "00000000-000000-lost.bin").write_bytes(b"left by a lost task")

    expected = token_ids(texts, tokenizer)
    starts = itertools.accumulate(map(len, expected), initial=0)
    actual = collect_tuples(read_token_store(spark, str(store_dir)).sort("start"))
    assert actual == [
        (id_, start, len(tokens), tokens)
        for id_, start, tokens in zip(ids, starts, expected)
    ]
    shard_names = [
        row.shard
        for row in read_manifest(spark, str(store_dir)).sort("start").collect()
    ]
    shards = [TokenShard(store_dir.as_uri(), name) for name in shard_names]
    assert len(shards) > 2
    assert [
        shard[i].tolist() for shard in shards for i in range(len(shard))
    ] == expected


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path))
    assert collect_tuples(read_token_store(spark, str(tmp_path))) == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(documents(spark, ["late"]), str(tmp_path))


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    docs = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .sort("doc_id")
        .collect()
    )
    expected, start = [], 0
    for row, ids in zip(docs, token_ids([row.text for row in docs])):
        expected.append(
            (
                row.doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert sorted(collect_tuples(queries.stored_tokens(spark, sample_dir))) == expected
