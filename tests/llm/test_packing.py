"""Test the packing plan against sequential bin packing, and round-trip packed documents."""

import math
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import queries
from curbflow.llm.packing import assemble_sequences, pack_documents
from curbflow.llm.packing_plan import PackingPlan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    prose,
    token_ids,
)
from tests.support import collect_tuples


def reference_sequence_loads(lengths, capacity):
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    loads = []
    while large_lengths:
        longest = large_lengths.pop()
        paired_length = max(
            (n for n in large_lengths if n + longest <= capacity), default=0
        )
        if paired_length:
            large_lengths.remove(paired_length)
        loads.append(longest + paired_length)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def check_contiguous_loads(placements):
    """Assert ``(sequence, offset, length)`` rows are contiguous; return sorted sequence lengths."""
    loads = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 40), st.data())
def test_histogram_plan_matches_sequential_packing(capacity, data):
    counts = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 25), min_size=1)
    )
    lengths, ranks = np.array(
        [(n, rank) for n in counts for rank in range(counts[n])]
    ).T
    plan = PackingPlan(counts, capacity)
    loads = check_contiguous_loads(zip(*plan.locate(lengths, ranks), lengths))
    assert loads == reference_sequence_loads(lengths.tolist(), capacity)
    assert plan.sequence_count == len(loads)


def test_packing_splits_only_oversized_documents_and_preserves_tokens(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "a " * 127, prose(5000, 1)]
    texts += [prose(n % 20, n) for n in range(200)]
    extra_columns = make_conflicting_columns(
        "row length offset position", len(texts) + 3
    )
    docs = documents(
        spark,
        [*texts, "twice", "twice", "x"],
        [*range(len(texts)), -1, -1, None],
        **extra_columns
    )
    packed = pack_documents(docs, capacity=64)
    pieces = packed.sort("doc_id", "piece").collect()
    pieces_by_doc = defaultdict(list)
    for row in pieces:
        pieces_by_doc[row.doc_id].append(
            (row.piece, row.start, row.length, row.token_ids)
        )
    assert len(pieces_by_doc.pop(-1)) == 2 and len(pieces_by_doc.pop(None)) == 1
    for doc_id, ids in enumerate(token_ids(texts)):
        chunks = [ids[start : start + 64] for start in range(0, len(ids), 64)]
        assert pieces_by_doc[doc_id] == [
            (n, 64 * n, len(chunk), chunk) for n, chunk in enumerate(chunks)
        ]
    loads = check_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert loads == reference_sequence_loads([row.length for row in pieces], 64)

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[row.offset :][: row.length] == row.token_ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input_returns_no_pieces(spark):
    assert collect_tuples(pack_documents(documents(spark, []))) == []


def test_sample_sequence_count_is_near_optimal(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir)
    loads = check_contiguous_loads(
        collect_tuples(pieces.select("sequence_id", "offset", "length"))
    )
    assert max(loads) <= 4096 and len(loads) <= 1.01 * math.ceil(sum(loads) / 4096)
