"""Pack documents into fixed-length token sequences for training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import (
    lengths_to_offsets,
    to_int_list_array,
    pack,
    expand_ranges,
    unpack,
)
from curbflow.llm.packing_plan import PackingPlan
from curbflow.llm.tokens import END_ID, document_encoder
from curbflow.llm.vocabulary import WORD_TOKENIZER_FILE, read_vocabulary
from curbflow.llm.words import sanitise_text
from curbflow.llm.workers import Batches, make_arrow_udf, map_batches
from curbflow.operators.lineage import Checkpoint, checkpoint, write_intermediate
from curbflow.operators.ranking import with_running_totals


def _chunk_documents(
    docs: DataFrame, definition: bytes, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most ``capacity`` tokens."""

    def chunk_batches(batches: Batches) -> Batches:
        encoder = document_encoder(definition, end_id)
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "packed_ids": pack(token_ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, packed_ids binary"
    return map_batches(texts, chunk_batches, schema)


def _compute_placements(chunks: DataFrame, capacity: int) -> Checkpoint:
    """Assign each ``row`` a sequence and offset using a single corpus-wide packing plan."""
    length_counts = dict(chunks.groupBy("length").count().collect())
    plan = PackingPlan(length_counts, capacity)

    def locate_batch(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        placements = plan.locate(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    sort_cols = ["doc_id", "piece", "row"]
    ranked = with_running_totals(
        chunks.select("length", *sort_cols), ["length"], sort_cols, "length"
    )
    locate_udf = make_arrow_udf(locate_batch, "sequence_id long, offset long")
    placed = ranked.select(
        "row", locate_udf("length", F.col("position") - 1).alias("place")
    )
    return checkpoint(placed.select("row", "place.*"))


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. Returns one row per chunk: ``doc_id``,
    ``piece`` (the chunk index), ``start`` within the document, ``length``, ``sequence_id``,
    ``offset`` within the sequence, and ``token_ids``.

    Texts are tokenized once. Only the length histogram (at most ``capacity`` rows) is collected to
    the driver. Chunks are then placed by their rank among chunks of the same length, in ascending
    ``doc_id`` order. A null or empty text produces a single-token chunk. Rows with a duplicate or
    null ``doc_id`` are packed normally. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = read_vocabulary(tokenizer_path, WORD_TOKENIZER_FILE)
    token_dtype = document_encoder(definition, end_id).dtype

    def unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
        return to_int_list_array(*unpack(packed_ids, token_dtype))

    chunks = _chunk_documents(docs, definition, end_id, capacity)
    chunks = write_intermediate(
        chunks.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    return chunks.join(_compute_placements(chunks, capacity).sized(), "row").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "sequence_id",
        "offset",
        make_arrow_udf(unpack_token_ids, "array<int>")("packed_ids").alias("token_ids"),
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.flatten("pieces.token_ids").alias("token_ids"),
        )
    )
