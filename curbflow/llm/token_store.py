"""Store token IDs in flat binary files, with Elias-Fano encoded document offsets.

A store is a directory of shards covering ascending ``doc_id`` ranges:

- ``<shard>.bin`` contains the concatenated token IDs as little-endian unsigned integers.
- ``<shard>.idx`` contains a header (magic number, bytes per token, first ``doc_id``) followed by
  two Elias-Fano sequences: document offsets, and document IDs relative to the first.
- ``manifest`` is a Parquet table listing each shard and its global token offset.

Each task attempt uses unique file names, and files only become part of the store once listed in the
manifest, which Spark commits last. Orphaned files from a lost executor are therefore never read.
"""

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.llm.arrays import lengths_to_offsets, to_int_list_array
from curbflow.llm.elias_fano import EliasFano
from curbflow.llm.tokens import END_ID, document_encoder
from curbflow.llm.vocabulary import WORD_TOKENIZER_FILE, read_vocabulary
from curbflow.llm.words import sanitise_text
from curbflow.llm.workers import Batches, map_batches
from curbflow.sources.folders import Folder

_MAGIC = b"CFTOKEN1"
_HEADER = struct.Struct("<8sBq")
_SHARD_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCS_PER_SELECT = 4096
_TOKENS_PER_READ = 2**20


class _ShardWriter:
    """Streams token IDs to one shard, keeping only document IDs and lengths in memory."""

    def __init__(self, store_uri: str, shard_index: int, id_bytes: int):
        self._files, store_dir = FileSystem.from_uri(store_uri)
        self._files.create_dir(store_dir)
        self._name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}"
        self._path = f"{store_dir}/{self._name}"
        self._stream = self._files.open_output_stream(f"{self._path}.bin")
        self._id_bytes = id_bytes
        self._doc_ids, self._lengths = [], []
        self.n_tokens = 0

    def append(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._stream.write(token_ids[offsets[0] : offsets[-1]].tobytes())
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.n_tokens += int(offsets[-1] - offsets[0])

    def finish(self) -> pa.RecordBatch:
        """Close the data file, write the index and return the shard's manifest row."""
        self._stream.close()
        doc_ids = np.concatenate(self._doc_ids)
        with self._files.open_output_stream(f"{self._path}.idx") as index:
            index.write(_HEADER.pack(_MAGIC, self._id_bytes, doc_ids[0]))
            EliasFano.of(lengths_to_offsets(np.concatenate(self._lengths))).write(index)
            EliasFano.of((doc_ids - doc_ids[0]).view(np.uint64)).write(index)
        return pa.record_batch(
            {
                "shard": [self._name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_docs": [len(doc_ids)],
                "n_tokens": [self.n_tokens],
            }
        )


class TokenShard:
    """Random-access shard reader that does not require Spark.

    ``shard[i]`` returns the token IDs of the i-th document.
    """

    def __init__(self, store_uri: str, name: str):
        self._files, store_dir = FileSystem.from_uri(store_uri)
        self._path = f"{store_dir}/{name}"
        with self._files.open_input_stream(f"{self._path}.idx") as stream:
            index = io.BytesIO(stream.read())
        magic, self._id_bytes, self._first_doc_id = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.idx is not the index of a token shard")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._doc_ids.count

    def __getitem__(self, position: int) -> np.ndarray:
        return self._ids(*map(int, self._boundaries.values(position, position + 2)))

    def _ids(self, start: int, stop: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at((stop - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all documents in ``(doc_ids, offsets, token_ids)`` batches of about 1M tokens."""
        position = 0
        while position < len(self):
            stop = min(position + _DOCS_PER_SELECT, len(self))
            offsets = self._boundaries.values(position, stop + 1).view(np.int64)
            offsets = offsets[
                : np.searchsorted(offsets, offsets[0] + _TOKENS_PER_READ) + 1
            ]
            stop = position + len(offsets) - 1
            doc_ids = (
                self._doc_ids.values(position, stop).view(np.int64) + self._first_doc_id
            )
            yield doc_ids, offsets, self._ids(int(offsets[0]), int(offsets[-1]))
            position = stop


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the tokens in ascending ``doc_id`` order.

    A shard rolls over at the first document boundary at or after ``shard_tokens`` tokens, so
    documents are never split. A null or empty text is stored as just ``end_id``. Rows with a
    duplicate ``doc_id`` are all stored, sorted by text; rows with a null ``doc_id`` are dropped.
    Empty input produces an empty manifest. ``path`` must be accessible through an Arrow filesystem
    and must not already contain a store.
    """
    definition = read_vocabulary(tokenizer_path, WORD_TOKENIZER_FILE)
    store_uri = Folder(docs.sparkSession, path).uri

    def write_partition(batches: Batches) -> Batches:
        encoder = document_encoder(definition, end_id)
        writer, shard_index = None, 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            token_ids, offsets = encoder.encode(batch["text"])
            while len(doc_ids):
                writer = writer or _ShardWriter(
                    store_uri, shard_index, token_ids.itemsize
                )
                n_docs = np.searchsorted(
                    offsets[:-1], offsets[0] + shard_tokens - writer.n_tokens
                )
                writer.append(doc_ids[:n_docs], token_ids, offsets[: n_docs + 1])
                doc_ids = doc_ids[n_docs:]
                offsets = offsets[n_docs:]
                if writer.n_tokens >= shard_tokens:
                    yield writer.finish()
                    writer, shard_index = None, shard_index + 1
        if writer:
            yield writer.finish()

    if shard_tokens < 1:
        raise ValueError("shard_tokens must be positive")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    map_batches(sorted_docs, write_partition, _SHARD_SCHEMA).withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    ).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shard: name, ``doc_id`` range, size and global ``start`` token offset."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``."""
    store_uri = Folder(spark, path).uri

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for doc_ids, offsets, token_ids in TokenShard(
                store_uri, entry["shard"]
            ).runs():
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_int_list_array(token_ids, offsets - offsets[0]),
                    }
                )

    shards = read_manifest(spark, path).select("shard", "start")
    return map_batches(
        shards.repartition(max(shards.count(), 1)),
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids array<int>",
    )
