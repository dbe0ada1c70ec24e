"""Encode text as token IDs using the ``tokenizers`` library."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from curbflow.llm.arrays import concatenate_parts, flatten, pack, unpack
from curbflow.llm.words import WordCache, Words
from curbflow.llm.workers import make_arrow_udf

END_ID = 1
_SEPARATOR = " ~ "
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's  one,\ttwo\r\n3 \N{COMBINING ACUTE ACCENT}e\v\f(x) "


class DocumentEncoder:
    """Tokenizes documents, appending ``end_id`` to each and adding no other special tokens.

    If the tokenizer discards whitespace, words can be tokenized independently, so each distinct
    word is encoded once and cached. Otherwise, the full text is passed to the tokenizer.
    """

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        packed_text, *packed_words = self._packed(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        splits_at_spaces = (
            packed_text == b"".join(packed_words) and len(self._ids(_SEPARATOR)) == 1
        )
        self._words = WordCache(self._packed_words) if splits_at_spaces else None

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _packed(self, texts: list[str]) -> Iterator[bytes]:
        return (self._ids(text).tobytes() for text in texts)

    def _packed_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches, falling back to ``_packed`` if the separator is ambiguous."""
        separator_ids = self._ids(_SEPARATOR)
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ids(_SEPARATOR.join([*batch, ""]))
            ends = (np.flatnonzero(ids == separator_ids[0]) * ids.itemsize).tolist()
            if len(ends) == len(batch):
                packed, starts = ids.tobytes(), [
                    0,
                    *(end + ids.itemsize for end in ends),
                ]
                yield from (packed[start:end] for start, end in zip(starts, ends))
            else:
                yield from self._packed(batch)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        if self._words is None:
            packed = [ids + self._end for ids in self._packed(texts.to_pylist())]
            return unpack(pa.array(packed, pa.large_binary()), self.dtype)
        words = Words.of(texts)
        parts = pa.concat_arrays(
            [self._words.lookup(words.distinct), pa.array([self._end])]
        )
        part_indices = np.insert(words.codes, words.bounds[1:], len(parts) - 1)
        offsets = words.bounds + np.arange(len(words.bounds))
        return unpack(concatenate_parts(parts, part_indices, offsets), self.dtype)


@lru_cache(maxsize=1)
def document_encoder(definition: bytes, end_id: int) -> DocumentEncoder:
    """Return a cached encoder shared by all tasks in this process."""
    return DocumentEncoder(definition, end_id)


def to_little_endian_bytes(token_ids: Column | str) -> Column:
    """Serialise an array of token IDs as little-endian uint32 bytes for checksumming."""

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten(id_lists)
        return pack(ids.astype("<u4"), offsets)

    return make_arrow_udf(pack_batch, "binary")(token_ids)
