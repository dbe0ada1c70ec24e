"""ASCII whitespace tokenisation, n-gram hashing and per-word caching for batches of text."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.llm.arrays import lengths_to_offsets, expand_ranges

# 2**64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BYTES = 64 * 2**20


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def chain_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix a 64-bit value into each running hash. The result is order-sensitive."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``codes[bounds[i]:bounds[i + 1]]`` holds the words of text ``i`` as indices into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        # Leading or trailing whitespace produces an empty token.
        empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all n-grams of ``size`` words, and their per-text offsets.

        A text with fewer than ``size`` words yields one padded n-gram, or none if it has no words.
        """
        vocab_hashes = _hash_words(self.distinct)
        padding = np.where(self.counts > 0, np.maximum(size - self.counts, 0), 0)
        hashes = np.insert(
            vocab_hashes[self.codes], np.repeat(self.bounds[1:], padding), 0
        )
        state = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            state = chain_hash(state, hashes[offset : offset + len(state)])
        padded_counts = self.counts + padding
        ngram_counts = np.maximum(padded_counts - size + 1, 0)
        return state[
            expand_ranges(lengths_to_offsets(padded_counts)[:-1], ngram_counts)
        ], lengths_to_offsets(ngram_counts)


class WordCache:
    """Cache of the bytes computed for each word, cleared once it exceeds 64 MB.

    Words and values are stored in flat arrays with a sorted hash index, using a quarter of the
    memory of a dict. Only the most recently used cache in a process retains its entries.
    """

    _used_last: "WordCache | None" = None

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]):
        self._compute = compute
        self._clear()

    def _clear(self) -> None:
        # A trailing sentinel that matches no word keeps searchsorted results in bounds.
        self._hashes, self._slots = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._words, self._values = pa.nulls(1, pa.string()), pa.nulls(1, pa.binary())

    def _size(self) -> int:
        return sum(
            array.nbytes
            for array in (self._hashes, self._slots, self._words, self._values)
        )

    def lookup(self, distinct_words: pa.Array) -> pa.Array:
        """Return the bytes for each word, computing them only for cache misses."""
        if WordCache._used_last not in (None, self):
            WordCache._used_last._clear()
        WordCache._used_last = self
        if self._size() > _CACHE_BYTES:
            self._clear()
        hashes = _hash_words(distinct_words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        words = distinct_words.cast(pa.string()).take(order)
        positions = np.searchsorted(self._hashes, hashes)
        slots = self._slots[positions]
        is_miss = pc.not_equal(self._words.take(slots), words).fill_null(True)
        if len(misses := np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))):
            slots[misses] = len(self._words) + np.arange(len(misses))
            values = pa.array(
                self._compute(words.take(misses).to_pylist()), pa.binary()
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._values = pa.concat_arrays([self._values, values])
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._slots = np.insert(self._slots, positions[misses], slots[misses])
        slots[order] = slots.copy()
        return self._values.take(slots)
