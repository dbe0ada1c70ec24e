"""Shingling, MinHash signatures and candidate pair verification within a tile of texts."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbflow.llm.arrays import (
    lengths_to_offsets,
    pack,
    expand_ranges,
    row_sums,
    unpack,
)
from curbflow.llm.binomial import successes_lower_bound
from curbflow.llm.words import Words, chain_hash

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, signature binary, bands array<long>"
)
# False negative rate of the signature filter for a pair exactly at the threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-6
_SHINGLE_BATCH_SIZE = 256
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using MinHash with LSH banding.

    Texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. A shingle is ``shingle_words`` consecutive words, with A-Z lowercased; a shorter
    text is a single shingle. A pair with similarity s shares no band with probability
    ``(1 - s**band_rows)**bands``: by default 5e-6 at 0.8, and below 1e-8 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def size(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return (
            np.random.PCG64(self.seed).random_raw(2 * self.size).reshape(2, self.size)
        )

    @cached_property
    def _least_agreement(self) -> int:
        return successes_lower_bound(
            self.size, self.threshold, _SIGNATURE_MISS_PROBABILITY
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        hashes, offsets = Words.of(pc.ascii_lower(texts)).window_hashes(
            self.shingle_words
        )
        sets = []
        for start, stop in zip(offsets, offsets[1:]):
            sorted_hashes = np.sort(hashes[start:stop])
            is_first = np.ones(len(sorted_hashes), bool)
            is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
            sets.append(sorted_hashes[is_first])
        return sets

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every hash ``(a * x + b) mod 2**64 div 2**32``."""
        multipliers, addends = self._coefficients
        minima = np.full((len(sets), self.size), np.iinfo(np.uint64).max, np.uint64)
        scratch = np.empty((_SHINGLE_BATCH_SIZE, self.size), np.uint64)
        for set_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                keys = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None]
                    >> _HALF_HASH_BITS
                )
                values = np.multiply(keys, multipliers, out=scratch[: len(keys)])
                values += addends
                np.minimum(set_minima, values.min(axis=0), out=set_minima)
        return minima >> _HALF_HASH_BITS

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, set digest, 8-bit MinHash signature and band keys."""
        sets = self.shingle_sets(texts)
        minima = self._minima(sets)
        band_keys = np.arange(self.bands, dtype=np.uint64) << _HALF_HASH_BITS
        for row in range(self.band_rows):
            band_keys = chain_hash(band_keys, minima[:, row :: self.band_rows])
        row_offsets = np.arange(len(sets) + 1, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, sets), pa.int64()),
                pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                pack(minima.astype(np.uint8).ravel(), row_offsets * self.size),
                pa.ListArray.from_arrays(
                    row_offsets * self.bands, band_keys.view(np.int64).ravel()
                ),
            ],
            ["n_shingles", "set_digest", "signature", "bands"],
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return links ``(id, other)`` connecting each probe in a tile to all similar targets.

        Pairs are filtered by signature, then verified on their full shingle sets. Pairs already
        connected, by a shared ``label`` or by earlier links, are skipped.
        """
        signatures, _ = unpack(tile["signature"].combine_chunks(), np.uint8)
        signatures = signatures.reshape(len(tile), self.size)
        components = np.unique(tile["label"].to_numpy(), return_inverse=True)[1]
        targets = np.flatnonzero(tile["is_target"].to_numpy())
        sets, links = None, []
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            unconnected = targets[components[targets] != components[probe]]
            match_counts = np.count_nonzero(
                signatures[unconnected] == signatures[probe], axis=1
            )
            candidates = unconnected[match_counts >= self._least_agreement]
            if len(candidates):
                sets = sets or _ShingleSets(
                    self.shingle_sets(tile["text"].combine_chunks())
                )
                matches = sets.similar(probe, candidates, self.threshold)
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                links += [(target, probe) for target in matches[first_indices]]
                components[np.isin(components, matched_components)] = components[probe]
        ids = tile["id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"id": ids[:, 0], "other": ids[:, 1]})


class _ShingleSets:
    """Dictionary-encoded shingle sets for vectorised one-to-many intersection."""

    def __init__(self, sets: list[np.ndarray]):
        vocabulary, self._shingles = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        self._marked = np.zeros(len(vocabulary), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return ``candidates`` whose Jaccard similarity to ``probe`` is at least ``threshold``."""
        probe_set = self._shingles[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[candidates]
        self._marked[probe_set] = True
        in_probe = self._marked[
            self._shingles[expand_ranges(self._bounds[candidates], sizes)]
        ]
        self._marked[probe_set] = False
        overlap = row_sums(in_probe, lengths_to_offsets(sizes))
        cutoff = Fraction(threshold).limit_denominator(10**6)
        return candidates[
            overlap * cutoff.denominator
            >= cutoff.numerator * (len(probe_set) + sizes - overlap)
        ]
