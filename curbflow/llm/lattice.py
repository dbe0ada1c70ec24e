"""Subword lattices that sum over all segmentations of a word using the forward algorithm."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbflow.llm.arrays import lengths_to_offsets, expand_ranges, unpack

# Longer words are split into runs of at most this many bytes to bound the lattice depth.
_RUN_BYTES = 1024
_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with a node per byte boundary in each run and an edge per piece match.

    ``words`` maps each run to its word index, and ``runs`` maps each edge to its run index.
    """

    words: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray
    runs: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute, for each node, the log of the total path probability from its run's origin.

        Vectorised across runs, advancing one byte per step.
        """
        steps = np.abs(targets - origins[self.runs])
        order = np.argsort(steps << 32 | targets)
        node_scores = np.zeros((self.last_nodes[-1] + 1, *weights.shape[1:]))
        for edges in np.split(order, np.flatnonzero(np.diff(steps[order])) + 1):
            step_targets = targets[edges]
            group_starts = np.flatnonzero(np.diff(step_targets, prepend=-1))
            scores = node_scores[sources[edges]] + weights[edges]
            node_scores[step_targets[group_starts]] = np.logaddexp.reduceat(
                scores, group_starts
            )
        return node_scores

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each run's log likelihood over all segmentations, given edge log probabilities."""
        return self._sweep(self.first_nodes, self.sources, self.targets, weights)[
            self.last_nodes
        ]

    def edge_shares(self, weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability using the forward-backward algorithm."""
        forward = self._sweep(self.first_nodes, self.sources, self.targets, weights)
        backward = self._sweep(self.last_nodes, self.targets, self.sources, weights)
        log_normaliser = forward[self.last_nodes][self.runs]
        return np.exp(
            forward[self.sources] + weights + backward[self.targets] - log_normaliser
        )


class PieceTrie:
    """A byte-level vocabulary trie with vectorised matching from every offset in a text."""

    def __init__(self, pieces: list[bytes]):
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        # Assigning node ids in (length, bytes) order also sorts them by (parent, last byte).
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._keys = np.array([nodes[p[:-1]] << 8 | p[-1] if p else -1 for p in nodes])
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def _lattice(
        self, data: np.ndarray, lengths: np.ndarray, word_ids: np.ndarray
    ) -> Lattice:
        offsets = lengths_to_offsets(lengths)
        byte_to_run = np.repeat(np.arange(len(lengths)), lengths)
        starts = ends = np.arange(len(data))
        nodes, matches = np.zeros(len(data), np.int64), []
        while len(starts):
            keys = nodes << 8 | data[ends]
            nodes = np.searchsorted(self._keys, keys, "right") - 1
            is_prefix = self._keys[nodes] == keys
            ends = ends + 1
            is_piece = is_prefix & (self._piece_at[nodes] >= 0)
            matches.append(
                (starts[is_piece], ends[is_piece], self._piece_at[nodes[is_piece]])
            )
            can_extend = is_prefix & (ends < offsets[byte_to_run[starts] + 1])
            starts = starts[can_extend]
            ends = ends[can_extend]
            nodes = nodes[can_extend]
        starts, ends, pieces = map(np.concatenate, zip(*matches))
        runs = byte_to_run[starts]
        shifts = np.arange(len(lengths))
        first_nodes = offsets[:-1] + shifts
        last_nodes = offsets[1:] + shifts
        return Lattice(
            word_ids, first_nodes, last_nodes, runs, starts + runs, ends + runs, pieces
        )

    def lattices(self, words: pa.Array) -> Iterator[Lattice]:
        """Yield bounded-size lattices for the words, each lowercased and prefixed with a space."""
        normalised = pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, " ")
        data, offsets = unpack(normalised, np.uint8)
        n_runs = -(-np.diff(offsets) // _RUN_BYTES)
        word_ids = np.repeat(np.arange(len(words)), n_runs)
        starts = (
            offsets[word_ids]
            + expand_ranges(np.zeros_like(n_runs), n_runs) * _RUN_BYTES
        )
        stops = np.minimum(starts + _RUN_BYTES, offsets[word_ids + 1])
        split_points = np.flatnonzero(np.diff(starts // _LATTICE_BYTES, prepend=-1))
        for runs in np.split(np.arange(len(starts)), split_points)[1:]:
            batch_bytes = data[starts[runs[0]] : stops[runs[-1]]]
            yield self._lattice(batch_bytes, stops[runs] - starts[runs], word_ids[runs])
