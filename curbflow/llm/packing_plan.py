"""Bin packing by large-item matching, computed from a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are identically filled sequences. The plan therefore
processes them in runs, so its size depends on the capacity rather than the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np


class PackingPlan:
    """Maps the n-th chunk of each length to a sequence and offset.

    A sequence holds at most two chunks longer than a third of its capacity. The longest remaining
    such chunk is paired with the longest one that still fits, which maximises the number of pairs.
    Shorter chunks are then packed with best-fit decreasing: longest first, each into the smallest
    gap that fits, or into a new sequence if there is none.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.sequence_count = 0
        self._capacity = capacity
        # (free tokens, first sequence ID, number of sequences), in ascending order
        self._gaps: list[tuple[int, int, int]] = []
        # (length, number of chunks, first sequence ID, offset, chunks per sequence)
        self._runs: list[tuple[int, int, int, int, int]] = []
        self._match(
            Counter({n: count for n, count in counts.items() if 3 * n > capacity})
        )
        for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
            self._best_fit(length, counts[length])
        self._runs.sort(key=lambda run: run[0])

    def _open(self, n_seqs: int) -> int:
        self.sequence_count += n_seqs
        return self.sequence_count - n_seqs

    def _leave(self, free_tokens: int, first_seq: int, n_seqs: int) -> None:
        if free_tokens and n_seqs:
            insort(self._gaps, (free_tokens, first_seq, n_seqs))

    def _match(self, remaining: Counter) -> None:
        lengths = sorted(remaining)
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (remaining[longest] == 1)
            n_fitting = bisect_right(lengths, self._capacity - longest, hi=n_candidates)
            matched = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            n_seqs = min(
                remaining[length] // matched.count(length) for length in matched
            )
            first_seq = self._open(n_seqs)
            for length, offset in zip(matched, (0, longest)):
                self._runs.append((length, n_seqs, first_seq, offset, 1))
                remaining[length] -= n_seqs
                if not remaining[length]:
                    del lengths[bisect_left(lengths, length)]
            self._leave(self._capacity - sum(matched), first_seq, n_seqs)

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            gap_index = bisect_left(self._gaps, (length,))
            if gap_index < len(self._gaps):
                free_tokens, first_seq, n_seqs = self._gaps.pop(gap_index)
            else:
                free_tokens = self._capacity
                n_seqs = -(-count // (self._capacity // length))
                first_seq = self._open(n_seqs)
            # Once a sequence receives a chunk, it remains the best fit until no more chunks fit.
            per_seq = free_tokens // length
            n_placed = min(count, per_seq * n_seqs)
            self._runs.append(
                (length, n_placed, first_seq, self._capacity - free_tokens, per_seq)
            )
            n_filled, remainder = divmod(n_placed, per_seq)
            n_used = n_filled + (remainder > 0)
            self._leave(free_tokens - per_seq * length, first_seq, n_filled)
            self._leave(
                free_tokens - remainder * length,
                first_seq + n_filled,
                n_used - n_filled,
            )
            self._leave(free_tokens, first_seq + n_used, n_seqs - n_used)
            count -= n_placed

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sequence IDs and offsets, given 0-based ranks among chunks of equal length."""
        chunk_lengths, counts, first_seq, offset, per_seq = (
            np.array(self._runs, np.int64).reshape(-1, 5).T
        )
        run_starts = np.cumsum(counts) - counts
        positions = run_starts[np.searchsorted(chunk_lengths, lengths)] + ranks
        run_index = np.searchsorted(run_starts, positions, "right") - 1
        seq_index, slot = np.divmod(
            positions - run_starts[run_index], per_seq[run_index]
        )
        return first_seq[run_index] + seq_index, offset[run_index] + slot * lengths
