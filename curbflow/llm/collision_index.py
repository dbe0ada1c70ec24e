"""Approximate nearest neighbour search within one vector segment, using LSH collision counting.

See Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search"
(2015). Vectors are normalised to unit length, so higher cosine similarity means smaller distance.
"""

import math
from dataclasses import dataclass
from operator import itemgetter

import numpy as np

from curbflow.llm.binomial import successes_lower_bound

# In multiples of the search radius. This value best separates near rows from slightly farther ones.
_BUCKET_HALF_WIDTH = 1.1
_INITIAL_RADIUS = 0.25
_MAX_RADIUS_STEP = 3
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors of equal dimension, with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        """Scale each vector by a power of two to prevent overflow, preserving cosine similarity."""
        values = values.astype(np.float64)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(ids, values, np.sqrt((values * values).sum(axis=1)))

    def projected(self, directions: np.ndarray) -> np.ndarray:
        """Project the unit vectors onto each direction. Output shape is (directions, vectors)."""
        return directions @ self.values.T / self.norms


class TopKNeighbours:
    """Tracks the top ``k`` verified rows for one query, excluding rows with the query's id."""

    def __init__(self, rows: Vectors, queries: Vectors, query_idx: int, k: int):
        self._rows, self._k = rows, k
        self._vector = queries.values[query_idx]
        self._norm = queries.norms[query_idx]
        self.query_id = queries.ids[query_idx]
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.verified = np.zeros(len(rows.ids), bool)

    def verify(self, candidate_mask: np.ndarray) -> None:
        """Score unverified candidates by exact cosine similarity and update the top ``k``."""
        new_idx = np.flatnonzero(candidate_mask & ~self.verified)
        self.verified[new_idx] = True
        new_idx = new_idx[self._rows.ids[new_idx] != self.query_id]
        if len(new_idx):
            dots = (self._rows.values[new_idx] * self._vector).sum(axis=1)
            scores = np.concatenate(
                [self.scores, dots / (self._rows.norms[new_idx] * self._norm)]
            )
            ids = np.concatenate([self.ids, self._rows.ids[new_idx]])
            top_k_idx = np.lexsort((ids, -scores))[: self._k]
            self.ids, self.scores = ids[top_k_idx], scores[top_k_idx]

    @property
    def reach(self) -> float:
        """Upper bound on the distance of any row that could still enter the top ``k``."""
        if self.verified.all():
            return 0.0
        return (
            math.sqrt(max(2 - 2 * self.scores[-1], 0))
            if len(self.ids) == self._k
            else math.inf
        )


@dataclass(frozen=True)
class CollisionSearch:
    """Sorts rows along ``projections`` random directions and expands a bucket around each query.

    A row collides with the query in each projection where it falls inside the bucket, and is
    verified once it reaches the collision threshold. Expanding by ``growth`` is virtual rehashing:
    only the newly covered ranges are counted. The search stops when the radius covers the k-th best
    row, at which point any closer row has been missed with probability at most ``miss``.
    """

    projections: int = 128
    miss: float = 0.03
    growth: float = 1.25
    seed: int = 0

    def __post_init__(self):
        if self.projections < 1 or not 0 < self.miss < 1 or self.growth <= 1:
            raise ValueError("expected projections >= 1, 0 < miss < 1 and growth > 1")

    @property
    def collision_threshold(self) -> int:
        """Collision count a row at the search radius reaches with probability >= ``1 - miss``."""
        return successes_lower_bound(
            self.projections, math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2)), self.miss
        )

    def __call__(self, rows: Vectors, queries: Vectors, k: int) -> list[TopKNeighbours]:
        shape = (self.projections, rows.values.shape[1])
        directions = np.random.default_rng(self.seed).standard_normal(shape)
        row_proj = rows.projected(directions)
        order = np.argsort(row_proj, axis=1)
        row_proj = np.take_along_axis(row_proj, order, axis=1)
        order = order.astype(np.min_scalar_type(len(rows.ids)))
        query_proj = queries.projected(directions)
        results = [TopKNeighbours(rows, queries, i, k) for i in range(len(queries.ids))]
        for batch_start in range(0, len(results), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            self._widen(row_proj, order, query_proj[:, batch], results[batch])
        return results

    def _widen(
        self,
        row_proj: np.ndarray,
        order: np.ndarray,
        query_proj: np.ndarray,
        results: list[TopKNeighbours],
    ) -> None:
        row_count = row_proj.shape[1]
        entries = order.tobytes()
        threshold = self.collision_threshold

        def find_offsets(deltas: np.ndarray) -> np.ndarray:
            """Map ``query_proj + deltas`` to ``entries`` byte offsets, per query and direction."""
            indices = [
                np.searchsorted(*pair) for pair in zip(row_proj, query_proj + deltas)
            ]
            return (
                np.transpose(indices) + np.arange(len(row_proj)) * row_count
            ) * order.itemsize

        collisions = np.zeros((len(results), row_count), np.int32)
        radii = np.full(len(results), _INITIAL_RADIUS)
        lows = highs = find_offsets(np.zeros(len(results)))
        active_queries = set(range(len(results)))
        while active_queries:
            new_lows = find_offsets(-_BUCKET_HALF_WIDTH * radii)
            new_highs = find_offsets(_BUCKET_HALF_WIDTH * radii)
            starts = np.hstack([new_lows, highs])
            stops = np.hstack([lows, new_highs])
            lows, highs = new_lows, new_highs
            for query_idx in sorted(active_queries):
                new_ranges = map(
                    slice, starts[query_idx].tolist(), stops[query_idx].tolist()
                )
                row_idx = np.frombuffer(
                    b"".join(itemgetter(*new_ranges)(entries)), order.dtype
                )
                collisions[query_idx] += np.bincount(row_idx, minlength=row_count)
                results[query_idx].verify(collisions[query_idx] >= threshold)
                if results[query_idx].reach <= radii[query_idx]:
                    active_queries.remove(query_idx)
                    continue
                # Counts grow no faster than the radius, so step further when far below threshold.
                max_collisions = collisions[query_idx][
                    ~results[query_idx].verified
                ].max(initial=1)
                step = max(
                    self.growth, min(threshold / max_collisions, _MAX_RADIUS_STEP)
                )
                radii[query_idx] = min(
                    radii[query_idx] * step, results[query_idx].reach
                )


def exhaustive_search(rows: Vectors, queries: Vectors, k: int) -> list[TopKNeighbours]:
    """Score every row against every query, as a brute-force baseline for measuring recall."""
    results = [TopKNeighbours(rows, queries, i, k) for i in range(len(queries.ids))]
    for neighbours in results:
        neighbours.verify(np.ones(len(rows.ids), bool))
    return results
