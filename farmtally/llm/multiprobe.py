"""Multi-probe LSH (Lv et al., 2007) over hash tables of p-stable projections (Datar et al., 2004)."""

import heapq
import math
from dataclasses import dataclass

import numpy as np

from farmtally.llm.arrays import Buckets

_DEVIATIONS = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array(
    [math.erfc(-z_score / math.sqrt(2)) / 2 for z_score in _DEVIATIONS]
)


@dataclass(frozen=True)
class LshConfig:
    """LSH index parameters: ``tables`` hash tables, each with ``hashes`` Gaussian projections and ``probes`` probes.

    Each projection is quantized into slots of ``width`` times the typical nearest-neighbour distance.
    """

    tables: int = 16
    hashes: int = 14
    probes: int = 192
    width: float = 3.0
    seed: int = 0


def perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets most likely to find a neighbour, starting with the empty set.

    Each row is a mask of the slot boundaries crossed, indexed from nearest to farthest. Boundaries ``j`` and
    ``2 * hashes - 1 - j`` are therefore opposite sides of the same slot, and no set contains both.
    """
    rank = np.arange(1, hashes + 1)
    near_sq_distances = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_sq_distances = np.concatenate(
        [near_sq_distances, (1 - rank / (hashes + 1) + near_sq_distances)[::-1]]
    ).tolist()
    valid_sets = [()]
    heap = [(expected_sq_distances[0], (0,))]
    while heap and len(valid_sets) < count:
        _, crossed = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in crossed for boundary in crossed):
            valid_sets.append(crossed)
        if (next_boundary := crossed[-1] + 1) < 2 * hashes:
            for successor in (
                (*crossed[:-1], next_boundary),
                (*crossed, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (
                        sum(expected_sq_distances[boundary] for boundary in successor),
                        successor,
                    ),
                )
    return np.array(
        [
            [boundary in crossed for boundary in range(2 * hashes)]
            for crossed in valid_sets
        ],
        np.int64,
    )


class HashTables:
    """LSH index over a set of points."""

    def __init__(self, points: np.ndarray, typical_distance: float, hashing: LshConfig):
        rng = np.random.default_rng(hashing.seed)
        shape = (hashing.tables, hashing.hashes)
        self.slot_width = hashing.width * typical_distance
        self.perturbations = perturbations(hashing.hashes, hashing.probes)
        self.multipliers = rng.integers(-(2**63), 2**63, shape)
        self._table_keys = rng.integers(-(2**63), 2**63, hashing.tables)
        self._directions = (
            rng.standard_normal((points.shape[1], math.prod(shape))) / self.slot_width
        )
        self._shifts = rng.random(shape)
        batches = np.array_split(points, math.ceil(len(points) / 4096))
        self._buckets = Buckets(
            np.concatenate(
                [self.keys(self.project(batch)).ravel() for batch in batches]
            )
        )

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the projections of the points for each table, in units of slot width."""
        return (points @ self._directions).reshape(
            *points.shape[:-1], *self._shifts.shape
        ) + self._shifts

    def keys(self, projections: np.ndarray) -> np.ndarray:
        """Return a bucket key per table. Keys are linear in the slots, so crossing a boundary adds a multiplier."""
        return (np.floor(projections).astype(np.int64) * self.multipliers).sum(
            axis=-1
        ) + self._table_keys

    def points_in(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the given buckets, once per matching table."""
        return self._buckets.members(*self._buckets.find(keys)) // len(self._table_keys)


class ProbeSequence:
    """Buckets to probe for one query across all tables, by descending probability of containing a neighbour."""

    def __init__(self, tables: HashTables, query: np.ndarray, typical_distance: float):
        projections = tables.project(query)
        boundary_distances = np.concatenate(
            [projections % 1, 1 - projections % 1], axis=1
        )
        boundary_order = np.argsort(boundary_distances, axis=1)
        key_deltas = np.take_along_axis(
            np.concatenate([-tables.multipliers, tables.multipliers], axis=1),
            boundary_order,
            1,
        )
        self._tables = tables
        self._crossed = tables.perturbations.T.astype(np.float64)
        self._gaps = (
            np.take_along_axis(boundary_distances, boundary_order, 1)
            * tables.slot_width
        )
        self._keys = (
            tables.keys(projections)[:, None] + key_deltas @ tables.perturbations.T
        ).ravel()
        self._order = np.argsort(-self._chances(typical_distance), axis=None)
        self.visited = 0

    @property
    def is_exhausted(self) -> bool:
        return self.visited >= len(self._order)

    def visit(self, count: int) -> np.ndarray:
        """Probe the next ``count`` buckets and return the indices of their points."""
        buckets = self._order[self.visited : self.visited + count]
        self.visited += len(buckets)
        return self._tables.points_in(self._keys[buckets])

    def visits_needed(self, distance: float, success: float) -> int:
        """Return how many more probes are needed to find a point at ``distance`` with probability ``success``."""
        probabilities = self._chances(distance)
        probe_ranks = np.empty(probabilities.size, np.int64)
        probe_ranks[self._order] = np.arange(probabilities.size)
        probe_ranks = probe_ranks.reshape(probabilities.shape)
        low = self.visited - 1
        high = probabilities.size + 1
        while high - low > 1:
            mid = (low + high) // 2
            if (
                np.prod(1 - probabilities.sum(axis=1, where=probe_ranks < mid))
                <= 1 - success
            ):
                high = mid
            else:
                low = mid
        return high - self.visited

    def _chances(self, distance: float) -> np.ndarray:
        """Return, per table, the probability that each bucket contains a given point at ``distance`` from the query."""
        p_cross = np.interp(-self._gaps / distance, _DEVIATIONS, _NORMAL_CDF)
        p_overshoot = np.interp(
            -(self._gaps + self._tables.slot_width) / distance, _DEVIATIONS, _NORMAL_CDF
        )
        log_p_same = np.log(np.maximum(1 - p_cross - p_cross[:, ::-1], 1e-30))
        log_p_adjacent = np.log(np.maximum(p_cross - p_overshoot, 1e-30))
        return np.exp(
            log_p_same.sum(axis=1, keepdims=True) / 2
            + (log_p_adjacent - log_p_same) @ self._crossed
        )
