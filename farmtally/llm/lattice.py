"""Locality-sensitive hashing (LSH) of unit vectors to points of the E8 lattice (Jégou et al., 2008)."""

from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 minimal vectors of E8: offsets from a lattice point to the neighbours that share a Voronoi facet with it.
MINIMAL_VECTORS = np.array(
    [
        coords
        for coords in product((-1, 0, 1), repeat=8)
        if np.count_nonzero(coords) == 2
    ]
    + [coords for coords in product((-0.5, 0.5), repeat=8) if sum(coords) % 2 == 0]
)

# At the default scale: the fraction of unrelated vectors that collide in one routing block, and the factor by
# which the number of hash tables must grow to recover the recall lost to that block.
_REGION_FRACTION = 0.007
_TABLE_MULTIPLIER = 3.8


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point along the last axis (Conway and Sloane, 1982).

    E8 is the union of the integer points with an even sum and those points shifted by 0.5 in every coordinate.
    """
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_closer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(is_integer_closer[..., None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """A multi-probe LSH family. Each hash table randomly projects a unit vector to several 8-dimensional blocks.

    The lattice points of the ``routing_blocks`` define the vector's *region*, which determines its shard. Those
    of the ``probed_blocks`` define its *cell* within that region. A vector probes its own cell and the cells across
    the ``walls`` nearest Voronoi facets of each probed block, in all combinations. The scales are the typical
    distance between two vectors at the similarity threshold, per projected dimension, in lattice units.

    The defaults give about 98% recall for pairs at the threshold and nearly 100% for closer pairs.
    """

    tables: int = 16
    routing_blocks: int = 1
    probed_blocks: int = 2
    walls: int = 5
    routing_scale: float = 0.2
    probed_scale: float = 0.17
    seed: int = 0

    @classmethod
    def for_blocks(cls, n_blocks: float) -> "LatticeHash":
        """Return the LSH family that minimises shuffle volume for ``n_blocks`` row blocks at the default recall.

        Each extra routing block shrinks the regions but requires more hash tables, while a region that spans
        several row blocks has each of them replicated in the shuffle.
        """
        families = [
            cls(round(cls.tables * _TABLE_MULTIPLIER**extra), 1 + extra)
            for extra in range(4)
        ]
        return min(
            families,
            key=lambda lsh: lsh.tables
            * max(1, n_blocks * _REGION_FRACTION**lsh.routing_blocks),
        )

    def regions(
        self, unit_vectors: np.ndarray, radius: float, table: int
    ) -> np.ndarray:
        """Return each vector's region key. ``radius`` is the distance between unit vectors at the threshold."""
        points, multipliers = self._project(
            unit_vectors, self.routing_scale / radius, self.routing_blocks, 2 * table
        )
        return _keys(nearest_points(points), multipliers).sum(axis=1)

    def probes(self, unit_vectors: np.ndarray, radius: float, table: int) -> np.ndarray:
        """Return the keys of the cells each vector probes, starting with its own. Keys differ between regions."""
        points, multipliers = self._project(
            unit_vectors, self.probed_scale / radius, self.probed_blocks, 2 * table + 1
        )
        centres = nearest_points(points)
        keys = (
            self.regions(unit_vectors, radius, table)
            + _keys(centres, multipliers).sum(axis=1)
        )[:, None]
        for block in range(self.probed_blocks):
            facet_scores = (points[:, block] - centres[:, block]) @ MINIMAL_VECTORS.T
            nearest_facets = np.argpartition(-facet_scores, self.walls, axis=1)[
                :, : self.walls
            ]
            key_offsets = np.pad(
                _keys(MINIMAL_VECTORS, multipliers[block])[nearest_facets],
                ((0, 0), (1, 0)),
            )
            keys = (keys[:, :, None] + key_offsets[:, None, :]).reshape(
                len(unit_vectors), -1
            )
        return keys

    def _project(
        self, vectors: np.ndarray, scale: float, n_blocks: int, stream: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Randomly project unit vectors, returning the projected points and their hash multipliers.

        Both operands are rounded to fixed point, so the matrix product is exact and every task gets the same cells.
        """
        rng = np.random.default_rng([self.seed, stream])
        directions = (
            np.rint(
                rng.standard_normal((vectors.shape[1], 8 * n_blocks)) * scale * 2**12
            )
            / 2**12
        )
        shifts = rng.integers(2**21, size=8 * n_blocks) / 2**20
        points = np.rint(vectors * 2**24) / 2**24 @ directions + shifts
        return points.reshape(len(vectors), n_blocks, 8), rng.integers(
            -(2**63), 2**63, (n_blocks, 8)
        )


def _keys(lattice_points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash lattice points modulo 2 ** 64. The hash is linear, so a neighbour's key is key(point) + key(offset)."""
    return ((2 * lattice_points).astype(np.int64) * multipliers).sum(axis=-1)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(axis=-1, keepdims=True) == np.arange(8)
    return rounded + is_max_error * np.where(errors < 0, -1, 1) * (
        rounded.sum(axis=-1, keepdims=True) % 2
    )
