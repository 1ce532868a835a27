"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

Each node partitions fingerprints at their median Hamming distance from a vantage point. By the triangle inequality,
two fingerprints within the search radius (``reach``) of each other differ by at most ``reach`` in that distance.
A search can therefore prune branches outside its search radius without missing any pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BITS = 64

_LEAF_SIZE = 256
_SHALLOW_SHARDS = 128
_COMPARISONS_PER_BATCH = 1 << 20
_VANTAGE_CANDIDATES = 4
_SPLIT_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class Metric:
    """Hamming distance over the bits in ``mask``, with ``reach`` as the search radius."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ others) & np.uint64(self.mask)).astype(
            np.int16
        )


@dataclass(frozen=True)
class Split:
    metric: Metric
    vantage: np.uint64
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks for points that are inside the radius, may have a match inside, and may have one outside."""
        signed_distance = self.metric.distances(points, self.vantage) - self.radius
        return (
            signed_distance <= 0,
            signed_distance <= self.metric.reach,
            signed_distance > -self.metric.reach,
        )


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a vantage-point tree. Leaves are shards, numbered from innermost to outermost."""

    shards: int = 1
    split: Split | None = None
    inner: "ShardTree | None" = None
    outer: "ShardTree | None" = None

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard's id, the points assigned to it, and the points replicated to it.

        Points are replicated only to later shards within their search radius, so cross-shard pairs are compared once.
        """
        stack = [(self, 0, points, points[:0])]
        while stack:
            node, shard_id, members, replicas = stack.pop()
            if node.split is None:
                yield shard_id, members, replicas
            elif len(members) or len(replicas):
                is_inside, _, overlaps_outer = node.split.sides(members)
                _, to_inner, to_outer = node.split.sides(replicas)
                outer_replicas = np.concatenate(
                    [replicas[to_outer], members[is_inside & overlaps_outer]]
                )
                stack.append(
                    (node.inner, shard_id, members[is_inside], replicas[to_inner])
                )
                stack.append(
                    (
                        node.outer,
                        shard_id + node.inner.shards,
                        members[~is_inside],
                        outer_replicas,
                    )
                )


def build_forest_metrics(max_distance: int, num_trees: int) -> list[tuple[Metric, ...]]:
    """Return each tree's metrics, in order of preference, for a forest that finds all pairs within ``max_distance``.

    Full 64-bit distances concentrate around 32, so splitting there prunes little. With the bits partitioned across
    trees, at least one tree sees at most ``max_distance // num_trees`` of a pair's differing bits, so splits only
    need to overlap by that much. A tree falls back to all bits when its own bits no longer separate the points.
    """
    masks = (
        sum(1 << bit for bit in range(tree_index, BITS, num_trees))
        for tree_index in range(num_trees)
    )
    return [
        (Metric(mask, max_distance // num_trees), Metric((1 << BITS) - 1, max_distance))
        for mask in masks
    ]


def choose_tree_count(max_distance: int, num_shards: int) -> int:
    """Return the tree count for a one-bit overlap, or no overlap in deep trees, as replicas multiply per level."""
    return min(max_distance // (2 if num_shards <= _SHALLOW_SHARDS else 1) + 1, BITS)


def build_shard_tree(
    sample: np.ndarray, points_per_shard: float, metrics: Sequence[Metric]
) -> ShardTree:
    """Recursively split a sample of distinct points until each shard has at most ``points_per_shard``."""
    if len(sample) <= max(points_per_shard, 1):
        return ShardTree()
    split = choose_split(sample, metrics)
    is_inside, _, _ = split.sides(sample)
    inner, outer = (
        build_shard_tree(sample[mask], points_per_shard, metrics)
        for mask in (is_inside, ~is_inside)
    )
    return ShardTree(inner.shards + outer.shards, split, inner, outer)


def choose_split(points: np.ndarray, metrics: Sequence[Metric]) -> Split:
    """Return the most balanced candidate split of two or more distinct points. Both sides are non-empty.

    Candidate vantage points include random fingerprints as well as input points, because near-duplicates are
    roughly equidistant from each other but not from a distant point.
    """
    rng = np.random.default_rng(len(points))
    sample = points[:: max(1, len(points) // _SPLIT_SAMPLE_SIZE)]
    candidates = np.append(
        rng.integers(1 << BITS, size=_VANTAGE_CANDIDATES, dtype=np.uint64), sample[:2]
    )
    for metric in metrics:
        distances = np.sort(metric.distances(candidates[:, None], sample), axis=1)
        radii = distances[:, len(sample) // 2, None] - np.arange(2)
        inside_fraction = (distances[:, None, :] <= radii[:, :, None]).mean(axis=2)
        best = np.unravel_index(
            np.abs(inside_fraction - 0.5).argmin(), inside_fraction.shape
        )
        if 0.2 <= inside_fraction[best] <= 0.8:
            break
    return Split(metric, candidates[best[0]], int(radii[best]))


def find_close_pairs(
    points: np.ndarray, member_count: int, max_distance: int, metrics: Sequence[Metric]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query all points against a tree built on the first ``member_count`` distinct points.

    Yields the indices of pairs within ``max_distance`` in bounded batches. The output includes every such pair
    that contains a member and is within the metrics' search radius.
    """
    stack = (
        [(np.arange(member_count), np.arange(member_count, len(points)))]
        if member_count
        else []
    )
    while stack:
        members, replicas = stack.pop()
        if len(members) > _LEAF_SIZE:
            split = choose_split(points[members], metrics)
            is_inside, _, overlaps_outer = split.sides(points[members])
            _, to_inner, to_outer = split.sides(points[replicas])
            stack.append((members[is_inside], replicas[to_inner]))
            stack.append(
                (
                    members[~is_inside],
                    np.concatenate(
                        [replicas[to_outer], members[is_inside & overlaps_outer]]
                    ),
                )
            )
            continue
        queries = np.concatenate([members, replicas])
        batch_size = _COMPARISONS_PER_BATCH // len(members)
        for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
            rows, columns = np.nonzero(
                np.bitwise_count(points[batch, None] ^ points[members]) <= max_distance
            )
            yield batch[rows], members[columns]
