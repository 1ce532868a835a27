"""Distributed connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.execution import checkpoint

EDGES_PER_TASK = 500_000
EDGE_COUNTS_SCHEMA = "node long, other long, partners long"


class DisjointSets:
    """Vectorised union-find over the integers in ``range(size)`` that processes arrays of edges."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.find(left), self.find(right)
            roots_differ = left != right
            left, right = (
                np.minimum(left, right)[roots_differ],
                np.maximum(left, right)[roots_differ],
            )
            np.minimum.at(self._parent, right, left)

    def find(self, items: np.ndarray) -> np.ndarray:
        """Return the root of each item's set, which is its smallest member."""
        roots = self._parent[items]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[items] = roots = parents
        return roots

    def roots(self) -> np.ndarray:
        return self.find(np.arange(len(self._parent)))


class EdgeCounter:
    """Tracks each ``node``'s component and degree (weighted by ``copies``) within a task, without storing edges."""

    def __init__(self, nodes: pa.Table):
        self._nodes = nodes["node"].to_numpy()
        self._copies = nodes["copies"].to_numpy()
        self._sets = DisjointSets(len(nodes))
        self._partners = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self._sets.union(left, right)
        np.add.at(self._partners, left, self._copies[right])
        np.add.at(self._partners, right, self._copies[left])

    def counts(self) -> pa.Table:
        """Return each non-isolated ``node``, its local component root (``other``) and its degree (``partners``)."""
        counts = pa.table(
            {
                "node": self._nodes,
                "other": self._nodes[self._sets.roots()],
                "partners": self._partners,
            }
        )
        return counts.filter(self._partners > 0)


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map every ``node`` in the edge list ``(node, other)`` to a ``label``, its component's representative node.

    Each iteration contracts every node into the lowest-hash node in its neighbourhood, which shrinks any graph, even
    a long chain, by a constant factor. This uses partial aggregation, so a high-degree node's edges are never
    collected in one task. Once at most ``edges_per_task`` edges remain, a single-task union-find merges the rest.
    """
    edges, mappings = checkpoint(edges), []
    while not mappings or edges.count() > edges_per_task:
        mappings.append(checkpoint(_find_min_neighbours(edges, seed=len(mappings))))
        contracted = relabel(
            relabel(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        ordered = contracted.select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        edges = checkpoint(ordered.filter(F.col("node") != F.col("other")).distinct())
    labels = edges.coalesce(1).mapInArrow(
        _label_local_components, "node long, label long"
    )
    for mapping in reversed(mappings):
        labels = relabel(mapping, "label", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels. Nodes without a label are left unchanged."""
    joined = df.join(labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "other")
    }
    min_endpoint = F.when(hashes["node"] < hashes["other"], F.col("node")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), F.explode(F.array("node", "other")).alias("end")
    )
    min_neighbour = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return candidates.groupBy(F.col("end").alias("node")).agg(
        min_neighbour.alias("label")
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns], axis=1).ravel()
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        sets = DisjointSets(len(nodes))
        sets.union(node_indices[0::2], node_indices[1::2])
        yield pa.record_batch({"node": nodes, "label": nodes[sets.roots()]})
