"""Near-duplicate vector detection: lattice LSH generates candidate pairs, verified by exact cosine similarity."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.execution import checkpoint
from farmtally.llm.arrays import Buckets, slice_by_size
from farmtally.llm.blocks import group_block_pairs
from farmtally.llm.columns import is_usable_vector, to_unit_vectors
from farmtally.llm.components import (
    EDGE_COUNTS_SCHEMA,
    EdgeCounter,
    label_components,
    relabel,
)
from farmtally.llm.lattice import LatticeHash
from farmtally.llm.tight_groups import split_dense_clusters

THRESHOLD = 0.9
BLOCK_ROWS = 8_192

# Regions are grouped into shards of about a quarter of a block, so only skewed regions need multiple blocks.
_SHARDS_PER_BLOCK = 4
_COMPONENTS_PER_BATCH = 1 << 21


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    hashing: LatticeHash | None = None,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows share an edge if they collide under LSH and their cosine similarity, in double precision, is at least
    ``threshold``; identical vectors always do. ``n_links`` is the row's degree, ``component_id`` is the smallest id
    in its connected component, and ``kept`` marks the row with that id. Edges are counted in the task that finds
    them, so the full edge list is never materialised. Exact duplicates are hashed once, a dense cluster large enough
    to fill a shard is connected as a whole, and any other skewed region is compared in blocks of ``block_rows``.
    If ``hashing`` is omitted, the regions and hash tables are sized for the number of vectors at constant recall.

    A vector that is null, empty or all zeros, or has a null or non-finite component, has no edges, and vectors of
    different dimensions never match. A row with a null id has no edges and is kept, with a null ``component_id``.
    Duplicate rows are each counted and returned. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    is_valid = is_usable_vector(vector_column) & F.col(id_column).isNotNull()
    df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.when(is_valid, F.col(vector_column)).alias("vector"),
    )
    vector_counts = (
        df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    # Sort first so that node ids are deterministic across task retries.
    ordered = vector_counts.sortWithinPartitions("first_id", "vector")
    nodes = checkpoint(ordered.withColumn("node", F.monotonically_increasing_id()))

    remaining, cluster_edges = split_dense_clusters(
        nodes, threshold, block_rows // _SHARDS_PER_BLOCK, block_rows
    )
    edges = checkpoint(
        reduce(
            DataFrame.union,
            cluster_edges,
            _find_edges(remaining, threshold, hashing, block_rows),
        )
    )
    labels = label_components(
        edges.select("node", "other").filter(F.col("node") != F.col("other")).distinct()
    )
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes_with_degree = nodes.join(degrees, "node", "left").select(
        "vector",
        "first_id",
        "node",
        (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
    )
    labelled = checkpoint(relabel(nodes_with_degree, "node", labels))
    component_ids = checkpoint(
        labelled.groupBy("node").agg(F.min("first_id").alias("component_id"))
    )

    valid_df = df.join(labelled.join(component_ids, "node"), "vector").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = df.filter(F.col("vector").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return valid_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _find_edges(
    nodes: DataFrame, threshold: float, hashing: LatticeHash | None, block_rows: int
) -> DataFrame:
    n_blocks = nodes.count() / block_rows
    hashing, n_shards = hashing or LatticeHash.for_blocks(n_blocks), max(
        1, math.ceil(n_blocks * _SHARDS_PER_BLOCK)
    )
    sharded = nodes.select(
        "*", F.posexplode(_assign_regions(hashing, threshold)).alias("table", "region")
    ).select(
        *nodes.columns,
        "table",
        F.size("vector").alias("dimensions"),
        F.pmod(F.xxhash64("region"), F.lit(n_shards)).alias("shard"),
    )
    return group_block_pairs(
        sharded, ["table", "dimensions", "shard"], "node", block_rows
    ).applyInArrow(
        lambda block_pair: _find_block_edges(block_pair, threshold, hashing),
        EDGE_COUNTS_SCHEMA,
    )


def _radius(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _assign_regions(hashing: LatticeHash, threshold: float) -> Column:
    @F.arrow_udf("array<long>")
    def compute_region_keys(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), hashing.tables), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            unit_vectors = to_unit_vectors(vectors.filter(dims == dim))
            for table in range(hashing.tables):
                keys[dims == dim, table] = hashing.regions(
                    unit_vectors, _radius(threshold), table
                )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * hashing.tables, keys.ravel()
        )

    return compute_region_keys("vector")


def _find_block_edges(
    rows: pa.Table, threshold: float, hashing: LatticeHash
) -> pa.Table:
    """Find and count the edges in a pair of blocks.

    The row with the smaller id probes for the other. Each edge is counted only in the first hash table that finds it.
    """
    rows = rows.sort_by([("first_id", "ascending"), ("node", "ascending")])
    table = rows["table"][0].as_py()
    is_same_block = rows["low_block"][0] == rows["high_block"][0]
    unit_vectors = to_unit_vectors(rows["vector"])
    block_ids = rows["block"].to_numpy()
    counter = EdgeCounter(rows)
    probes = _Probes(unit_vectors, hashing, _radius(threshold))
    for left, right in probes.collisions(
        table, _COMPONENTS_PER_BATCH // unit_vectors.shape[1]
    ):
        is_candidate = (left < right) & (
            is_same_block | (block_ids[left] != block_ids[right])
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = (
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right]) >= threshold
        )
        counter.add(
            *probes.not_found_before(table, left[is_similar], right[is_similar])
        )
    return counter.counts()


class _Probes:
    """Lazy cache of probe keys for a task's vectors. Keys in other hash tables are computed only for matches."""

    def __init__(self, unit_vectors: np.ndarray, hashing: LatticeHash, radius: float):
        self._units = unit_vectors
        self._hashing = hashing
        self._radius = radius
        self._keys = np.empty(
            (
                hashing.tables,
                len(unit_vectors),
                (hashing.walls + 1) ** hashing.probed_blocks,
            ),
            np.int64,
        )
        self._is_known = np.zeros((hashing.tables, len(unit_vectors)), bool)

    def collisions(
        self, table: int, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate index pairs, pairing each vector with those in the cells it probes."""
        keys = self._of(table, np.arange(len(self._units)))
        cells = Buckets(keys[:, 0])
        starts, sizes = cells.find(keys.ravel())
        for chunk in slice_by_size(sizes, batch_size):
            query_indices = np.arange(chunk.start, chunk.stop) // keys.shape[1]
            yield np.repeat(query_indices, sizes[chunk]), cells.members(
                starts[chunk], sizes[chunk]
            )

    def not_found_before(
        self, table: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for earlier_table in range(table):
            if len(left) == 0:
                break
            keys = self._of(earlier_table, np.concatenate([left, right]))
            is_missed = keys[left, 0] != keys[right, 0]
            is_missed[is_missed] = (
                keys[left[is_missed]] != keys[right[is_missed], :1]
            ).all(axis=1)
            left, right = left[is_missed], right[is_missed]
        return left, right

    def _of(self, table: int, indices: np.ndarray) -> np.ndarray:
        uncached = np.unique(indices[~self._is_known[table, indices]])
        if len(uncached):
            self._keys[table, uncached] = self._hashing.probes(
                self._units[uncached], self._radius, table
            )
            self._is_known[table, uncached] = True
        return self._keys[table]
