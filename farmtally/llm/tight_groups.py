"""Edge counting for large clusters of near-identical vectors, without comparing their members pairwise.

Hashing puts such a cluster into the same few buckets, where the number of pairs grows quadratically. By the
triangle inequality, vectors within half the threshold angle of a centroid all match each other, so their edges
can be counted directly. Only vectors just outside the cluster need to be compared with its members.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.execution import checkpoint
from farmtally.llm.blocks import group_build_and_probe_blocks
from farmtally.llm.columns import bounded_sample, to_unit_vectors
from farmtally.llm.components import EDGE_COUNTS_SCHEMA, EdgeCounter

# Sample size for finding centroids. Each needs at least _MIN_SAMPLES vectors, which bounds the cluster count.
SAMPLE_ROWS = 2_048
_MIN_SAMPLES = 8
_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 256


def split_dense_clusters(
    distinct_df: DataFrame, threshold: float, least_rows: int, block_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows outside any dense cluster, and counts of all edges that involve a cluster member.

    A dense cluster has about ``least_rows`` rows or more. Input rows have a ``node``, a ``vector`` and its number
    of ``copies``. Sampling affects only how a pair is found, never whether it is found.
    """
    centroids = _find_centres(distinct_df, threshold, least_rows)
    if not centroids:
        return distinct_df, []
    assigned_df = checkpoint(
        distinct_df.select("*", _place(centroids, threshold).alias("place"))
    )
    members = assigned_df.select(*distinct_df.columns, "place.group").filter(
        F.col("group") >= 0
    )
    cluster_sizes = members.groupBy("group").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    internal_edges = members.join(F.broadcast(cluster_sizes), "group").select(
        "node", "other", F.col("size") - F.col("copies")
    )

    probes = assigned_df.select(
        *distinct_df.columns, F.explode("place.nearby"), F.lit(False)
    )
    members_and_probes = members.withColumn("is_member", F.lit(True)).union(probes)
    blocks = group_build_and_probe_blocks(
        members_and_probes, ["group"], "node", block_rows, block_rows
    )
    probe_edges = blocks.applyInArrow(
        lambda rows: _find_probe_edges(rows, threshold), EDGE_COUNTS_SCHEMA
    )
    return assigned_df.filter(F.col("place.group") < 0).drop("place"), [
        internal_edges,
        probe_edges,
    ]


def _find_centres(
    distinct_df: DataFrame, threshold: float, least_rows: int
) -> list[np.ndarray]:
    sample = (
        bounded_sample(distinct_df.select("vector"), SAMPLE_ROWS)
        .toArrow()["vector"]
        .combine_chunks()
    )
    min_samples = max(
        _MIN_SAMPLES, least_rows * len(sample) / max(distinct_df.count(), 1)
    )
    centroids = []
    dims = sample.value_lengths().to_numpy()
    for dim in np.unique(dims):
        unit_vectors = to_unit_vectors(sample.filter(dims == dim))
        # In high dimensions, this is the cosine similarity of two vectors on a cluster's boundary.
        is_close = unit_vectors @ unit_vectors.T >= (1 + threshold) / 2
        while (neighbour_counts := is_close.sum(axis=1)).max() >= min_samples:
            in_cluster = is_close[neighbour_counts.argmax()].copy()
            vector_sum = unit_vectors[in_cluster].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            is_close[:, in_cluster] = False
    return centroids


def _place(centroids: Sequence[np.ndarray], threshold: float) -> Column:
    """Return each vector's first containing cluster (``group``, or -1) and the later ones to probe (``nearby``)."""
    angle = math.acos(threshold)

    @F.arrow_udf("struct<group: long, nearby: array<long>>")
    def assign_clusters_udf(vectors: pa.Array) -> pa.Array:
        cosines = np.full((len(vectors), len(centroids)), -1.0)
        dims = vectors.value_lengths().to_numpy()
        for dim in set(dims) & set(map(len, centroids)):
            centroid_ids = [
                i for i, centroid in enumerate(centroids) if len(centroid) == dim
            ]
            unit_vectors = to_unit_vectors(vectors.filter(dims == dim))
            cosines[np.ix_(dims == dim, centroid_ids)] = (
                unit_vectors @ np.array([centroids[i] for i in centroid_ids]).T
            )
        in_cluster = cosines >= math.cos(angle / 2) + _ROUNDING_TOLERANCE
        cluster_ids = np.where(in_cluster.any(axis=1), in_cluster.argmax(axis=1), -1)
        is_nearby = (cosines >= math.cos(1.5 * angle) - _ROUNDING_TOLERANCE) & (
            np.arange(len(centroids)) > cluster_ids[:, None]
        )
        nearby_ids = pa.array(map(np.flatnonzero, is_nearby), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [cluster_ids, nearby_ids], ["group", "nearby"]
        )

    return assign_clusters_udf("vector")


def _find_probe_edges(rows: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = to_unit_vectors(rows["vector"])
    is_member = rows["is_member"].to_numpy()
    counter = EdgeCounter(rows)
    members = np.flatnonzero(is_member)
    probes = np.flatnonzero(~is_member)
    for probe_batch in np.split(
        probes, range(_ROWS_PER_BATCH, len(probes), _ROWS_PER_BATCH)
    ):
        left, right = np.nonzero(
            unit_vectors[probe_batch] @ unit_vectors[members].T >= threshold
        )
        counter.add(probe_batch[left], members[right])
    return counter.counts()
