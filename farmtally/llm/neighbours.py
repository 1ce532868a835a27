"""Approximate nearest neighbour search by inner product, using multi-probe LSH with exact reranking."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farmtally.llm.blocks import group_build_and_probe_blocks
from farmtally.llm.columns import is_usable_vector, row_norms, to_matrix
from farmtally.llm.multiprobe import LshConfig, HashTables, ProbeSequence

NUM_NEIGHBOURS = 20
TARGET_RECALL = 0.95
SHARD_ROWS = 32_768
QUERY_ROWS = 1_024

# Maximum ratio between the largest and smallest vector norms in a band.
_BAND_RATIO = 1.25
# Each band's slot width is tuned on the exact neighbours of at most this many queries.
_TUNING_QUERIES = 8
_INITIAL_PROBES = 48
_MIN_DISTANCE = 0.05
_ROWS_PER_BATCH = 512


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    hashing: LshConfig = LshConfig(),
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``count`` matches found per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. Candidates with the query's
    own id are excluded. All candidates are indexed in shards of ``shard_rows``. Queries search each shard in blocks
    whose size grows with the shard count, from ``query_rows`` up to the shard size. Within a shard, a query probes
    buckets until a candidate as close as its lowest-ranked neighbour would have been found with probability
    ``target_recall``. If the probes are exhausted first, it scores the remaining candidates by brute force.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or non-finite
    component. A query is compared only with vectors of the same dimension, and returns all of them if there are
    fewer than ``count``. Rows that share an id are deduplicated, keeping the best score. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("Ask for at least one neighbour")

    def select_valid_vectors(df: DataFrame, is_member: bool) -> DataFrame:
        return df.filter(
            is_usable_vector(vector_column) & F.col(id_column).isNotNull()
        ).select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
            F.size(vector_column).alias("dimensions"),
            F.lit(is_member).alias("is_member"),
        )

    combined = select_valid_vectors(candidates, True).union(
        select_valid_vectors(queries, False)
    )
    max_growth = max(shard_rows // query_rows, 1)
    shard_results = group_build_and_probe_blocks(
        combined, ["dimensions"], "id", shard_rows, query_rows, max_growth
    ).applyInArrow(
        lambda block: _search_shard(block, count, target_recall, hashing),
        "query_id long, vec_id long, score double",
    )
    merged = (
        shard_results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


class _Query:
    """A query vector and its running top-k candidates."""

    def __init__(self, query_id: int, vector: np.ndarray, length: float, count: int):
        self.own_id = query_id
        self.vector = vector
        self.length = length
        self._count = count
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    @property
    def score_to_beat(self) -> float:
        return self.scores[-1] if len(self.scores) == self._count else -math.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = (scores >= self.score_to_beat) & (ids != self.own_id)
        ids = np.append(self.ids, ids[is_eligible])
        scores = np.append(self.scores, scores[is_eligible])
        sort_order = np.lexsort((ids, -scores))
        _, unique_indices = np.unique(ids[sort_order], return_index=True)
        top_indices = sort_order[np.sort(unique_indices)[: self._count]]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class _NormBand:
    """LSH index over candidates of similar norm, transformed so that a larger inner product is a smaller distance.

    Vectors are scaled into the unit ball, then mapped onto the unit sphere with an extra dimension that is 0 for
    queries. Scaling per band prevents a few high-norm vectors from compressing all the others (Yan et al., 2018).
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        queries: list[_Query],
        count: int,
        hashing: LshConfig,
    ):
        self._ids = ids
        self._vectors = vectors
        self.longest = row_norms(vectors).max()
        scaled = vectors / self.longest
        tuning_queries = queries[:: math.ceil(len(queries) / _TUNING_QUERIES)]
        cosines = np.sort(
            np.array([query.vector / query.length for query in tuning_queries])
            @ scaled.T,
            axis=1,
        )
        self._typical_distance = _cosine_to_distance(
            np.quantile(cosines[:, -min(count + 1, len(ids))], 0.25)
        )
        extra_dimension = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        self._tables = HashTables(
            np.column_stack([scaled, extra_dimension]), self._typical_distance, hashing
        )

    def search(self, query: _Query, target_recall: float) -> None:
        probes = ProbeSequence(
            self._tables,
            np.append(query.vector / query.length, 0),
            self._typical_distance,
        )
        is_scored = np.zeros(len(self._ids), bool)
        num_probes = _INITIAL_PROBES
        while num_probes > 0 and not is_scored.all():
            is_retrieved = np.full(len(self._ids), probes.is_exhausted)
            is_retrieved[probes.visit(num_probes)] = True
            self._score(query, np.flatnonzero(is_retrieved & ~is_scored))
            is_scored |= is_retrieved
            probes_needed = probes.visits_needed(
                _cosine_to_distance(query.score_to_beat / query.length / self.longest),
                target_recall,
            )
            # Neighbour distances shrink as more candidates are scored, so probe in rounds and re-estimate after each.
            num_probes = min(probes_needed, 4 * probes.visited)

    def _score(self, query: _Query, row_indices: np.ndarray) -> None:
        """Score rows and update the top-k. Rows are summed separately and identically, so equal vectors tie exactly."""
        batches = np.split(
            row_indices, range(_ROWS_PER_BATCH, len(row_indices), _ROWS_PER_BATCH)
        )
        scores = [
            np.einsum("ij,j->i", self._vectors.take(batch, axis=0), query.vector)
            for batch in batches
        ]
        query.offer(self._ids[row_indices], np.concatenate(scores))


def _cosine_to_distance(cosine: float) -> float:
    return max(math.sqrt(2 - 2 * min(max(cosine, -1), 1)), _MIN_DISTANCE)


def _search_shard(
    block: pa.Table, count: int, target_recall: float, hashing: LshConfig
) -> pa.Table:
    block = block.sort_by("id")
    candidate_table = block.filter(block["is_member"])
    query_table = block.filter(pc.invert(block["is_member"]))
    if len(candidate_table) == 0 or len(query_table) == 0:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    query_vectors = to_matrix(query_table["vector"])
    queries = [
        _Query(*query, count)
        for query in zip(
            query_table["id"].to_pylist(), query_vectors, row_norms(query_vectors)
        )
    ]

    ids = candidate_table["id"].to_numpy()
    vectors = to_matrix(candidate_table["vector"])
    norms = row_norms(vectors)
    band_ids = np.floor((np.log(norms.max()) - np.log(norms)) / math.log(_BAND_RATIO))
    for in_band in (band_ids == band_id for band_id in np.unique(band_ids)):
        # An inner product is at most the product of the norms (Cauchy-Schwarz), so low-norm bands can often be pruned.
        norm_bound = norms[in_band].max() * (1 + 1e-9)
        if active_queries := [
            query
            for query in queries
            if query.score_to_beat <= query.length * norm_bound
        ]:
            band = _NormBand(
                ids[in_band], vectors[in_band], active_queries, count, hashing
            )
            for query in active_queries:
                band.search(query, target_recall)
    return pa.table(
        {
            "query_id": np.repeat(
                query_table["id"].to_numpy(), [len(query.ids) for query in queries]
            ),
            "vec_id": np.concatenate([query.ids for query in queries]),
            "score": np.concatenate([query.scores for query in queries]),
        }
    )
