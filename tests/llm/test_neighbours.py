import numpy as np
import pytest

from farmtally.llm import jobs
from farmtally.llm.multiprobe import LshConfig, HashTables, ProbeSequence, perturbations
from farmtally.llm.neighbours import find_nearest_neighbours
from tests.comparing import assert_rows
from tests.llm.corpus import make_embeddings_df, sample_rows


def compute_recall(neighbours, vectors, query_ids, k=20):
    """Compute recall@k against brute force, asserting exact scores and order. Vector ids must be their indices."""
    vectors, hits = np.array(vectors, np.float64), 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-scores, kind="stable")[:k].tolist())
        )
    return hits / k / len(query_ids)


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 32))[np.arange(count) % 60] + 0.3 * rng.normal(
        size=(count, 32)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_perturbations_start_with_nearest_boundaries_and_never_cross_both_slot_boundaries():
    boundary_masks = perturbations(hashes=3, count=100)
    assert (
        len(np.unique(boundary_masks, axis=0)) == 3**3
        and not (boundary_masks & boundary_masks[:, ::-1]).any()
    )
    assert [np.flatnonzero(mask).tolist() for mask in boundary_masks[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]


def test_probing_achieves_estimated_recall_with_few_candidates():
    points = make_clustered_vectors(6_000)
    candidate_rates = []
    neighbour_hits = []
    tables = HashTables(points, 0.4, LshConfig())
    for query in points[:40]:
        probes = ProbeSequence(tables, query, 0.4)
        distances = np.linalg.norm(points - query, axis=1)
        is_candidate = np.isin(
            np.arange(len(points)), probes.visit(probes.visits_needed(0.4, success=0.8))
        )
        candidate_rates.append(is_candidate.mean())
        neighbour_hits += is_candidate[np.abs(distances - 0.4) < 0.03].tolist()
    assert (
        np.mean(neighbour_hits) == pytest.approx(0.8, abs=0.06)
        and np.mean(candidate_rates) < 0.03
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_has_high_recall_on_sample(spark, data_root, scale):
    vectors = [
        vector for _, vector in sorted(sample_rows(data_root, "embeddings", scale))
    ]
    neighbours = jobs.embedding_neighbours(spark, str(data_root / scale)).collect()
    assert (
        len(neighbours) == len(vectors)
        and compute_recall(neighbours, vectors, range(0, len(vectors), 20)) >= 0.93
    )


def test_recall_stays_high_across_shards_with_duplicates_and_skewed_norms(spark):
    vectors = (
        make_clustered_vectors(3_000)
        * np.random.default_rng(2).lognormal(size=(3_000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    neighbours = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 50 = 0"),
        embeddings_df,
        shard_rows=700,
        query_rows=25,
    ).collect()
    assert compute_recall(neighbours, vectors, range(0, 3_000, 50)) >= 0.93


def test_falls_back_to_full_scan_when_probes_are_exhausted(spark):
    vectors = make_clustered_vectors(500).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    neighbours = find_nearest_neighbours(
        embeddings_df.filter("vec_id < 5"),
        embeddings_df,
        hashing=LshConfig(tables=1, probes=2),
    ).collect()
    assert compute_recall(neighbours, vectors, range(5)) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [-np.inf, 1]]
    valid_vector_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (4, [1, 0, 0]),
        (None, [9, 9]),
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [*valid_vector_rows, *enumerate(invalid_vectors, 10)],
        "id vector score rank query_id is_member",
    )
    queries_df = embeddings_df.filter("vec_id NOT IN (1, 2, 3) OR vec_id IS NULL")
    assert_rows(
        find_nearest_neighbours(queries_df.union(queries_df), embeddings_df),
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)],
    )
    assert_rows(
        find_nearest_neighbours(embeddings_df, embeddings_df.limit(0)).union(
            find_nearest_neighbours(embeddings_df.limit(0), embeddings_df)
        ),
        [],
    )
