import numpy as np
import pytest

from farmtally.llm import jobs, tight_groups
from farmtally.llm.embedding_dedup import find_near_duplicate_vectors
from farmtally.llm.lattice import MINIMAL_VECTORS, LatticeHash, nearest_points
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_embeddings_df,
    sample_rows,
    reference_connected_components,
)


def normalize_vectors(vectors):
    vectors = np.array(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    component_ids = reference_connected_components(adjacency)
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in enumerate(zip(degrees, component_ids))
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(size=(2_000, 8)) * 3
    nearest = nearest_points(points)
    assert (
        MINIMAL_VECTORS.shape == (240, 8)
        and ((MINIMAL_VECTORS**2).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and np.isin(
        (nearest % 1).sum(axis=1), (0, 4)
    ).all()
    # A point is in a Voronoi cell if and only if it satisfies all 240 facet inequalities.
    assert ((points - nearest) @ MINIMAL_VECTORS.T).max() <= 1


@pytest.mark.parametrize(
    ("blocks", "routing_blocks"), [(10, 1), (10_000, 2), (2_000_000, 3)]
)
def test_hash_regions_shrink_with_input_size_without_losing_recall(
    blocks, routing_blocks
):
    rng = np.random.default_rng(5)
    hash_family = LatticeHash.for_blocks(blocks)
    radius = np.sqrt(0.2)
    vectors = normalize_vectors(rng.normal(size=(600, 64)))
    neighbours = rotate_to_cosine(vectors, 0.9, rng)
    is_found = False
    for table in range(hash_family.tables):
        is_found |= (
            hash_family.probes(vectors, radius, table)
            == hash_family.probes(neighbours, radius, table)[:, :1]
        ).any(1)
    region_sizes = np.unique(
        hash_family.regions(vectors, radius, 0), return_counts=True
    )[1]
    assert hash_family.routing_blocks == routing_blocks and is_found.mean() > 0.96
    assert (region_sizes * (region_sizes - 1)).sum() / len(
        vectors
    ) ** 2 < 0.02**routing_blocks


@pytest.mark.parametrize("dimensions", [64, 300])
def test_links_nearly_all_pairs_just_above_threshold_and_none_below(spark, dimensions):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(800, dimensions)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(base_vectors[:500], 0.9001, rng),
            rotate_to_cosine(base_vectors[500:], 0.8999, rng),
        ]
    )
    scaled = (vectors * rng.lognormal(size=(len(vectors), 1))).astype(np.float32)
    link_counts = (
        find_near_duplicate_vectors(make_embeddings_df(spark, enumerate(scaled)))
        .toPandas()
        .sort_values("vec_id")
        .n_links
    )
    assert (
        link_counts.max() == 1
        and link_counts[:500].mean() > 0.95
        and link_counts[500:800].sum() == 0
    )


@pytest.mark.parametrize("sample_rows", [0, 500])
def test_dense_cluster_chain_and_duplicates_match_brute_force(
    spark, monkeypatch, sample_rows
):
    monkeypatch.setattr(tight_groups, "SAMPLE_ROWS", sample_rows)
    rng = np.random.default_rng(3)
    random_vectors = normalize_vectors(rng.normal(size=(500, 64)))
    chain = [random_vectors[1:2]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.94, rng))
    cluster = rotate_to_cosine(np.repeat(random_vectors[:1], 400, axis=0), 0.985, rng)
    vectors = rng.permutation(
        np.vstack(
            [random_vectors, *chain, cluster, cluster[:50], [random_vectors[2]] * 200]
        )
    )
    vectors = vectors.astype(np.float32)
    assert_rows(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors)), block_rows=150
        ),
        brute_force_dedup(vectors),
    )


def test_dense_cluster_link_counts_are_exact_including_links_to_non_members(spark):
    rng = np.random.default_rng(4)
    centre = normalize_vectors(rng.normal(size=(1, 64)))
    centres = np.repeat(
        np.vstack([centre, rotate_to_cosine(centre, 0.91, rng)]), 300, axis=0
    )
    vectors = rotate_to_cosine(
        centres, rng.choice([0.999, 0.99, 0.98, 0.92, 0.88], (600, 1)), rng
    ).astype(np.float32)
    nodes_df = make_embeddings_df(spark, enumerate(vectors)).selectExpr(
        "vec_id AS node", "embedding AS vector", "1L AS copies"
    )

    remaining_df, (internal_links_df, external_links_df) = (
        tight_groups.split_dense_clusters(nodes_df, 0.9, least_rows=100, block_rows=90)
    )
    members = set(range(600)) - {row.node for row in remaining_df.collect()}
    link_counts = dict(
        external_links_df.union(internal_links_df)
        .groupBy("node")
        .sum("partners")
        .collect()
    )
    expected = brute_force_dedup(vectors)
    assert len(members) > 150 and all(
        link_counts[node] == expected[node][1] for node in members
    )


def test_job_matches_brute_force_on_sample(spark, data_root):
    vectors = [vector for _, vector in sorted(sample_rows(data_root, "embeddings"))]
    assert_rows(
        jobs.embedding_duplicates(spark, str(data_root / "sf0.01")),
        brute_force_dedup(vectors),
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_rows = list(
        enumerate([None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1]] * 2, 10)
    )
    valid_rows = [
        (1, [1, 0]),
        (2, [3e38, 0]),
        (2, [3e38, 0]),
        (3, [1e-40, -0.0]),
        (4, [1, 0, 0]),
        (5, [-1, 0]),
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [*valid_rows, *invalid_rows, (None, [1, 0])],
        "vector node table kept n_links",
    )
    expected_linked = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 3, 1, False),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, None, *range(10, 22))
    ]
    assert_rows(
        find_near_duplicate_vectors(embeddings_df),
        expected_linked + expected_singletons,
    )
    assert_rows(find_near_duplicate_vectors(embeddings_df.limit(0)), [])
