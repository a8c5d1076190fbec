"""Tests for near-duplicate embedding detection, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.llm.inputs import read_rows, reference_connected_components
from wordodds.llm import queries
from wordodds.llm.embeddings import join, near_duplicate_vectors
from wordodds.llm.embeddings.codes import Quantizer
from wordodds.llm.embeddings.tiles import LshSearch
from wordodds.storage.local import create_local_dataframe

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize(
        noise - (noise * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = normalize(np.array([vector for _, vector in rows]))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        ids, ((ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency)))
    )
    return [
        (n, int(count) - 1, roots[n], roots[n] == n)
        for n, count in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimensions):
    rng, errors = np.random.default_rng(0), []
    for seed in range(10):
        quantizer = Quantizer(dimensions, seed)
        left = normalize(rng.standard_normal((300, dimensions)))
        codes, factors = quantizer.encode(
            np.vstack((left, make_vectors_at_cosine(left, 0.9, rng)))
        )
        errors.append(
            quantizer.estimates(
                codes, factors, np.arange(300), np.arange(300, 600)
            ).diagonal()
            - 0.9
        )
        margins = quantizer.margins(*factors.min(axis=1).reshape(2, 300), 0.9)
        assert (np.abs(errors[-1]) < margins).all() and margins.max() < 0.3
    assert abs(np.mean(errors)) < 0.003


def test_lsh_has_high_recall_at_threshold_for_large_table():
    search = LshSearch.sized_for(
        10**7, 0.9, bucket_size=512, miss_probability=1e-4, seed=0
    )
    rng = np.random.default_rng(1)
    left = normalize(rng.standard_normal((3000, 64)))
    assert (
        search.buckets(left) == search.buckets(make_vectors_at_cosine(left, 0.9, rng))
    ).any(axis=1).mean() > 0.998


def test_link_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.standard_normal((120, 32)))
    chain = [base_vectors[0]]
    for _ in range(6):
        chain.append(make_vectors_at_cosine(chain[-1], 0.91, rng))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[1], (130, 1)), 0.95, rng)
    near_threshold = [
        make_vectors_at_cosine(base_vectors[10:40], 0.900001, rng),
        make_vectors_at_cosine(base_vectors[40:70], 0.899999, rng),
    ]
    duplicates = [cluster[:5], np.tile(cluster[0], (70, 1)), 8 * base_vectors[2:4]]
    vectors = np.vstack([base_vectors, chain, cluster, *duplicates, *near_threshold])
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    assert_rows(
        near_duplicate_vectors(
            create_local_dataframe(spark, rows, SCHEMA), block_size=100
        ),
        brute_force_groups(rows),
    )


def test_adjacent_dense_clusters_have_exact_counts_without_intra_cluster_comparisons(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    centre = normalize(rng.standard_normal(32))
    cluster_specs = [
        (centre, 0.995, 600),
        (make_vectors_at_cosine(centre, 0.88, rng), 0.99, 150),
        (centre, 0.96, 20),
        (centre, 0.9, 20),
    ]
    vectors = np.vstack(
        [
            make_vectors_at_cosine(np.tile(centroid, (count, 1)), cosine, rng)
            for centroid, cosine, count in cluster_specs
        ]
    )
    rows = list(
        enumerate(
            np.vstack([vectors, vectors[:10], rng.standard_normal((100, 32))]).tolist()
        )
    )

    replication_factors = []
    original_map_groups = join.map_groups

    def spy_map_groups(assignments_df, *args):
        replication_factors.append(
            assignments_df.selectExpr(
                "count(*) / count(DISTINCT digest, table)"
            ).first()[0]
        )
        return original_map_groups(assignments_df, *args)

    monkeypatch.setattr(join, "map_groups", spy_map_groups)
    assert_rows(
        near_duplicate_vectors(
            create_local_dataframe(spark, rows, SCHEMA), block_size=100
        ),
        brute_force_groups(rows),
    )
    assert max(replication_factors) < 3


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [1.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
        (5, [9.0, 3.0, 3.0, 1.0]),
        (6, [1.0, 0.0, 0.0, 0.0]),
    ]
    df = create_local_dataframe(
        spark,
        [(*row, 0, "old") for row in rows],
        f"{SCHEMA}, digest int, n_links string",
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, 3, *range(100, 112))]
    linked = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert_rows(near_duplicate_vectors(df), singletons + linked)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(create_local_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_job_matches_brute_force(spark, small_tables):
    rows = read_rows(small_tables, "embeddings", "vec_id", "embedding")
    assert_rows(
        queries.group_similar_embeddings(spark, small_tables), brute_force_groups(rows)
    )
