"""Test nearest-neighbour search against a brute-force NumPy search. All vectors are synthetic."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedsync.llm import queries
from feedsync.llm.neighbours import find_exact_neighbours, find_nearest_neighbours
from feedsync.llm.stable_hashing import HashIndex, generate_perturbations, tune_index
from tests.compare import assert_same_rows
from tests.llm.corpus import sample


def make_vectors(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def brute_force_neighbours(
    matrix: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(matrix), query_stride):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def compute_recall(
    neighbours_df, matrix: np.ndarray, query_stride: int, k: int
) -> float:
    """Return recall@k after asserting that each query has the right row count, order and scores."""
    rows = sorted(neighbours_df.collect())
    expected = brute_force_neighbours(matrix, query_stride, k)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert np.allclose(
        [row.score - matrix[row.query_id] @ matrix[row.vec_id] for row in rows], 0
    )
    return len({row[::2] for row in rows} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count: int, cluster_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((count // 30, 24))
    points = rng.normal(centres[rng.integers(0, len(centres), count)], cluster_std)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_generates_all_valid_perturbations_ordered_by_expected_distance():
    boundary_distances = np.sort(np.random.default_rng(0).random((200_000, 3)) / 2)
    expected = (
        np.hstack([boundary_distances, 1 - boundary_distances[:, ::-1]]) ** 2
    ).mean(axis=0)
    perturbations = generate_perturbations(3, 100)
    assert len({tuple(boundaries) for boundaries in perturbations}) == 3**3
    assert all(
        expected[a].sum() <= expected[b].sum() + 0.005
        for a, b in itertools.pairwise(perturbations)
    )


def test_tuned_index_scans_small_fraction_of_clustered_vectors():
    matrix = make_clustered_vectors(6000, 0.1)
    query_vectors = matrix[:50]
    neighbours = [matrix[np.argsort(-matrix @ query)[1:11]] for query in query_vectors]
    index = tune_index(
        HashIndex(24, 1.0, n_tables=8),
        query_vectors,
        neighbours,
        matrix[-200:],
        10**6,
        0.95,
    )
    buckets = index.buckets(matrix)
    scan_fractions = [
        (buckets == probes).any(axis=(1, 2)).mean()
        for probes in index.probes(query_vectors)
    ]
    assert index.measured_recall >= 0.95 and np.mean(scan_fractions) < 0.05


def test_tuning_skips_hash_tables_with_marginal_savings():
    matrix = np.random.default_rng(0).standard_normal((6000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = [matrix[np.argsort(-matrix @ query)[1:11]] for query in matrix[:200]]
    full_index = HashIndex(64, 1.0, n_tables=8)
    index = tune_index(
        full_index, matrix[:100], neighbours[:100], matrix[-200:], 10**9, 0.95
    )
    held_out = zip(index.probes(matrix[100:200]), neighbours[100:])
    hits = [
        (index.buckets(vectors) == probes).any(axis=(1, 2))
        for probes, vectors in held_out
    ]
    assert index.n_tables == 2 and np.mean(hits) >= 0.9


@pytest.mark.parametrize("longest", [1, 5, 1000])
def test_recall_with_varying_norms_and_duplicate_vectors(spark, longest):
    matrix = make_clustered_vectors(1500, 0.5) * np.random.default_rng(1).uniform(
        1, min(longest, 5), (1500, 1)
    )
    matrix[::3], matrix[1] = matrix[0], matrix[1] * longest
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter(col("vec_id") % 5 == 0)
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, 10, tuning_queries=60, cell_size=200
    )
    assert compute_recall(neighbours_df, matrix, 5, 10) >= 0.9


def test_exact_search_breaks_ties_by_id(spark):
    matrix = np.random.default_rng(0).integers(1, 4, (300, 3)) / 10
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    neighbours_df = find_exact_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % 20 == 0), 25
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(matrix, 20, 25)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, -2.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
    ]
    vectors_df = make_vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert_same_rows(
        neighbours_df,
        [
            (0, 1, 1, 3),
            (0, 2, 3, 3),
            (0, 3, 2, -5),
            (3, 1, 0, 3),
            (3, 2, 1, 3),
            (3, 3, 2, -3),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_vectors(spark, rows).withColumns(
        dict.fromkeys(["id", "score", "rank"], lit(1))
    )
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = sample(sample_dir, "embeddings").sort_values("vec_id")
    matrix = np.stack(embeddings.embedding).astype(float)
    assert (
        compute_recall(queries.embedding_neighbours(spark, sample_dir), matrix, 20, 20)
        >= 0.9
    )
