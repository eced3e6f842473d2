"""Tests for approximate nearest neighbour search, checked against brute-force search."""

from dataclasses import replace

import numpy as np
import pytest

from supplylake.llm.neighbours import SearchConfig, find_nearest_neighbours
from supplylake.llm.stable_hashing import HashTables
from tests.compare import assert_rows_equal


def make_clustered_vectors(
    rng: np.random.Generator, num_rows: int, width: int
) -> np.ndarray:
    centroids = rng.standard_normal((num_rows // 40, width))
    return centroids[
        rng.integers(len(centroids), size=num_rows)
    ] + 0.3 * rng.standard_normal((num_rows, width))


@pytest.mark.parametrize("shape", ["even", "clustered with uneven norms"])
def test_recall_is_high_and_scores_are_exact(embeddings, shape):
    rng = np.random.default_rng(10)
    if shape == "even":
        matrix = rng.standard_normal((3000, 32))
    else:
        matrix = make_clustered_vectors(rng, 3000, 32) * rng.uniform(1, 3, (3000, 1))
    matrix = matrix.astype(np.float32).astype(float)
    embeddings_df = embeddings(
        (vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())
    )
    config = SearchConfig(sample_queries=60, cell_rows=700)
    neighbours = (
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 10, config
        )
        .orderBy("query_id", "rank")
        .toArrow()
    )

    exact_scores = matrix[::10] @ matrix.T
    exact_scores[np.arange(300), np.arange(0, 3000, 10)] = -np.inf
    ids, actual_scores = (
        neighbours[column].to_numpy().reshape(300, 10) for column in ("vec_id", "score")
    )
    assert np.allclose(
        actual_scores, np.take_along_axis(exact_scores, ids, 1), rtol=1e-12
    )
    assert (np.diff(actual_scores) < 0).all()
    assert (
        ids[:, :, None] == np.argsort(-exact_scores)[:, None, :10]
    ).sum() / ids.size >= 0.9


def test_ties_among_many_identical_vectors_are_broken_by_smallest_id(embeddings):
    matrix = np.random.default_rng(11).standard_normal((900, 19))
    matrix[300:] = matrix[300] * 5
    embeddings_df = embeddings(
        (vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IN (301, 800)"),
        3,
        SearchConfig(cell_rows=50),
    )
    expected = [
        (301, 1, 300),
        (301, 2, 302),
        (301, 3, 303),
        (800, 1, 300),
        (800, 2, 301),
        (800, 3, 302),
    ]
    assert_rows_equal(neighbours_df.drop("score"), expected)


def test_duplicate_rows_among_identical_vectors_are_ranked_once(embeddings):
    rows = [(vec_id, [2.0, 1.0], 0) for vec_id in (0, 0, 0, 1, 1, *range(2, 200))] + [
        (200, [1.0, 0.0], 0)
    ]
    embeddings_df = embeddings(rows)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 150)"), 2
    )
    assert_rows_equal(
        neighbours_df,
        [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (150, 1, 0, 5.0), (150, 2, 1, 5.0)],
    )


def test_small_table_returns_all_valid_vectors(embeddings):
    vectors = [
        [1.0, 0.0],
        [-2.0],
        [0.0, 1.0],
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
    ]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    embeddings_df = embeddings([*rows, (2, [0.0, 1.0], 0), (None, [9.0], 0)])
    expected = [
        (0, 1, 2, 0.0),
        (0, 2, 1, -2.0),
        (1, 1, 2, 0.0),
        (1, 2, 0, -2.0),
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
    ]
    assert_rows_equal(find_nearest_neighbours(embeddings_df, embeddings_df), expected)


def test_empty_input_returns_no_neighbours(embeddings):
    assert (
        find_nearest_neighbours(embeddings([]), embeddings([(1, [1.0], 0)])).collect()
        == []
    )
    assert (
        find_nearest_neighbours(embeddings([(1, [1.0], 0)]), embeddings([])).collect()
        == []
    )


def test_tuned_hash_tables_achieve_high_recall_with_few_candidates_on_clustered_data():
    matrix = make_clustered_vectors(np.random.default_rng(12), 8000, 32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = np.argsort(-matrix[:100] @ matrix.T)[:, 1:11]
    hash_tables = replace(HashTables.draw(6, 48, 32, 4.0, 1.0, 0), probes=64)
    hash_tables = hash_tables.tuned(
        matrix[:50],
        np.arange(50).repeat(10),
        matrix[ground_truth[:50].ravel()],
        recall=0.97,
    )

    buckets = hash_tables.buckets(matrix)
    probes = hash_tables.probed_buckets(matrix[50:100])
    candidates = np.array(
        [np.isin(buckets, query_probes).any(axis=1) for query_probes in probes]
    )
    assert (
        np.take_along_axis(candidates, ground_truth[50:], 1).mean() >= 0.9
        and candidates.mean() < 0.03
    )
    hits = (buckets[ground_truth[50:]][..., None] == probes[:, None]).sum(
        axis=(0, 1, 2)
    )
    assert (
        hits[0] == hits.max()
        and hits[: len(hits) // 2].sum() > 2 * hits[len(hits) // 2 :].sum()
    )
