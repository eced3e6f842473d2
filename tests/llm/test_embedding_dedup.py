"""Tests for the embedding range join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from supplylake.llm.embedding_dedup import find_near_duplicate_vectors
from tests.compare import assert_rows_equal
from tests.llm.classes import brute_force_components


@pytest.mark.parametrize(
    ("width", "cell_rows", "max_pivots"), [(3, 10, 64), (6, 25, 3), (48, 2048, 2048)]
)
def test_finds_all_pairs_across_cell_boundaries(
    embeddings, width, cell_rows, max_pivots
):
    rng = np.random.default_rng(9)
    matrix = rng.standard_normal((450, width))
    matrix[:150] = matrix[0] + 0.28 * rng.standard_normal((150, width))
    matrix = (matrix * rng.uniform(0.1, 9, (450, 1))).astype(np.float32)
    matrix[400:] = matrix[rng.integers(0, 5, 50)]
    labels = rng.integers(0, 2, 450)
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    expected = brute_force_components(
        range(450), lambda left, right: adjacency[left, right]
    )

    embeddings_df = embeddings(zip(range(450), matrix.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(embeddings_df, 0.93, cell_rows, max_pivots)
    assert_rows_equal(
        result_df,
        [
            (vec_id, degree, root, vec_id == root)
            for vec_id, (degree, root) in expected.items()
        ],
    )


def test_invalid_rows_have_no_matches(embeddings):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    invalid_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(20, [1.0], None), (21, [1.0], None)]
    matching_rows = [
        (30, [1.0, 0.0], 1),
        (31, [3e38], 1),
        (31, [3e38], 1),
        (32, [1e-40, 0.0, 0.0], 1),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            embeddings([*invalid_rows, *matching_rows, (None, [1.0, 0.0], 1)])
        ),
        [
            (vec_id, 0, vec_id, True)
            for vec_id in (None, *(row[0] for row in invalid_rows))
        ]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in matching_rows],
    )


def test_empty_input_returns_no_components(embeddings):
    assert find_near_duplicate_vectors(embeddings([])).collect() == []
