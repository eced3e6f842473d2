"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa

from supplylake.llm import arrays

# A valid embedding is non-null, non-zero and has no null, infinite or NaN components.
VALID_EMBEDDING_CONDITION = """coalesce(
    exists(embedding, component -> component != 0)
    AND forall(embedding, component -> abs(component) < double('Infinity')), false)"""


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row each, zero-padding those shorter than ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[arrays.get_parent_indices(sizes), arrays.concat_ranges(0, sizes)] = values
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
