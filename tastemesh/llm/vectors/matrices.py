"""Embedding validation, matrix conversion and normalization."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tastemesh.llm.common.ragged import RaggedArray


def is_valid_embedding() -> Column:
    """Return a predicate for rows with a non-null ``vec_id`` and a finite, nonzero ``embedding``."""
    return expr("""vec_id IS NOT NULL AND coalesce(
        forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0),
        false)""")


def as_matrix(embeddings: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector.

    Rows are zero-padded to the length of the longest vector or ``min_width``, whichever is larger.
    """
    vectors = RaggedArray.of_lists(embeddings)
    matrix = np.zeros((len(vectors), vectors.lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
