"""Compute exact intersection sizes between the sets in a cell without comparing them pair by pair."""

import numpy as np

from tastemesh.llm.common.ragged import RaggedArray, split_by_weight

# Approximate per-pair speedup of matrix multiplication over incrementing individual counts.
PRODUCT_SPEEDUP = 256

ENTRIES_PER_STEP = 1 << 21


def overlap_matrix(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Elements shared by many pairs, such as boilerplate, are counted by matrix multiplication.
    The rest are counted through an inverted index, which visits only the pairs that share them.
    """
    distinct, element_ids = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left, right = map(
        RaggedArray,
        np.split(element_ids, [len(left.values)]),
        (left.offsets, right.offsets),
    )
    n_left, n_right = (
        np.bincount(side.values, minlength=len(distinct)) for side in (left, right)
    )
    is_common = PRODUCT_SPEEDUP * n_left * n_right > len(left) * len(right)
    overlaps = np.zeros((len(left), len(right)), np.int32)

    columns = is_common * is_common.cumsum() - 1
    n_common = is_common.sum()
    width = ENTRIES_PER_STEP // max(len(left), len(right), 1) + 1
    for offset in range(0, n_common, width):
        chunk_args = columns - offset, min(width, n_common - offset)
        overlaps += (
            _incidence_matrix(left, *chunk_args)
            @ _incidence_matrix(right, *chunk_args).T
        ).astype(np.int32)

    inverted_index = RaggedArray.of_lengths(
        right.rows[np.argsort(right.values)], n_right
    )
    rare = left.where(~is_common[left.values])
    for chunk in split_by_weight(n_right[rare.values], ENTRIES_PER_STEP):
        postings = inverted_index.take(rare.values[chunk])
        pair_indices = postings.spread(rare.rows[chunk]) * len(right) + postings.values
        np.add.at(overlaps.ravel(), pair_indices, np.int32(1))
    return overlaps


def _incidence_matrix(sets: RaggedArray, columns: np.ndarray, width: int) -> np.ndarray:
    """Build a binary matrix with one row per set, skipping columns outside ``[0, width)``."""
    matrix = np.zeros((len(sets), width), np.float32)
    column_indices = columns[sets.values]
    in_bounds = (column_indices >= 0) & (column_indices < width)
    matrix[sets.rows[in_bounds], column_indices[in_bounds]] = 1
    return matrix
