"""Vectorized union-find for reducing the edges found by a task to a spanning forest."""

from collections.abc import Iterable

import numpy as np

from tastemesh.llm.common.batches import Columns

LINK_SCHEMA = "id_a long, id_b long"


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components joined by each edge and map every node to its component's lowest index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def spanning_links(
    ids: np.ndarray, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Columns:
    """Reduce ``edges`` to at most one edge per id while preserving connectivity.

    Input edges are given as indices into ``ids``.
    """
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    for left, right in edges:
        roots = union_groups(roots, nodes[left], nodes[right])
    non_roots = np.flatnonzero(roots != np.arange(len(unique_ids)))
    return {"id_a": unique_ids[roots[non_roots]], "id_b": unique_ids[non_roots]}
