"""The array arithmetic that ``plans.nearest`` runs inside its tasks.

Vector space is cut into cells by a balanced binary tree. Level ``d`` of the tree is held in arrays
of length ``2**d``, in which node ``n`` has the children ``2n`` and ``2n + 1`` on the next level.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Equal vectors are moved apart by up to this much when they are placed, so that a large group of
# copies is divided among cells like any other vectors.
JITTER = 1e-7

# Length counts as a further axis, stretched by this factor. Short vectors rarely have the highest
# dot product, so cells that hold nothing else are rarely visited.
LENGTH_WEIGHT = 5


class Split(NamedTuple):
    """For each node of a level: vectors above ``value`` on ``axis`` go to its second child."""

    axis: np.ndarray
    value: np.ndarray


class Boxes(NamedTuple):
    """For each node of a level: the corners of the box around its vectors, and their top length."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """An Arrow column of vectors as one matrix row each."""
    flat = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n_dims)


def explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of each entry in an Arrow column of lists."""
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def positions(vectors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The vectors and their lengths, each shifted by a tiny amount that its hash decides."""
    lengths = LENGTH_WEIGHT * np.linalg.norm(vectors, axis=1)
    return np.column_stack([vectors, lengths]) + (JITTER * hashes / 2.0**63)[:, None]


def fit_splits(sample: np.ndarray, depth: int) -> list[Split]:
    """Halve the sample ``depth`` times, each part at the median of its widest axis."""
    splits, parts = [], [sample]
    for _ in range(depth):
        axes = [int(part.std(axis=0).argmax()) if len(part) else 0 for part in parts]
        values = [
            np.median(part[:, axis]) if len(part) else 0.0
            for part, axis in zip(parts, axes)
        ]
        splits.append(Split(np.array(axes), np.array(values)))
        above = [
            part[:, axis] > value for part, axis, value in zip(parts, axes, values)
        ]
        parts = [
            half
            for part, mask in zip(parts, above)
            for half in (part[~mask], part[mask])
        ]
    return splits


def assign_cells(vectors: np.ndarray, splits: list[Split]) -> np.ndarray:
    """The cell in which each vector lies."""
    node = np.zeros(len(vectors), np.int32)
    for split in splits:
        node = 2 * node + (
            vectors[np.arange(len(vectors)), split.axis[node]] > split.value[node]
        )
    return node


def compute_bounding_boxes(cells: Boxes) -> list[Boxes]:
    """The boxes of every level, from the root down to the cells. An empty node holds NaN."""
    levels = [cells]
    while len(levels[0].length) > 1:
        widen = zip((np.fmin, np.fmax, np.fmax), levels[0])
        levels.insert(
            0, Boxes(*(merge(part[::2], part[1::2]) for merge, part in widen))
        )
    return levels


def find_candidate_cells(
    queries: np.ndarray, floors: np.ndarray, levels: list[Boxes]
) -> tuple[np.ndarray, np.ndarray]:
    """The ``(query row, cell)`` pairs in which a dot product above the query's floor is possible.

    Two bounds prune the descent: the best corner of a node's box, and, since
    ``2 p.v = |p|^2 + |v|^2 - |p - v|^2``, the box's distance from the query scaled to its length.
    The pairs are ordered by row, and then from the highest bound down. A higher floor only cuts
    off the end of a row's list.
    """
    norms = np.linalg.norm(queries, axis=1)
    directions = queries / np.where(norms > 0, norms, 1)[:, None]
    row, node = np.arange(len(queries)), np.zeros(len(queries), np.int32)
    bound = np.full(len(queries), np.inf)
    for depth, level in enumerate(levels):
        if depth:
            row, bound = np.tile(row, 2), np.tile(bound, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
        direction, (low, high, length) = directions[row], (part[node] for part in level)
        by_corner = np.maximum(direction * low, direction * high).sum(axis=1)
        tip = direction * length[:, None]
        gap = np.square(tip - np.clip(tip, low, high)).sum(axis=1)
        by_distance = length - gap / np.where(length > 0, 2 * length, 1)
        bound = np.minimum(bound, norms[row] * np.minimum(by_corner, by_distance))
        keep = bound > floors[row]
        row, node, bound = row[keep], node[keep], bound[keep]
    order = np.lexsort((node, -bound, row))
    return row[order], node[order]


def iter_score_blocks(
    rows: np.ndarray, visited: np.ndarray, homes: np.ndarray, most_scores: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each visited cell, some of its visitors' rows at a time, with its targets' columns."""
    for cell in np.unique(visited):
        visitors = rows[visited == cell]
        columns = np.flatnonzero(homes == cell)
        step = max(most_scores // max(len(columns), 1), 1)
        for start in range(0, len(visitors), step):
            yield visitors[start : start + step], columns


def top_k_per_block(
    queries: np.ndarray,
    floors: np.ndarray,
    targets: np.ndarray,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    barred: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``best_columns`` of all ``visited_blocks``, apart from the barred rows and columns."""
    found_rows, found_columns = [], []
    for rows, columns in blocks:
        scores = queries[rows] @ targets[columns].T
        here = np.isin(barred[0], rows) & np.isin(barred[1], columns)
        scores[
            rows.searchsorted(barred[0][here]), columns.searchsorted(barred[1][here])
        ] = -np.inf
        row, column = top_k_columns(scores, floors[rows], k)
        found_rows.append(rows[row])
        found_columns.append(columns[column])
    return np.concatenate(found_rows), np.concatenate(found_columns)


def top_k_columns(
    scores: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of each row's ``k`` highest scores above its floor, ties by lower column."""
    wanted = scores > floors[:, None]
    crowded = np.flatnonzero(np.count_nonzero(wanted, axis=1) > k)
    if len(crowded):
        contested = scores[crowded]
        wanted[crowded] = contested >= np.partition(contested, -k, axis=1)[:, [-k]]
    row, column = np.nonzero(wanted)
    column = column[np.lexsort((column, -scores[row, column], row))]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]
