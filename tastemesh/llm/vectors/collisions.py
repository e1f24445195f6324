"""Query-aware LSH by collision counting over random projections (Huang et al., 2015)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Sized so that the collision counters for one step fit in the CPU cache.
QUERIES_PER_STEP = 64


@dataclass(frozen=True)
class CollisionTest:
    """Finds similar unit vectors by counting their collisions on random projections.

    Two vectors collide on a projection if one falls within a window centered on the other. Their
    difference along a Gaussian direction is normally distributed, with standard deviation equal to
    their Euclidean distance. The window's half-width is ``window_deviations`` times the distance
    at cosine similarity ``threshold``. A pair's collision count is therefore binomial, and
    ``min_collisions`` is the highest count that a pair at the threshold reaches with probability
    at least ``recall``.
    """

    threshold: float = 0.93
    recall: float = 0.999999
    n_projections: int = 32
    window_deviations: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            -1 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(f"not a valid test: {self}")

    @property
    def half_window(self) -> float:
        return self.window_deviations * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        n = self.n_projections
        p = math.erf(self.window_deviations / math.sqrt(2))
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_probability <= 1 - self.recall for miss_probability in accumulate(pmf)
        )

    def links(
        self, queries: np.ndarray, candidates: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of unit vector pairs that meet ``min_collisions`` and ``threshold``.

        If ``candidates`` is omitted, self-join the queries, comparing each only with later rows.
        """
        is_self_join = candidates is None
        candidates = queries if candidates is None else candidates
        ranks, lows, widths = self._windows(queries, candidates)
        min_collisions = self.min_collisions
        for start in range(0, len(queries), QUERIES_PER_STEP):
            query_slice = slice(start, start + QUERIES_PER_STEP)
            offset = start * is_self_join
            counts = np.zeros(
                (len(queries[query_slice]), len(candidates) - offset), np.uint8
            )
            for rank, low, width in zip(
                ranks[:, offset:], lows[:, query_slice], widths[:, query_slice]
            ):
                # Ranks are unsigned, so a rank below the window wraps around and fails the check.
                counts += (rank - low[:, None] < width[:, None]).view(np.uint8)
            pair_mask = (
                np.triu(counts >= min_collisions, 1)
                if is_self_join
                else counts >= min_collisions
            )
            columns = np.flatnonzero(pair_mask.any(axis=0))
            cosines = queries[query_slice] @ candidates[columns + offset].T
            query_idx, column_idx = np.nonzero(
                pair_mask[:, columns] & (cosines >= self.threshold)
            )
            yield query_idx + start, columns[column_idx] + offset

    def _windows(self, queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
        """Return candidate ranks and each query window's first rank and size, per projection."""
        shape = queries.shape[1], self.n_projections
        directions = np.random.default_rng(self.seed).standard_normal(shape)
        ranks, lows, widths = [], [], []
        for centers, projected in zip(
            (queries @ directions).T, (candidates @ directions).T
        ):
            order = np.argsort(projected)
            low = np.searchsorted(projected[order], centers - self.half_window)
            high = np.searchsorted(
                projected[order], centers + self.half_window, "right"
            )
            ranks.append(np.argsort(order))
            lows.append(low)
            widths.append(high - low)
        rank_dtype = np.min_scalar_type(len(candidates))
        return [np.array(values).astype(rank_dtype) for values in (ranks, lows, widths)]
