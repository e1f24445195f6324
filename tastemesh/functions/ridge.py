"""Batched solver for many small ridge regressions, using partially aggregated normal equations."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

import numpy as np

LARGEST_FLOAT = float(np.finfo(np.float32).max)

# A penalty below this fraction of a system's trace would be lost to rounding, leaving it singular.
MIN_PENALTY_SHARE = 1e-13

# Approximate number of matrix entries solved per batch, regardless of rank.
ENTRIES_PER_STEP = 1 << 21


class GroupContributions(NamedTuple):
    """Contributions keyed by group index: ``values[:, k]`` belongs to the group ``groups[k]``."""

    groups: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(self.groups[indices], self.values.take(indices, axis=1))

    def in_order(self) -> Self:
        return self.take(np.argsort(self.groups, kind="stable"))

    def between(self, low: int, high: int) -> Self:
        """Select the groups in ``[low, high)``, reindexed from 0. Requires sorted ``groups``."""
        group_slice = slice(*self.groups.searchsorted([low, high]))
        return type(self)(self.groups[group_slice] - low, self.values[:, group_slice])


@dataclass(frozen=True)
class Ridge:
    """Finds the ``w`` that minimizes ``sum((target - w . vector)^2) + reg * n * |w|^2``.

    An *observation* is a vector followed by its target. A group's normal *equations* are stored as
    one row of sums over its ``n`` observations: the count, the upper triangle of
    ``vector * vector'``, and ``target * vector``.
    """

    rank: int
    reg: float

    @property
    def reach(self) -> float:
        """Maximum dot product of two stored vectors. Targets are clipped to this magnitude."""
        return self.rank * LARGEST_FLOAT**2

    @property
    def width(self) -> int:
        """Number of values in one row of normal equations."""
        return (self.rank + 1) * (self.rank + 2) // 2

    @property
    def most_unsummed(self) -> int:
        """Maximum number of raw observations, with ids, that fit in the size of their equations."""
        return (self.width + 1) // (self.rank + 2)

    def equations(self, observations: GroupContributions, n_groups: int) -> np.ndarray:
        """Build one row of normal equations per group. Observations need not be sorted."""
        *features, targets = observations.values
        targets = targets.clip(-self.reach, self.reach)
        operands = [
            (features[i], features[j]) for i, j in zip(*np.triu_indices(self.rank))
        ]
        operands += [(feature, targets) for feature in features]
        terms = chain(
            [np.ones_like(targets)], (left * right for left, right in operands)
        )
        return _sum_by_group(observations.groups, terms, n_groups)

    def fit(
        self,
        n_groups: int,
        observations: GroupContributions,
        partial_sums: GroupContributions | None = None,
    ) -> np.ndarray:
        """Fit every group, returning one row per group with its ``n`` followed by its ``w``.

        A group may have both raw observations and partially aggregated equations; both inputs must
        be sorted by group. Groups are solved in batches, so memory grows linearly rather than
        quadratically with the rank.
        """
        fitted = np.empty((n_groups, 1 + self.rank))
        batch_size = ENTRIES_PER_STEP // self.rank**2 + 1
        for low in range(0, n_groups, batch_size):
            high = min(low + batch_size, n_groups)
            equations = self.equations(observations.between(low, high), high - low)
            if partial_sums is not None:
                equations += _sum_by_group(*partial_sums.between(low, high), high - low)
            fitted[low:high, 0], fitted[low:high, 1:] = equations[:, 0], self.solve(
                equations
            )
        return fitted

    def solve(self, equations: np.ndarray) -> np.ndarray:
        """Solve each row of normal equations for ``w``, clipped to the finite float32 range."""
        rows, columns = np.triu_indices(self.rank)
        systems = np.empty((len(equations), self.rank, self.rank))
        systems[:, rows, columns] = systems[:, columns, rows] = equations[
            :, 1 : -self.rank
        ]
        min_penalties = MIN_PENALTY_SHARE * np.linalg.trace(systems)
        penalties = np.maximum(self.reg * equations[:, 0], min_penalties)
        systems += penalties[:, None, None] * np.eye(self.rank)
        solutions = np.linalg.solve(systems, equations[:, -self.rank :, None])
        return solutions[:, :, 0].clip(-LARGEST_FLOAT, LARGEST_FLOAT)


def _sum_by_group(
    groups: np.ndarray, terms: Iterable[np.ndarray], n_groups: int
) -> np.ndarray:
    return np.array(
        [np.bincount(groups, term, n_groups) for term in terms], np.float64
    ).T
