"""One-permutation MinHash (Li et al., 2012) with optimal densification (Shrivastava, 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.words import GOLDEN_GAMMA, mix64

EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Banding:
    """LSH banding over a signature of ``bands * rows_per_band`` bins, using one hash per element.

    The default false negative rate is about 1 in 200,000 at a similarity of 0.8, and lower above it.
    """

    bands: int = 40
    rows_per_band: int = 6

    @property
    def n_bins(self) -> int:
        return self.bands * self.rows_per_band

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return the minimum hash per set and bin, filling each empty bin from a donor bin."""
        bins = ((sets.values >> 32) * np.uint64(self.n_bins) >> 32).view(np.int64)
        minima = np.full((len(sets), self.n_bins), EMPTY_BIN)
        np.minimum.at(minima.ravel(), sets.rows * self.n_bins + bins, sets.values)

        dense = minima.copy()
        rows, bins = np.nonzero((minima == EMPTY_BIN) & (sets.lengths > 0)[:, None])
        for donors in self._donors:
            if not len(rows):
                break
            dense[rows, bins] = fill_values = minima[rows, donors[bins]]
            rows = rows[fill_values == EMPTY_BIN]
            bins = bins[fill_values == EMPTY_BIN]
        return dense

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket key per set and band, salted so that bands do not share buckets."""
        salted = (
            self.signatures(sets)
            + np.arange(self.n_bins, dtype=np.uint64) * GOLDEN_GAMMA
        )
        keys = mix64(salted).reshape(-1, self.rows_per_band).sum(axis=1)
        return RaggedArray(keys.view(np.int64), np.arange(len(sets) + 1) * self.bands)

    @cached_property
    def _donors(self) -> np.ndarray:
        """Donor bins indexed by attempt and empty bin. Each bin has its own random probe order."""
        random_keys = mix64(
            np.arange(1, self.n_bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return np.argsort(random_keys.reshape(self.n_bins, self.n_bins), axis=0)
