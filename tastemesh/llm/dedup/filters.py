"""Candidate filters for a Jaccard similarity join. They never prune a pair that meets the threshold.

Implements the length, prefix and positional filters (Xiao et al., 2008) and the bitmap filter
(Sandes et al., 2020): each element flips one bit of its set's sketch, so the Hamming distance
between two sketches is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tastemesh.llm.common.batches import Columns
from tastemesh.llm.common.ragged import (
    RaggedArray,
    lengths_to_offsets,
    split_by_weight,
    spans,
)
from tastemesh.llm.common.words import mix64

# Number of 64-bit sketch words compared per batch.
WORDS_PER_STEP = 1 << 19

SUMMARY_SCHEMA = "size int, digest_a long, digest_b long, sketch binary"
DIGEST = ["digest_a", "digest_b"]


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold stored as a fraction to avoid floating-point rounding in comparisons."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> Self:
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {similarity}"
            )
        return cls(fraction.numerator, fraction.denominator)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.shared // self.total)

    def largest_partner(
        self, size: np.ndarray, position: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the maximum size of a match that lacks the set's first ``position`` elements."""
        return (size - position) * (self.shared + self.total) // self.shared - size

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length within which similar sets, sorted the same way, must overlap."""
        return np.minimum(size - self.smallest_partner(size) + 1, size)

    def most_differences(self, size_sum: np.ndarray) -> np.ndarray:
        return size_sum * (self.total - self.shared) // (self.total + self.shared)

    def is_reached(
        self, n_shared: int | Column, size_sum: int | Column
    ) -> bool | Column:
        """Check whether the exact Jaccard similarity meets the threshold."""
        return n_shared * (self.shared + self.total) >= size_sum * self.shared


def summarize_sets(sets: RaggedArray, bits_per_element: int, max_words: int) -> Columns:
    """Compute the size, 128-bit digest and bitmap sketch of each row of distinct 64-bit hashes."""
    target_words = np.clip(sets.lengths * bits_per_element / 64, 1, max_words)
    n_words = 1 << np.ceil(np.log2(target_words)).astype(np.int64)
    offsets = lengths_to_offsets(n_words)
    bit_indices = sets.values.view(np.int64) & sets.spread(64 * n_words - 1)
    bit_indices += sets.spread(64 * offsets[:-1])
    flip_counts = np.zeros(64 * offsets[-1], np.uint8)
    np.add.at(flip_counts, bit_indices, np.uint8(1))
    return {
        "size": sets.lengths,
        "digest_a": sets.sum(sets.values).view(np.int64),
        "digest_b": sets.sum(mix64(sets.values)).view(np.int64),
        "sketch": RaggedArray(
            np.packbits(flip_counts & 1).view(np.uint64), offsets
        ).to_binary(),
    }


@dataclass(frozen=True)
class SetSummaries:
    """Set summaries for a batch of complete cells. Entries are only paired within a cell."""

    threshold: JaccardThreshold
    cells: np.ndarray
    sizes: np.ndarray
    reach: np.ndarray
    sketches: RaggedArray

    @classmethod
    def of(
        cls,
        batch: pa.RecordBatch,
        threshold: JaccardThreshold,
        position: np.ndarray | int = 0,
    ) -> Self:
        """Read ``cell``, ``size`` and ``sketch``. Pass ``position`` to enable the positional filter."""
        cells = batch["cell"].dictionary_encode().indices.to_numpy().astype(np.int64)
        sizes = batch["size"].to_numpy().astype(np.int64)
        max_match_sizes = np.minimum(
            threshold.largest_partner(sizes, position), 0xFFFFFFFF
        )
        sketches = RaggedArray.of_binary(batch["sketch"], np.uint64)
        return cls(threshold, cells, sizes, max_match_sizes, sketches)

    def candidates(
        self,
        is_probe: np.ndarray | bool,
        is_member: np.ndarray | bool,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield probe indices, member indices and sketch distances for pairs that pass all filters.

        Entries are sorted by cell and size, so the members within a probe's size bounds form a
        contiguous range. Pairs are yielded in batches of bounded size.
        """
        keys = self.cells << 32 | self.sizes
        order = np.argsort(keys)
        probes, members = (
            order[np.broadcast_to(mask, len(order))[order]]
            for mask in (is_probe, is_member)
        )
        keys = keys[members]
        cells = self.cells[probes] << 32
        starts = np.searchsorted(
            keys, cells | self.threshold.smallest_partner(self.sizes[probes])
        )
        counts = np.maximum(
            np.searchsorted(keys, cells | self.reach[probes], "right") - starts, 0
        )
        max_probe_sizes = self.reach[members]
        for chunk in split_by_weight(
            counts * self.sketches.lengths[probes], WORDS_PER_STEP
        ):
            probe = np.repeat(probes[chunk], counts[chunk])
            slots = spans(starts[chunk], counts[chunk])
            within_size = np.flatnonzero(self.sizes[probe] <= max_probe_sizes[slots])
            probe = probe[within_size]
            member = members[slots[within_size]]
            selected = np.flatnonzero(pair_filter(probe, member))
            probe, member = probe[selected], member[selected]
            distance = self._distances(probe, member)
            max_distance = self.threshold.most_differences(
                self.sizes[probe] + self.sizes[member]
            )
            within_distance = np.flatnonzero(distance <= max_distance)
            yield probe[within_distance], member[within_distance], distance[
                within_distance
            ]

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute Hamming distances, XOR-folding the wider sketch of each pair to the narrower width."""
        widths = self.sketches.lengths
        width_keys = widths[left] << 32 | widths[right]
        distances = np.empty(len(left), np.int64)
        for width_key in np.unique(width_keys):
            pairs = np.flatnonzero(width_keys == width_key)
            width = min(width_key >> 32, width_key & 0xFFFFFFFF)
            diff_bits = self._folded(left[pairs], width) ^ self._folded(
                right[pairs], width
            )
            distances[pairs] = np.bitwise_count(diff_bits).sum(axis=0)
        return distances

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold equal-width sketches into a matrix with ``width`` rows and one column per sketch."""
        word_indices = np.arange(self.sketches.lengths[rows[0]]).reshape(-1, width, 1)
        return np.bitwise_xor.reduce(
            self.sketches.values[self.sketches.offsets[rows] + word_indices]
        )
