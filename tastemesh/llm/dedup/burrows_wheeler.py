"""Find identical fixed-length windows in a byte block using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed by breadth-first backward search (Beller, Gog,
Ohlebusch and Schnattinger, 2013). LCP values are found in increasing order, so the search can stop
at the window length: adjacent suffixes not distinguished by then start with the same window.
The block is treated as cyclic, so no byte value has to be reserved as a sentinel.
"""

import numpy as np

from tastemesh.llm.common.ragged import (
    RaggedArray,
    lengths_to_offsets,
    run_starts,
    spans,
)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorted on at least ``depth`` bytes."""
    index_bits = len(text).bit_length()
    keys = np.zeros(len(text), np.uint64)
    prefix_length = (64 - index_bits) // 8
    for offset in range(prefix_length):
        keys = keys << 8 | np.roll(text, -offset)
    order, sorted_keys = _sort_with_indices(keys, index_bits)
    while prefix_length < depth:
        ranks = np.empty(len(text), np.uint32)
        ranks[order] = np.cumsum(run_starts(sorted_keys), dtype=np.uint32)
        order, sorted_keys = _sort_with_indices(
            ranks.astype(np.uint64) << index_bits | np.roll(ranks, -prefix_length),
            index_bits,
        )
        prefix_length *= 2
    return order


def _sort_with_indices(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys.

    ``sort`` is much faster than ``argsort``, so indices are packed into the low bits if they fit.
    """
    if keys.max() >> (64 - index_bits):
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & (1 << index_bits) - 1, packed >> index_bits


class BackwardSearch:
    """Vectorized backward search over a run-length encoded BWT.

    An interval is the range of sorted suffixes that start with a given string.
    """

    def __init__(self, bwt: np.ndarray) -> None:
        is_run_start = run_starts(bwt)
        self.run_at = np.cumsum(is_run_start) - 1
        self.bounds = np.append(np.flatnonzero(is_run_start), len(bwt))
        symbols = bwt[is_run_start]
        symbol_order = np.argsort(symbols, kind="stable")

        self.shifts = np.empty(len(symbols), np.int64)
        self.shifts[symbol_order] = lengths_to_offsets(
            np.diff(self.bounds)[symbol_order]
        )[:-1]
        self.shifts -= self.bounds[:-1]

        repeat_indices = np.flatnonzero(~run_starts(symbols[symbol_order]))
        self.previous_alike = np.full(len(symbols), -1)
        self.previous_alike[symbol_order[repeat_indices]] = symbol_order[
            repeat_indices - 1
        ]
        self.next_alike = np.full(len(symbols), len(symbols))
        self.next_alike[symbol_order[repeat_indices - 1]] = symbol_order[repeat_indices]

    def extend(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-byte left extensions of the given disjoint intervals.

        A byte's first run in an interval gives the new start, and its last run the new stop.
        """
        first_run = self.run_at[starts]
        last_run = self.run_at[stops - 1]
        runs = RaggedArray.of_lengths(
            spans(first_run, last_run - first_run + 1), last_run - first_run + 1
        )
        first_occurrences = np.flatnonzero(
            self.previous_alike[runs.values] < runs.spread(first_run)
        )
        last_occurrences = np.flatnonzero(
            self.next_alike[runs.values] > runs.spread(last_run)
        )
        start_runs = runs.values[first_occurrences]
        stop_runs = runs.values[last_occurrences]
        clipped_starts = np.maximum(
            self.bounds[start_runs], starts[runs.rows[first_occurrences]]
        )
        clipped_stops = np.minimum(
            self.bounds[stop_runs + 1], stops[runs.rows[last_occurrences]]
        )
        return np.sort(clipped_starts + self.shifts[start_runs]), np.sort(
            clipped_stops + self.shifts[stop_runs]
        )


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_length``.

    The first entry is -1. Intervals that end at a known boundary cannot produce a new one, so
    they are pruned.
    """
    search = BackwardSearch(bwt)
    lcp = np.full(len(bwt) + 1, max_length, np.int32)
    lcp[[0, -1]] = -1
    starts = np.array([0])
    stops = np.array([len(bwt)])
    for length in range(max_length):
        starts, stops = search.extend(starts, stops)
        is_new = lcp[stops] == max_length
        starts, stops = starts[is_new], stops[is_new]
        lcp[stops] = length
    return lcp[:-1]


def min_over_equal_windows(
    text: np.ndarray, values: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, return the minimum value over all positions that start the same window."""
    order = suffix_array(text, window_size)
    boundaries = np.flatnonzero(
        compute_lcp_array(text[order - 1], window_size) < window_size
    )
    groups = RaggedArray(values[order], np.append(boundaries, len(text)))
    min_values = np.empty_like(values)
    min_values[order] = groups.spread(np.minimum.reduceat(groups.values, boundaries))
    return min_values
