"""Approximate corpus word frequencies in a fixed-size hash table."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemesh.llm.common.batches import Columns, to_numpy_arrays, map_partitions
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.words import split_words

# Words are bucketed by their leading hash bits. Each stripe of slots is aggregated independently.
SLOT_BITS = 22
N_STRIPES = 1024
STRIPE_SIZE = (1 << SLOT_BITS) // N_STRIPES

# Counts are quantized to one-byte log-scale levels, with this many levels per doubling.
LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class WordFrequencySketch:
    """Log-scale upper bounds on word counts.

    A word occurs at most ``2 ** (level / LEVELS_PER_DOUBLING)`` times, so at most once at level 0.
    Words that hash to the same slot are counted together. The table always takes 4 MiB.
    """

    table: np.ndarray

    @classmethod
    def count(cls, documents: DataFrame) -> Self:
        """Build the sketch from all words in the ``text`` column."""
        partial_counts = map_partitions(
            documents.select("text"), _count_words, "stripe int, counts binary"
        )
        stripe_levels = map_partitions(
            partial_counts.repartition("stripe"), _sum, "stripe int, levels binary"
        )
        table = np.zeros((N_STRIPES, STRIPE_SIZE), np.uint8)
        for stripe, levels in stripe_levels.collect():
            table[stripe] = np.frombuffer(levels, np.uint8)
        return cls(table.ravel())

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        return self.table[_slots(hashes)]

    def rarest_first(self, words: RaggedArray) -> RaggedArray:
        """Deduplicate each row's words and sort them globally by frequency level, then hash."""
        encoded = pa.array(words.values).dictionary_encode()
        distinct_hashes = encoded.dictionary.to_numpy()
        order = np.argsort(distinct_hashes)
        order = order[np.argsort(self.levels(distinct_hashes[order]), kind="stable")]
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        rank_sets = RaggedArray.of_sets(
            words.rows, ranks[encoded.indices.to_numpy()], len(words)
        )
        return RaggedArray(distinct_hashes[order][rank_sets.values], rank_sets.offsets)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)


def _count_words(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros((N_STRIPES, STRIPE_SIZE), np.uint32)
    for batch in slices:
        word_hashes = split_words(RaggedArray.of_binary(batch["text"])).hashes
        np.add.at(counts.ravel(), _slots(word_hashes.values), np.uint32(1))
    nonempty_stripes = np.flatnonzero(counts.any(axis=1))
    yield {
        "stripe": nonempty_stripes,
        "counts": [counts[stripe].tobytes() for stripe in nonempty_stripes],
    }


def _sum(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in slices:
        counts = RaggedArray.of_binary(batch["counts"], np.uint32)
        for row, stripe in enumerate(*to_numpy_arrays(batch, "stripe")):
            totals[stripe] = counts[row].astype(np.int64) + totals.get(stripe, 0)
    stripe_levels = (
        np.ceil(LEVELS_PER_DOUBLING * np.log2(total.clip(1)))
        for total in totals.values()
    )
    yield {
        "stripe": list(totals),
        "levels": [levels.astype(np.uint8).tobytes() for levels in stripe_levels],
    }
