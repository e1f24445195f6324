"""Partition a corpus by minimizer so that all copies of a byte window reach the same suffix array.

A *fragment* is a substring of a text and represents the windows it fully contains. A window's
*anchor* is its minimizer: the minimum hash of its n-grams. The anchor depends only on the window's
bytes, and adjacent windows usually share it, so there are about ten times fewer anchors than
windows. Each anchor found in multiple documents is assigned one of its fragments as its *owner*.
The owner rarely changes along a duplicated passage, so the passage is routed in long fragments.

Fragments are partitioned into *blocks* and anchors into *shards*. A block emits each anchor at
most twice, however often it occurs, so even the most frequent anchor does not skew a shard.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tastemesh.llm.common.batches import to_numpy_arrays
from tastemesh.llm.common.ragged import RaggedArray, run_starts
from tastemesh.llm.common.words import GOLDEN_GAMMA, mix64
from tastemesh.plans.sizing import get_shuffle_partitions
from tastemesh.plans.skew import hash_salt
from tastemesh.shipping import ship_package

FRAGMENT_KEY = ["doc_id", "text_hash", "start"]
FRAGMENT_SCHEMA = "doc_id long, text_hash long, start long, bytes binary"

ANNOUNCEMENT_SCHEMA = (
    "shard int, block int, hashes array<int>, doc_ids array<long>, rows array<int>"
)
ANSWER_SCHEMA = "block int, shard int, hashes array<int>, owners array<long>"

# Target number of anchors per block and per shard.
ANCHORS_PER_BLOCK = 600_000
MIN_ANCHORS_PER_BLOCK = 20_000

# Hash windows in chunks that fit in the CPU cache.
CHUNK_WINDOWS = 1 << 15


def find_shared_fragments(
    fragments: DataFrame, window: int, ngram_size: int, seed: int
) -> DataFrame:
    """Return windows whose anchor occurs in multiple documents, as fragments with their ``owner``.

    Identical windows get the same owner. Hash collisions can only add false positives.
    """
    spark = fragments.sparkSession
    ship_package(spark)
    (n_bytes,) = fragments.selectExpr("zeroifnull(sum(length(bytes)))").first()
    n_anchors = 2 * n_bytes / (window - ngram_size + 2)
    parallelism = min(n_anchors / MIN_ANCHORS_PER_BLOCK, get_shuffle_partitions(spark))
    n_blocks = math.ceil(max(n_anchors / ANCHORS_PER_BLOCK, parallelism, 1))
    router = _FragmentRouter(window, ngram_size, seed, n_shards=n_blocks)

    def repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
        return rows.repartitionById(
            min(n_blocks, get_shuffle_partitions(spark)), key
        ).groupBy(key)

    blocks = repartition_and_group(
        fragments.withColumn("block", hash_salt(n_blocks, *FRAGMENT_KEY)), "block"
    )
    block_anchors = blocks.applyInArrow(
        lambda block: router.announce(block), ANNOUNCEMENT_SCHEMA
    )
    assignments = repartition_and_group(block_anchors, "shard").applyInArrow(
        _assign_owners, ANSWER_SCHEMA
    )
    return blocks.cogroup(repartition_and_group(assignments, "block")).applyInArrow(
        lambda block, inbox: router.cut(block, inbox), f"{FRAGMENT_SCHEMA}, owner long"
    )


def window_minima(
    text: np.ndarray, window: int, ngram_size: int, seed: int
) -> np.ndarray:
    """Return the minimum seeded n-gram hash of each complete window in the text."""
    padded = text.tobytes() + bytes(8)
    limbs = np.ndarray(len(text), "<u8", padded, strides=(1,)) << 8 * max(
        8 - ngram_size, 0
    )
    limbs *= mix64(np.array([seed + 1], np.uint64)) | 1
    limbs ^= limbs >> 32
    hashes = np.zeros(len(text) - ngram_size + 1, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
        hashes += limbs[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class _Anchors(NamedTuple):
    """Runs of windows that share an anchor. Each code packs the shard id above a 32-bit hash."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class _FragmentRouter:
    window: int
    gram: int
    seed: int
    n_shards: int

    def announce(self, block: pa.Table) -> pa.Table:
        """Emit the block's anchors grouped by shard, with the first and last document of each."""
        fragments = _sort_block(block)
        (doc_ids,) = to_numpy_arrays(fragments, "doc_id")
        rows, _, _, codes = self._anchors(RaggedArray.of_binary(fragments["bytes"]))
        order = np.argsort(codes)
        group_starts = np.flatnonzero(run_starts(codes[order]))
        first = np.minimum.reduceat(order, group_starts)
        last = np.maximum.reduceat(order, group_starts)
        selected = np.concatenate(
            [first, last[doc_ids[rows[last]] != doc_ids[rows[first]]]]
        )

        by_shard = RaggedArray.of_sets(codes[selected] >> 32, selected, self.n_shards)
        selected = by_shard.values
        shards = np.flatnonzero(by_shard.lengths)
        columns = {
            "hashes": codes[selected].astype(np.int32),
            "doc_ids": doc_ids[rows[selected]],
            "rows": rows[selected].astype(np.int32),
        }
        lengths = by_shard.lengths[shards]
        return pa.table(
            {
                "shard": shards.astype(np.int32),
                "block": pa.repeat(block["block"][0], len(shards)),
            }
            | {
                name: RaggedArray.of_lengths(flat, lengths).to_lists()
                for name, flat in columns.items()
            }
        )

    def cut(self, block: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract the windows whose anchor has an owner, merging adjacent ones with the same owner."""
        fragments = _sort_block(block)
        texts = RaggedArray.of_binary(fragments["bytes"])
        anchors = self._anchors(texts)
        hashes, owners = (
            _get_ragged_column(assignments, name) for name in ("hashes", "owners")
        )
        shards = hashes.spread(assignments["shard"].to_numpy().astype(np.int64))
        assigned_codes = pa.array(shards << 32 | hashes.values.view(np.uint32))
        match_indices = (
            pc.index_in(anchors.codes, assigned_codes).fill_null(-1).to_numpy()
        )
        rows, starts, stops, _ = (column[match_indices >= 0] for column in anchors)
        owners = owners.values[match_indices[match_indices >= 0]]

        is_run_start = run_starts(rows, owners) | (starts != np.roll(stops, 1))
        rows = rows[is_run_start]
        starts = starts[is_run_start]
        stops = stops[np.roll(is_run_start, -1)]
        columns = slice_fragments(
            fragments, texts, rows, starts, stops + self.window - 1
        )
        return pa.table({**columns, "owner": owners[is_run_start]})

    def _anchors(self, texts: RaggedArray) -> _Anchors:
        n_windows = len(texts.values) - self.window + 1
        row_stops = texts.offsets[1:] - self.window + 1
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[row_stops] = True
        starts, hashes = [], []
        for offset in range(0, n_windows, CHUNK_WINDOWS):
            chunk = texts.values[offset : offset + CHUNK_WINDOWS + self.window - 1]
            minima = window_minima(chunk, self.window, self.gram, self.seed)
            changes = np.flatnonzero(
                run_starts(minima) | is_boundary[offset : offset + len(minima)]
            )
            starts.append(offset + changes)
            hashes.append(mix64(minima[changes]))
        bounds = np.concatenate([*starts, [n_windows]])
        hashes = np.concatenate(hashes)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(bounds[:-1].searchsorted(texts.offsets))
        )
        codes = ((hashes >> 32) % self.n_shards << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        in_bounds = bounds[:-1] < row_stops[rows]
        return _Anchors(
            rows[in_bounds],
            bounds[:-1][in_bounds],
            bounds[1:][in_bounds],
            codes[in_bounds],
        )


def slice_fragments(
    fragments: pa.RecordBatch,
    texts: RaggedArray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, pa.Array]:
    """Build sub-fragment columns from row indices and byte ranges in the concatenated ``texts``."""
    buffer = texts.values.tobytes()
    doc_ids, text_hashes, base_offsets = (
        column[rows] for column in to_numpy_arrays(fragments, *FRAGMENT_KEY)
    )
    return {
        "doc_id": pa.array(doc_ids),
        "text_hash": pa.array(text_hashes),
        "start": pa.array(base_offsets + starts - texts.offsets[rows]),
        "bytes": pa.array(
            [buffer[start:end] for start, end in zip(starts, ends)], pa.binary()
        ),
    }


def _assign_owners(inbox: pa.Table) -> pa.Table:
    """Return, for each block, its anchors that occur in multiple documents and their owners."""
    hashes, doc_ids, rows = (
        _get_ragged_column(inbox, name) for name in ("hashes", "doc_ids", "rows")
    )
    fragment_ids = (
        rows.spread(inbox["block"].to_numpy().astype(np.int64)) << 32 | rows.values
    )
    sorted_keys = np.sort(
        hashes.values.astype(np.int64) << 32 | np.arange(len(fragment_ids))
    )
    order = sorted_keys & 0xFFFFFFFF
    starts = np.flatnonzero(run_starts(sorted_keys >> 32))
    groups = RaggedArray(doc_ids.values[order], np.append(starts, len(order)))
    min_doc_ids, max_doc_ids = (
        ufunc.reduceat(groups.values, starts) for ufunc in (np.minimum, np.maximum)
    )

    owners = np.empty_like(fragment_ids)
    min_fragment_ids = np.minimum.reduceat(fragment_ids[order], starts)
    owners[order] = groups.spread(
        np.where(min_doc_ids < max_doc_ids, min_fragment_ids, -1)
    )
    shared_hashes = hashes.where(owners >= 0)
    assignments = {
        "block": inbox["block"],
        "shard": inbox["shard"],
        "hashes": shared_hashes.to_lists(),
        "owners": RaggedArray(owners[owners >= 0], shared_hashes.offsets).to_lists(),
    }
    return pa.table(assignments).filter(shared_hashes.lengths > 0)


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    """Sort by fragment key. Owner ids use row numbers, which must be stable across task retries."""
    return pa.concat_batches(
        block.sort_by([(n, "ascending") for n in FRAGMENT_KEY]).to_batches()
    )


def _get_ragged_column(table: pa.Table, name: str) -> RaggedArray:
    return RaggedArray.of_lists(table[name].combine_chunks())
