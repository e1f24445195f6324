"""Multi-index hashing (Norouzi et al., 2012), implemented as a join of probes and postings.

Each code is split into substrings and indexed in one hash table per substring. Each table has a
distance threshold (its *allowance*), and the thresholds sum to ``radius + 1``. By the pigeonhole
principle, a code within the Hamming radius of a query is below the threshold in at least one table.

A *shard* is the set of buckets in a table that share a substring prefix. A query is routed only to
shards whose prefix distance is below the threshold, and probes the buckets there. Only the binary
codes are shuffled, not the embeddings.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemesh.llm.common.batches import (
    Columns,
    to_numpy_arrays,
    map_cells,
    map_partitions,
    split_cells,
)
from tastemesh.llm.common.joins import count_and_tile_groups, materialize_and_cleanup
from tastemesh.llm.common.ragged import run_starts
from tastemesh.llm.vectors.binary_codes import (
    CODE_BITS,
    codes_from_column,
    count_set_bits,
    codes_to_column,
)

SUBSTRING_WIDTHS = (8, 16, 32)

SHARDED_CODE_SCHEMA = "table byte, shard long, id long, code array<long>"
MATCH_SCHEMA = "id long, page long, slots array<int>"

# Limit the size of a task's output batches.
PROBES_PER_BATCH = 1 << 16
COMPARISONS_PER_BATCH = 1 << 22

# Sized so that the intermediate arrays for one step fit in the CPU cache.
COMPARISONS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class MultiIndex:
    """Hash table layout. Determines which pairs are compared, but does not affect the results.

    Attributes:
        width: Number of bits per substring.
        shard_bits: Number of leading substring bits used as the shard key.
        rows_per_cell: Shards with more codes or more queries than this are split.
    """

    width: int
    shard_bits: int
    rows_per_cell: int

    @classmethod
    def for_size(cls, n_codes: int, rows_per_cell: int) -> Self:
        """Choose substrings of about ``log2(n_codes)`` bits and shards that roughly fill a cell."""
        n_bits = math.log2(max(n_codes, 1))
        width = min(SUBSTRING_WIDTHS, key=lambda width: abs(width - n_bits))
        shard_bits = math.ceil(n_bits - math.log2(rows_per_cell))
        return cls(width, min(max(shard_bits, 0), width), rows_per_cell)

    @property
    def n_tables(self) -> int:
        return CODE_BITS // self.width

    def postings(self, codes_df: DataFrame) -> DataFrame:
        """Replicate each ``(id, code)`` once per table, adding its ``shard`` in that table."""
        return self._placed(codes_df, np.ones(self.n_tables, np.uint8))

    def probes(self, queries_df: DataFrame, radius: int) -> DataFrame:
        """Replicate each query's ``(id, code)`` once per ``shard`` that it must probe."""
        return self._placed(queries_df, self.allowances(radius))

    def within_radius(
        self, postings_df: DataFrame, queries_df: DataFrame, radius: int, page_size: int
    ) -> DataFrame:
        """Find the indexed IDs within the Hamming radius of each query, without duplicates.

        Indexed IDs are encoded as ``page * page_size + slot``. Each row has a query ``id``, a
        ``page`` and its matching ``slots``. A query's matches in one page may span multiple rows.
        """
        probes_df = materialize_and_cleanup(self.probes(queries_df, radius))
        cells_df = count_and_tile_groups(
            probes_df, postings_df, "shard", ["id"], self.rows_per_cell
        )
        return map_cells(
            cells_df, partial(self._probe_cells, radius, page_size), MATCH_SCHEMA
        )

    def allowances(self, radius: int) -> np.ndarray:
        """Return each table's exclusive upper bound on the Hamming distance of probed buckets."""
        cumulative_thresholds = (
            (radius + 1) * np.arange(self.n_tables + 1) // self.n_tables
        )
        return np.diff(cumulative_thresholds).astype(np.uint8)

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return a view of the codes as substrings, with one row per code and column per table."""
        return codes.view(f"u{self.width // 8}")

    def _placed(self, codes_df: DataFrame, thresholds: np.ndarray) -> DataFrame:
        assign_shards = partial(self._place, thresholds)
        return map_partitions(
            codes_df.select("id", "code"), assign_shards, SHARDED_CODE_SCHEMA
        )

    def _place(
        self, thresholds: np.ndarray, slices: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        n_flipped = np.bitwise_count(np.arange(1 << self.shard_bits))
        tables, flip_masks = np.nonzero(n_flipped < thresholds[:, None])
        step = max(PROBES_PER_BATCH // len(flip_masks), 1)
        for rows in (
            batch.slice(i, step) for batch in slices for i in range(0, len(batch), step)
        ):
            codes = codes_from_column(rows["code"])
            prefixes = self.substrings(codes).astype(np.int64) >> (
                self.width - self.shard_bits
            )
            yield {
                "table": np.tile(tables.astype(np.int8), len(rows)),
                "shard": (
                    (prefixes[:, tables] ^ flip_masks) * self.n_tables + tables
                ).ravel(),
                "id": rows["id"].to_numpy().repeat(len(flip_masks)),
                "code": codes_to_column(codes.repeat(len(flip_masks), axis=0)),
            }

    def _probe_cells(
        self, radius: int, page_size: int, cells: pa.RecordBatch
    ) -> Iterator[Columns]:
        for cell in split_cells(cells):
            cell = cell.sort_by("id")
            (ids, is_probe), codes = to_numpy_arrays(
                cell, "id", "is_probe"
            ), codes_from_column(cell["code"])
            table = cell["table"][0].as_py()
            indexed_codes, query_rows = codes[~is_probe], np.flatnonzero(is_probe)
            pages, slots = np.divmod(ids[~is_probe], page_size)
            step = max(COMPARISONS_PER_BATCH // max(len(indexed_codes), 1), 1)
            for batch_rows in (
                query_rows[i : i + step] for i in range(0, len(query_rows), step)
            ):
                query_idx, match_idx = self._probe(
                    table, radius, codes[batch_rows], indexed_codes
                )
                if len(match_idx):
                    starts = np.flatnonzero(run_starts(query_idx, pages[match_idx]))
                    offsets = np.append(starts, len(match_idx)).astype(np.int32)
                    yield {
                        "id": ids[batch_rows][query_idx[starts]],
                        "page": pages[match_idx[starts]],
                        "slots": pa.ListArray.from_arrays(
                            offsets, slots[match_idx].astype(np.int32)
                        ),
                    }

    def _probe(
        self,
        table: int,
        radius: int,
        query_codes: np.ndarray,
        indexed_codes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return this table's index pairs within the radius, excluding those in earlier tables."""
        thresholds = self.allowances(radius)
        buckets = self.substrings(indexed_codes)[:, table].copy()
        n_indexed = max(len(indexed_codes), 1)
        matches = []
        step = max(COMPARISONS_PER_STEP // n_indexed, 1)
        for start in range(0, len(query_codes), step):
            query_batch = query_codes[start : start + step]
            distances = np.bitwise_count(
                self.substrings(query_batch)[:, table, None] ^ buckets
            )
            candidates = np.flatnonzero(distances < thresholds[table])
            row_starts = np.arange(len(query_batch) + 1) * n_indexed
            counts = np.diff(candidates.searchsorted(row_starts))
            diff_bits = indexed_codes.take(
                candidates - row_starts[:-1].repeat(counts), axis=0
            )
            diff_bits ^= query_batch.repeat(counts, axis=0)
            match_idx = np.flatnonzero(count_set_bits(diff_bits) <= radius)

            earlier_diffs = self.substrings(diff_bits.take(match_idx, axis=0))[
                :, :table
            ].T.copy()
            is_new = (np.bitwise_count(earlier_diffs) >= thresholds[:table, None]).all(
                axis=0
            )
            matches.append(start * n_indexed + candidates[match_idx[is_new]])
        return np.divmod(np.concatenate(matches), n_indexed)
