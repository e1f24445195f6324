"""Generate candidate line pairs from an inverted index of prefix tokens.

Each line has ``LINE_KEY``, ``size``, ``sketch``, a ``prefix`` of tokens, and ``n_unique``, the
number of rarer words that precede the prefix and cannot occur in any other line. A token is 32 bits
of a word's hash, so collisions only produce extra candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from tastemesh.llm.common.batches import (
    Columns,
    to_numpy_arrays,
    map_cells,
    map_each_cell,
    map_slices,
)
from tastemesh.llm.common.joins import materialize_and_cleanup, tiles
from tastemesh.llm.common.ragged import RaggedArray, run_starts, spans
from tastemesh.llm.common.words import mix64
from tastemesh.llm.dedup.filters import SetSummaries, JaccardThreshold
from tastemesh.llm.dedup.rarity import LEVELS_PER_DOUBLING
from tastemesh.plans.branches import run_concurrently
from tastemesh.plans.sizing import coalesce_if_small
from tastemesh.plans.skew import join_stored

LINE_KEY = ["doc_id", "line_no"]
OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]
LINE_COLUMNS = [*LINE_KEY, "size", "sketch", "prefix", "n_unique"]
PAIR_SCHEMA = "doc_id long, line_no int, other_doc_id long, other_line_no int"
ENTRY_SCHEMA = "token int, size int, position int, sketch binary"
CANDIDATE_SCHEMA = f"{PAIR_SCHEMA}, {ENTRY_SCHEMA}, is_open boolean"

# Number of hash slots for token counts. Bounds the size of the collected and broadcast table.
LIST_SLOTS = 1 << 20

# Yields at most 64 size classes.
CLASSES_PER_DOUBLING = 2

# Entries are too small to justify one row each, so whole posting lists are shuffled in batches.
ENTRIES_PER_BATCH = 65_536
ENTRY_DTYPE = np.dtype(
    [
        ("token", "<i4"),
        ("part", "<u4"),  # 1-based salt if the posting list is split, otherwise 0.
        ("doc_id", "<i8"),
        ("line_no", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("sketch_words", "<i2"),
    ]
)


def rank_line_keys(doc_ids: np.ndarray, line_numbers: np.ndarray) -> np.ndarray:
    """Return one integer per line that preserves the ``(doc_id, line_no)`` sort order."""
    return np.unique(doc_ids, return_inverse=True)[1] << 32 | line_numbers


@dataclass(frozen=True)
class PrefixIndex:
    """Pairs each line with earlier lines that pass the length, positional and bitmap filters."""

    threshold: JaccardThreshold
    lines_per_cell: int

    def may_be_long(self, levels: np.ndarray) -> np.ndarray:
        """Flag words frequent enough that their posting lists may exceed ``lines_per_cell``."""
        return levels > LEVELS_PER_DOUBLING * math.log2(self.lines_per_cell)

    def first_search(self, lines: DataFrame) -> DataFrame:
        """Return each index entry's closest candidate by sketch distance, in ``OTHER_LINE_KEY``.

        ``is_open`` is true if the entry has more candidates, or if its posting list was split and
        only one part was searched. Entries that are not open and have no candidate are omitted.
        """
        spark = lines.sparkSession
        (n_entries,), n_parts = run_concurrently(
            spark,
            lines.agg(F.sum("prefix_size")).first,
            lambda: self._count_parts(lines),
        )
        n_buckets = math.ceil((n_entries or 1) / ENTRIES_PER_BATCH)
        pack = partial(self._pack, spark.sparkContext.broadcast(n_parts), n_buckets)
        packed_entries = map_slices(
            lines.select(LINE_COLUMNS),
            pack,
            "cell long, entries binary, sketches binary",
        )
        return map_each_cell(packed_entries, self._pick_likeliest, CANDIDATE_SCHEMA)

    def full_search(self, entries: DataFrame, lines: DataFrame) -> DataFrame:
        """Return all candidates in ``lines`` for the given entries from ``first_search``."""
        ratio = self.threshold.shared / self.threshold.total
        size_bounds = floor(col("size") * ratio), ceil(col("size") / ratio)
        entries = entries.withColumn(
            "size_class", explode(sequence(*map(_size_class, size_bounds)))
        )
        class_masks = _aggregate_by_slot(
            entries, expr("bit_or(shiftleft(1L, size_class))")
        )
        probes = _partition_by_size_class(entries)
        members = materialize_and_cleanup(
            _partition_by_size_class(_explode_prefixes(lines, class_masks))
        )
        list_sizes = materialize_and_cleanup(
            probes.selectExpr("list", "1 AS n_probes", "0 AS n_members")
            .union(members.selectExpr("list", "0", "1"))
            .groupBy("list")
            .agg(*(F.sum(name).alias(name) for name in ("n_probes", "n_members")))
            .where("n_probes > 0 AND n_members > 0")
        )
        join_sides = (
            join_stored(side, list_sizes, ["list"]) for side in (probes, members)
        )
        cells = tiles(*join_sides, "list", LINE_KEY, self.lines_per_cell)
        return map_cells(cells, self._pair_all, PAIR_SCHEMA)

    def _count_parts(self, lines: DataFrame) -> np.ndarray:
        """Return, for each hash slot, the number of parts to split its posting lists into."""
        frequent_entries = _explode_prefixes(lines.where("has_frequent_token"))
        n_parts = _aggregate_by_slot(
            frequent_entries, ceil(count("*") / self.lines_per_cell)
        )
        return n_parts.clip(1).astype(np.uint32)

    def _pack(
        self, n_parts: Broadcast, n_buckets: int, batch: pa.RecordBatch
    ) -> Columns:
        doc_ids, line_numbers, sizes, n_unique = to_numpy_arrays(
            batch, *LINE_KEY, "size", "n_unique"
        )
        tokens = RaggedArray.of_binary(batch["prefix"], np.int32)
        line_hashes = mix64(
            mix64(doc_ids.view(np.uint64)) + line_numbers.astype(np.uint64)
        )
        part_counts = n_parts.value[tokens.values % LIST_SLOTS]
        parts = tokens.spread(line_hashes) % part_counts + (part_counts > 1)
        buckets = (_cells(tokens.values, parts) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )

        order = np.argsort(buckets, kind="stable")
        line_idx = tokens.rows[order]
        positions = spans(n_unique, tokens.lengths)[order]
        sketches = RaggedArray.of_binary(batch["sketch"].take(line_idx), np.uint64)
        line_fields = (
            doc_ids[line_idx],
            line_numbers[line_idx],
            sizes[line_idx],
            positions,
            sketches.lengths,
        )
        entries = np.rec.fromarrays(
            [tokens.values[order], parts[order], *line_fields], dtype=ENTRY_DTYPE
        )
        offsets = np.flatnonzero(np.append(run_starts(buckets[order]), True))
        return {
            "cell": buckets[order[offsets[:-1]]],
            "entries": RaggedArray(
                entries.view(np.uint8), offsets * ENTRY_DTYPE.itemsize
            ).to_binary(),
            "sketches": sketches.merge(offsets).to_binary(),
        }

    def _pick_likeliest(self, packed_batch: pa.RecordBatch) -> Columns:
        records = RaggedArray.of_binary(packed_batch["entries"], ENTRY_DTYPE).values
        sketch_words = RaggedArray.of_binary(packed_batch["sketches"], np.uint64).values
        sketches = RaggedArray.of_lengths(
            sketch_words, records["sketch_words"]
        ).to_binary()
        fields = {name: records[name] for name in ENTRY_DTYPE.names}
        cells = _cells(records["token"], records["part"])
        batch = pa.record_batch({**fields, "sketch": sketches, "cell": cells})

        n_candidates = np.zeros(len(records), np.int64)
        best = np.full(len(records), np.iinfo(np.int64).max)
        for later_idx, earlier_idx, distance in self._candidates(batch, True, True):
            np.add.at(n_candidates, later_idx, 1)
            np.minimum.at(best, later_idx, distance << 32 | earlier_idx)
        is_open = (n_candidates > 1) | (records["part"] > 0)
        selected = np.flatnonzero(is_open | (n_candidates > 0))
        closest_idx = pa.array(
            best[selected] & 0xFFFFFFFF, mask=n_candidates[selected] == 0
        )
        entry_columns = {
            name: batch[name].take(selected)
            for name in ("token", "size", "position", "sketch")
        }
        return {
            **_pairs(batch, selected, closest_idx),
            **entry_columns,
            "is_open": is_open[selected],
        }

    def _pair_all(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        (is_probe,) = to_numpy_arrays(batch, "is_probe")
        for later_idx, earlier_idx, _ in self._candidates(batch, is_probe, ~is_probe):
            yield _pairs(batch, later_idx, earlier_idx)

    def _candidates(
        self,
        batch: pa.RecordBatch,
        is_probe: np.ndarray | bool,
        is_member: np.ndarray | bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ranks = rank_line_keys(*to_numpy_arrays(batch, *LINE_KEY))
        entries = SetSummaries.of(
            batch, self.threshold, *to_numpy_arrays(batch, "position")
        )
        return entries.candidates(
            is_probe, is_member, lambda probe, member: ranks[probe] > ranks[member]
        )


def _size_class(size: Column) -> Column:
    return (CLASSES_PER_DOUBLING * log2(size + 0.5)).cast("int")


def _aggregate_by_slot(entries: DataFrame, agg_expr: Column) -> np.ndarray:
    totals = coalesce_if_small(
        entries.groupBy(pmod("token", lit(LIST_SLOTS))).agg(agg_expr)
    ).toArrow()
    table = np.zeros(LIST_SLOTS, np.int64)
    table[totals[0].to_numpy()] = totals[1].to_numpy()
    return table


def _explode_prefixes(
    lines: DataFrame, class_masks: np.ndarray | None = None
) -> DataFrame:
    """Return one row per prefix token, optionally filtered by per-slot size class bitmasks."""
    broadcast_masks = lines.sparkSession.sparkContext.broadcast(class_masks)

    def explode_batch(batch: pa.RecordBatch) -> Columns:
        tokens = RaggedArray.of_binary(batch["prefix"], np.int32)
        sizes, n_unique = to_numpy_arrays(batch, "size", "n_unique")
        size_classes = tokens.spread(
            (CLASSES_PER_DOUBLING * np.log2(sizes + 0.5)).astype(np.int64)
        )
        masks = (
            -1
            if broadcast_masks.value is None
            else broadcast_masks.value[tokens.values % LIST_SLOTS]
        )
        selected = np.flatnonzero(masks >> size_classes & 1)
        return {
            **{
                name: batch[name].take(tokens.rows[selected])
                for name in (*LINE_KEY, "size", "sketch")
            },
            "token": tokens.values[selected],
            "position": spans(n_unique, tokens.lengths)[selected],
            "size_class": size_classes[selected],
        }

    schema = f"doc_id long, line_no int, {ENTRY_SCHEMA}, size_class int"
    return map_slices(lines.select(LINE_COLUMNS), explode_batch, schema)


def _partition_by_size_class(entries: DataFrame) -> DataFrame:
    """Split each posting list by size class, since only lines of similar size can match."""
    join_key = xxhash64("token", "size_class").alias("list")
    return entries.select(join_key, *LINE_KEY, "size", "position", "sketch")


def _cells(tokens: np.ndarray, parts: np.ndarray) -> np.ndarray:
    return mix64(tokens.astype(np.uint64) << 32 | parts)


def _pairs(
    batch: pa.RecordBatch, later_idx: np.ndarray, earlier_idx: np.ndarray | pa.Array
) -> Columns:
    key_columns = [
        batch[name].take(indices)
        for indices in (later_idx, earlier_idx)
        for name in LINE_KEY
    ]
    return dict(zip(LINE_KEY + OTHER_LINE_KEY, key_columns))
