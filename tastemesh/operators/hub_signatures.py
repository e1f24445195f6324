"""Count LSH candidates among the items of very active users without enumerating their pairs.

A *hub* is one of the few users with the most items. An item's *pattern* records, for each signature
position, which hub (if any) produced the minimum hash. When two items have only hubs in common,
their sizes, hubs and patterns determine both their similarity and the bands they share.

Items with the same size, hubs and pattern form an equivalence class. Blocks of classes are stored
as bitmaps, one per position and hub, so a few bitwise operations and a popcount compare a class
with a whole block. Each task emits only aggregated counts. Pairs that also share non-hub users are
found by regular pair generation, and the caller substitutes their true values using
``compute_count_corrections``.

A *pair counts* table has ``n_intersection``, ``n_union``, the ``n_pairs`` with that overlap, and
one ``n_selected_<bands>`` column per band layout with the number of candidates among those pairs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    reverse,
    struct,
    transform,
    when,
    zip_with,
)

from tastemesh.functions.minhash import MASK_BITS, Banding, HashFamily
from tastemesh.functions.numeric import count_pairs
from tastemesh.operators.lsh import bucket_entries, with_bands
from tastemesh.operators.set_join import SetFamily
from tastemesh.plans.copies import select_leaders
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import get_hub_threshold
from tastemesh.plans.sizing import get_shuffle_partitions
from tastemesh.plans.skew import (
    MAX_HOT_KEYS,
    explode_salts,
    join_stored,
    salted_lookup_join,
    hash_salt,
)
from tastemesh.settings import CLASSES_PER_BITMAP
from tastemesh.shipping import ship_package

# Patterns are stored as position bitmasks. Plane ``j`` holds bit ``j`` of each 1-based hub number.
BIT_PLANE_COLUMNS = [f"plane{bit}" for bit in range(4)]
MAX_HUBS = 2 ** len(BIT_PLANE_COLUMNS) - 1

OVERLAP_COLUMNS = ["n_intersection", "n_union"]

# Bounds a task's working memory.
BYTES_PER_STEP = 1 << 22


@dataclass(frozen=True)
class HubSignatures:
    """A set family with MinHash signatures, annotated with hub membership and patterns.

    Attributes:
        family: All sets.
        hubs: The hub tokens, at most ``MAX_HUBS``.
        sets: The family's group leaders, with ``BIT_PLANE_COLUMNS`` and a ``hubs`` bitmask.
    """

    family: SetFamily
    hubs: tuple[int, ...]
    sets: DataFrame

    @classmethod
    def of(cls, family: SetFamily, hashes: HashFamily) -> Self:
        """Find the hubs of a family whose signatures were computed with ``hashes``."""
        members = family.leader_members()
        # A hub among the leaders is also a hub among all sets, which can be counted without a join.
        if (
            len(hub_candidates := _find_frequent_tokens(family.members, MAX_HOT_KEYS))
            < MAX_HOT_KEYS
        ):
            members = members.where(f"token IN ({_format_in_list(hub_candidates)})")
        hubs = _find_frequent_tokens(members, MAX_HUBS)

        hub_index = (
            array_position(_long_array_literal(hubs), col("token")).cast("int") - 1
        )
        hub_masks = (
            members.where(col("token").isin(list(hubs)))
            .groupBy("id")
            .agg(bit_or(call_function("shiftleft", lit(1), hub_index)).alias("hubs"))
        )
        sets = join_stored(
            select_leaders(family.sets), materialize(hub_masks), ["id"], "left"
        )
        sets = sets.fillna({"hubs": 0})
        base_columns = ["id", "leader", "size", "n_copies", "signature", "hubs"]
        return cls(
            family,
            hubs,
            materialize(sets.select(*base_columns, *_build_bit_planes(hubs, hashes))),
        )

    def other_members(self, *columns: str) -> DataFrame:
        """Return the non-hub members, joined with the given columns of ``sets``."""
        members = self.family.members.where(~col("token").isin(list(self.hubs)))
        return salted_lookup_join(
            members, self.sets.select("id", *columns), self.family.by_id
        )

    def other_buckets(self, banding: Banding, *columns: str) -> DataFrame:
        """Return ``bucket_entries`` with bit planes, excluding buckets made only of hub hashes."""
        band_mask = get(_long_array_literal(banding.band_masks), col("band"))
        is_hub_only = coalesce(
            hub_position_mask().bitwiseAND(band_mask) == band_mask, lit(False)
        )
        return bucket_entries(
            with_bands(self.sets, banding).where(~is_hub_only),
            *columns,
            *BIT_PLANE_COLUMNS,
        )

    def tallies(self, layouts: Sequence[Banding], by_overlap: bool) -> DataFrame:
        """Compute pair counts assuming that sets have only hubs in common.

        Pairs with no hub in common may be omitted. If ``by_overlap`` is false, all overlaps are
        reported as 0, which yields fewer, larger classes.
        """
        sets = self.sets
        if not by_overlap:
            sets = sets.withColumns(dict.fromkeys(["size", "hubs"], lit(0)))
        classes = materialize(
            sets.where((col("hubs") != 0) | (hub_position_mask() != 0))
            .groupBy("size", "hubs", *BIT_PLANE_COLUMNS)
            .agg(F.sum("n_copies").alias("weight"))
        )
        within_classes = classes.select(
            bit_count("hubs").alias("n_intersection"),
            (2 * col("size") - bit_count("hubs")).alias("n_union"),
            hub_position_mask().alias("mask"),
            count_pairs(col("weight")).alias("n_pairs"),
        )
        return _count_cross_class_pairs(classes, layouts).unionByName(
            _to_pair_counts(within_classes, layouts)
        )


def hub_position_mask(suffix: str = "") -> Column:
    """Return a bitmask of the signature positions whose minimum hash comes from a hub."""
    return expr(" | ".join(plane + suffix for plane in BIT_PLANE_COLUMNS))


def hub_match_mask() -> Column:
    """Return a bitmask of the positions where both sets' minimum hash comes from the same hub."""
    mismatch_mask = expr(
        " | ".join(f"({plane}_a ^ {plane}_b)" for plane in BIT_PLANE_COLUMNS)
    )
    return hub_position_mask("_a").bitwiseAND(bitwise_not(mismatch_mask))


def n_selected(layout: Banding) -> str:
    """Return the name of the candidate count column for a band layout."""
    return f"n_selected_{layout.n_bands}"


def compute_count_corrections(
    links: DataFrame, layouts: Sequence[Banding]
) -> DataFrame:
    """Return pair counts that add each link's true values and subtract its hub-only values.

    A link has ``size_a`` and ``size_b``, its true ``n_intersection`` and ``mask``, and the hubs'
    contributions to those two as ``n_hubs`` and ``hub_mask``. It represents ``n_pairs`` pairs.
    """

    def build_delta(intersection_col: str, mask_col: str, sign: int) -> Column:
        return struct(
            col(intersection_col).cast("long").alias("n_intersection"),
            expr(f"bigint(size_a + size_b - {intersection_col}) AS n_union"),
            col(mask_col).cast("long").alias("mask"),
            (sign * col("n_pairs")).alias("n_pairs"),
        )

    deltas = array(
        build_delta("n_intersection", "mask", 1), build_delta("n_hubs", "hub_mask", -1)
    )
    return _to_pair_counts(links.select(inline(deltas)), layouts)


def _to_pair_counts(pairs: DataFrame, layouts: Sequence[Banding]) -> DataFrame:
    def count_selected(layout: Banding) -> Column:
        return when(layout.selects("mask"), col("n_pairs")).otherwise(0)

    return pairs.select(
        *OVERLAP_COLUMNS,
        "n_pairs",
        *(count_selected(x).alias(n_selected(x)) for x in layouts),
    )


def _find_frequent_tokens(members: DataFrame, limit: int) -> tuple[int, ...]:
    counts = members.groupBy("token").count()
    frequent = counts.where(col("count") > get_hub_threshold(members.sparkSession))
    return tuple(
        row.token for row in frequent.orderBy(desc("count"), "token").take(limit)
    )


def _format_in_list(values: Sequence[int]) -> str:
    """Format values as bigint literals for a SQL ``IN`` list, or ``NULL`` if there are none."""
    return ", ".join(f"{value}L" for value in values) or "NULL"


def _long_array_literal(values: Sequence[int]) -> Column:
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
    )


def _build_bit_planes(hubs: Sequence[int], hashes: HashFamily) -> Iterator[Column]:
    hub_hashes = hashes.values_of(hubs)
    hashes_by_position = array(*map(_long_array_literal, hub_hashes))
    hub_numbers = F.slice(
        zip_with(hashes_by_position, "signature", array_position), 1, MASK_BITS
    )

    def build_plane(bit: int) -> Column:
        bits = transform(hub_numbers, lambda hub_number: getbit(hub_number, lit(bit)))
        return aggregate(reverse(bits), lit(0).cast("long"), lambda acc, x: 2 * acc + x)

    # The higher-order functions above are interpreted, so first rule out most signatures with a
    # predicate that supports codegen.
    hub_predicates = (
        f"signature[{k}] IN ({_format_in_list(values)})"
        for k, values in enumerate(hub_hashes)
    )
    has_hub = expr(f"array_contains(array({', '.join(hub_predicates)}), true)")
    return (
        when(has_hub, build_plane(bit)).otherwise(0).alias(name)
        for bit, name in enumerate(BIT_PLANE_COLUMNS)
    )


def _count_cross_class_pairs(
    classes: DataFrame, layouts: Sequence[Banding]
) -> DataFrame:
    """Hash-partition the classes into blocks and count pairs within and between blocks."""
    spark = classes.sparkSession
    ship_package(spark)
    n_blocks = max(math.ceil(classes.count() / CLASSES_PER_BITMAP.get(spark)), 1)
    schema = ", ".join(
        f"{name} long"
        for name in [*OVERLAP_COLUMNS, "n_pairs", *map(n_selected, layouts)]
    )
    return (
        classes.withColumn("block", hash_salt(n_blocks, *classes.columns))
        .withColumn("partner", explode_salts(n_blocks))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .repartition(min(get_shuffle_partitions(spark), n_blocks**2), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(lambda cell: _count_cell_pairs(cell, layouts), schema)
    )


class _ClassArrays(NamedTuple):
    """Classes in columnar form. ``patterns`` holds a hub number, or 0, per class and position."""

    sizes: np.ndarray
    hubs: np.ndarray
    weights: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_hashes: int) -> Self:
        planes = (
            table[name].to_numpy()[:, None] >> np.arange(n_hashes) & 1
            for name in BIT_PLANE_COLUMNS
        )
        patterns = sum(plane << bit for bit, plane in enumerate(planes))
        return cls(
            *(np.int64(table[name]) for name in ("size", "hubs", "weight")), patterns
        )

    def take(self, selection: np.ndarray | slice) -> Self:
        return _ClassArrays(*(column[selection] for column in self))


class _BlockBitmaps:
    """Bitmap index over a block of sorted classes.

    Classes with the same size, hubs and weight form a *kind*. Each kind is padded to whole bytes.
    """

    def __init__(self, classes: _ClassArrays) -> None:
        kind_keys = np.column_stack([classes.sizes, classes.hubs, classes.weights])
        _, first_indices, counts = np.unique(
            kind_keys, axis=0, return_index=True, return_counts=True
        )
        n_bytes = -(-counts // 8)
        self.kinds = classes.take(first_indices)
        self.starts = np.cumsum(n_bytes) - n_bytes
        self.slots = np.arange(len(kind_keys)) + (
            8 * self.starts - first_indices
        ).repeat(counts)

        self._positions = np.arange(classes.patterns.shape[1])
        bits = np.zeros((len(self._positions), MAX_HUBS + 1, 8 * n_bytes.sum()), bool)
        bits[self._positions, classes.patterns, self.slots[:, None]] = True
        self._occupied = bits[0].any(axis=0)
        bits[:, 0] = False
        self._by_hub = np.packbits(bits, axis=2)
        self.step = max(BYTES_PER_STEP // self._by_hub[:, 0].size, 1)

    def after(self, slots: np.ndarray) -> np.ndarray:
        """Return, for each slot, a bitmap of the classes in later slots."""
        return np.packbits(
            self._occupied & (np.arange(len(self._occupied)) > slots[:, None]), 1
        )

    def agreeing(self, patterns: np.ndarray) -> np.ndarray:
        """Return, for each pattern and position, a bitmap of the classes with the same hub."""
        return self._by_hub[self._positions, patterns]

    def items_per_kind(self, bitmaps: np.ndarray) -> np.ndarray:
        counts = np.add.reduceat(
            np.bitwise_count(bitmaps), self.starts, axis=1, dtype=np.int64
        )
        return counts * self.kinds.weights


def _count_cell_pairs(cell: pa.Table, layouts: Sequence[Banding]) -> pa.Table:
    cell = cell.sort_by([(name, "ascending") for name in ("size", "hubs", "weight")])
    classes = _ClassArrays.of(cell, len(layouts[0].hashes))
    block_ids = cell["block"].to_numpy()
    low, high = (cell[name][0].as_py() for name in ("low", "high"))
    count_columns = ["n_pairs", *map(n_selected, layouts)]
    totals = pa.table(
        dict.fromkeys([*OVERLAP_COLUMNS, *count_columns], np.empty(0, np.int64))
    )
    if low not in block_ids or high not in block_ids:
        return totals

    probe_classes = classes.take(block_ids == low)
    block = _BlockBitmaps(classes.take(block_ids == high))
    for start in range(0, len(probe_classes.sizes), block.step):
        batch = slice(start, start + block.step)
        partner_mask = block.after(
            block.slots[batch] if low == high else np.array([-1])
        )
        counts = pa.concat_tables(
            [
                totals,
                _count_block_pairs(
                    probe_classes.take(batch), block, partner_mask, layouts
                ),
            ]
        )
        sums = counts.group_by(OVERLAP_COLUMNS, use_threads=False).aggregate(
            [(x, "sum") for x in count_columns]
        )
        totals = sums.rename_columns({f"{x}_sum": x for x in count_columns}).select(
            totals.column_names
        )
    return totals


def _count_block_pairs(
    probe_classes: _ClassArrays,
    block: _BlockBitmaps,
    partner_mask: np.ndarray,
    layouts: Sequence[Banding],
) -> pa.Table:
    """Return pair counts per probe class and kind, for the block's classes in ``partner_mask``."""
    n_shared_hubs = np.int64(
        np.bitwise_count(probe_classes.hubs[:, None] & block.kinds.hubs)
    )
    matches = block.agreeing(probe_classes.patterns)
    bitmaps = {"n_pairs": partner_mask}
    for layout in layouts:
        matches_by_band = matches.reshape(
            len(matches), layout.n_bands, layout.width, -1
        )
        matches_any_band = np.bitwise_or.reduce(
            np.bitwise_and.reduce(matches_by_band, axis=2), axis=1
        )
        bitmaps[n_selected(layout)] = matches_any_band & partner_mask
    columns = {
        "n_intersection": n_shared_hubs,
        "n_union": probe_classes.sizes[:, None] + block.kinds.sizes - n_shared_hubs,
        **{
            x: probe_classes.weights[:, None] * block.items_per_kind(bitmaps[x])
            for x in bitmaps
        },
    }
    return pa.table({name: values.ravel() for name, values in columns.items()})
