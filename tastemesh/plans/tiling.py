"""Generate the pairs of ids that share a token, with bounded work per task.

A self-join on the token would send a hot token to a single task and then shuffle every pair.
Instead, a token's entries are packed into arrays (*cells*), which are joined pairwise using one of
two layouts.

*Tiles* are used while the pairs fit in roughly a hundred tasks. Ids are hashed into a few blocks,
each token has one cell per block, and a cell pair is assigned to the partition (tile) for its two
blocks. All tokens of an id pair land in the same tile, so pairs can be aggregated and joined where
they are exploded, without another shuffle.

With more blocks, most cells would hold a single entry. Each token then gets its own *grid*: an
infrequent token is not split, and only a hot one is split into cells that are joined across many
tasks. With many ids, a task rarely sees the same pair twice, so partial aggregation would emit a
wide row for every co-occurrence. Each entry is therefore shuffled, with a packed list of its
partners, to the hash partition (*stripe*) of its id. Like a tile, a stripe holds all tokens of its
pairs.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import materialize
from tastemesh.plans.sizing import (
    get_max_pairs_per_task,
    get_shuffle_partitions,
    task_count,
)
from tastemesh.plans.skew import (
    MAX_HOT_KEYS,
    SkewedKey,
    explode_salts,
    salted_lookup_join,
    hash_salt,
)
from tastemesh.settings import HOT_KEY_ROWS, PAIRS_PER_WAVE

TILE_PAIR = ["tile", "id_a", "id_b"]
FLAGS = ("passive", "probe", "bystander")

# An entry's kind is a bitmask of its flags. Two entries are paired if their kinds share no bit.
N_KINDS = 1 << len(FLAGS)
PROBE_BIT = 1 << FLAGS.index("probe")

MAX_CELL_ENTRIES = 4096

# Tiling replicates each entry once per block, so it is only used up to this many blocks.
MAX_BLOCKS = 16

# Packed partner lists are much smaller than aggregates, so one task can hold this many stripes.
STRIPES_PER_SENDER = 4

# Each wave (batch of stripes) rescans all cells, so past this limit the waves get larger instead.
MAX_WAVES = 8


@dataclass(frozen=True)
class PairStream:
    """All entry pairs for a subset of id pairs, to be grouped or joined on ``TILE_PAIR``.

    Each row has ``tile``, ``token``, and every other entry column twice: suffixed ``_a`` for the
    lower id and ``_b`` for the higher.

    Attributes:
        columns: The entry columns stored in a cell.
        met: Pairs of regular cells.
        probed: Probe cells paired with regular cells, or ``None`` if there are no probes.
        is_bounded: Whether a tile is small enough for a hash table that cannot spill.
        n_waves: The number of batches into which ``in_waves`` splits the stream.
        mark: Optional boolean column that must be true for at least one entry of each pair.
    """

    columns: Sequence[str]
    met: DataFrame
    probed: DataFrame | None
    is_bounded: bool
    n_waves: int
    mark: str | None = None

    @property
    def pairs(self) -> DataFrame:
        """Pairs of two regular entries."""
        pairs = self._unpack(self.met, self.columns).where(
            "_across_blocks OR id_l < id_r"
        )
        return _order_pair_by_id(pairs, self.columns)

    @property
    def probes(self) -> DataFrame:
        """Pairs of a probe and a regular entry."""
        columns = _fields(self.probed, "cell_l")
        return _order_pair_by_id(self._unpack(self.probed, columns), columns)

    def in_waves(self, transform: Callable[[Self], DataFrame]) -> DataFrame:
        """Apply a function that processes each pair independently and returns far fewer rows.

        With many pairs, the result is materialized one batch of stripes at a time, so the partner
        lists of all stripes are never on disk at once.
        """

        def select_wave(index: int) -> Self:
            in_wave = col("tile") % self.n_waves == index
            probed = None if self.probed is None else self.probed.where(in_wave)
            return replace(self, met=self.met.where(in_wave), probed=probed, n_waves=1)

        if self.n_waves == 1:
            return transform(self)
        return union_all(
            materialize(transform(select_wave(index))) for index in range(self.n_waves)
        )

    def involving(self, mark: str) -> Self:
        """Keep only pairs with a marked entry. Cell pairs without one are not exploded."""
        return replace(self, mark=mark)

    def _unpack(self, met: DataFrame, columns: Sequence[str]) -> DataFrame:
        if not (mark := self.mark):
            return _unpack(met, columns)
        met = met.where(f"array_max(cell_l.{mark}) OR array_max(cell_r.{mark})")
        return _unpack(met, columns).where(f"{mark}_l OR {mark}_r")


def pair_streams(entries: DataFrame, gather: bool = True) -> list[PairStream]:
    """Pair the entries of each token. Each id pair appears in at most one returned stream.

    ``entries`` holds at most one regular entry and one probe per ``id`` and ``token``. It is read
    more than once, so it should be cheap to compute. Three optional boolean columns, in which null
    counts as false, restrict the pairing:

    - ``passive`` entries are not paired with each other.
    - ``probe`` entries are not paired with each other, and their pairs are returned separately.
      These omit the ``anchor`` columns, which the regular entries already provide for each id pair.
    - ``bystander`` entries are not paired with each other. The flag marks ids that only need to be
      paired with unflagged ids.

    Set ``gather`` to false to skip the shuffle into stripes if the output is not grouped by pair.
    """
    columns = [
        "id",
        *(name for name in entries.columns if name not in ("id", "token", *FLAGS)),
    ]
    flagged = fill_missing_flags(entries)
    stats = _PairLoad.of(flagged)
    layout = (
        _Tiling.plan(flagged, stats)
        or (gather and _Stripes.plan(flagged, stats))
        or _Grids()
    )
    cells = materialize(layout.pack(flagged, columns))

    cell_pairs = layout.meetings(cells, probing=False)
    probe_pairs = [None] * len(cell_pairs)
    if "probe" in entries.columns:
        anchor_cols = (name for name in columns if name.startswith("anchor"))
        probe_pairs = layout.meetings(
            _drop_entry_fields(cells, *anchor_cols), probing=True
        )
    is_bounded = [isinstance(layout, _Tiling), False]
    n_waves = [layout.n_waves if isinstance(layout, _Stripes) else 1, 1]
    return [
        PairStream(columns, *args)
        for args in zip(cell_pairs, probe_pairs, is_bounded, n_waves)
    ]


def get_max_cell_size(spark: SparkSession) -> int:
    """Return the maximum entries per cell, such that the cross product of two fits in a task."""
    return min(math.isqrt(get_max_pairs_per_task(spark)), MAX_CELL_ENTRIES)


def compute_wave_count(spark: SparkSession, n_pairs: float) -> int:
    """Return the number of waves needed at ``PAIRS_PER_WAVE`` each, capped at ``MAX_WAVES``."""
    return min(int(n_pairs) // PAIRS_PER_WAVE.get(spark) + 1, MAX_WAVES)


class _PairLoad(NamedTuple):
    """Pair counts, and the maximum entries per token overall and among tokens that form pairs."""

    n_pairs: float
    n_paired_tokens: int
    largest: int
    largest_paired: int

    @classmethod
    def of(cls, flagged: DataFrame) -> Self:
        totals = count_pairs_per_token(flagged).selectExpr(
            "zeroifnull(sum(n_pairs))",
            "count_if(n_pairs > 0)",
            "zeroifnull(max(n_entries))",
            "zeroifnull(max(n_entries) FILTER (WHERE n_pairs > 0))",
        )
        return cls(*totals.first())


@dataclass(frozen=True)
class _Tiling:
    """Layout that hash-partitions ids into blocks.

    Attributes:
        n_blocks: The block count, chosen so that tiles fit in a task and cell size is bounded.
        by_id: The hot ids, which may share more tokens than fit in a tile.
        large_tokens: Up to ``MAX_HOT_KEYS`` hot tokens, each with the number of tasks (``n_salts``)
            that its cell join is split across; 0 if the token forms no pairs.
    """

    n_blocks: int
    by_id: SkewedKey
    large_tokens: DataFrame | None

    @classmethod
    def plan(cls, flagged: DataFrame, stats: _PairLoad) -> Self | None:
        """Size the layout from the pair statistics; return ``None`` if it needs too many blocks."""
        spark = flagged.sparkSession
        n_pairs, n_paired_tokens, max_entries, max_paired_entries = stats
        n_blocks = math.ceil(
            max(
                math.sqrt(2 * task_count(spark, n_pairs)),
                max_paired_entries / MAX_CELL_ENTRIES,
            )
        )
        if n_blocks > MAX_BLOCKS:
            return None

        id_key = SkewedKey(("id",))
        if n_paired_tokens > (max_pairs := get_max_pairs_per_task(spark)):
            id_key = SkewedKey.measure(flagged, "id", above=max_pairs)

        # The cell join replicates each entry once per block.
        entries_per_salt = HOT_KEY_ROWS.get(spark) / n_blocks
        if max_entries <= entries_per_salt:
            return cls(n_blocks, id_key, None)
        n_salts = f"least(ceil(n_entries / {entries_per_salt}D), {n_blocks})"
        large_tokens = (
            count_pairs_per_token(flagged)
            .where(col("n_entries") > entries_per_salt)
            .orderBy(desc("n_entries"), "token")
            .limit(MAX_HOT_KEYS)
            .selectExpr("token", f"if(n_pairs > 0, {n_salts}, 0) AS n_salts")
        )
        return cls(n_blocks, id_key, large_tokens)

    @property
    def n_tasks(self) -> int:
        return self.n_blocks * (self.n_blocks + 1) // 2

    def pack(self, flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Build one cell per token, block and entry kind, dropping hot tokens without pairs."""
        n_salts = lit(1)
        if self.large_tokens is not None:
            n_salts = coalesce("n_salts", lit(1))
            flagged = flagged.join(broadcast(self.large_tokens), "token", "left")
        block = hash_salt(self.n_blocks, "id").alias("block")
        is_hot = self.by_id.is_hot.alias("hot")
        cell = collect_list(struct(*columns)).alias("cell")
        return (
            flagged.where(n_salts > 0)
            .groupBy("token", *FLAGS, n_salts.alias("n_salts"), block, is_hot)
            .agg(cell)
        )

    def meetings(self, cells: DataFrame, probing: bool) -> list[DataFrame]:
        """Join regular cells with each other or with probe cells, using one partition per tile.

        A tile cannot be split, so pairs of two hot ids are returned separately and are not
        repartitioned. They then go through the usual partial aggregation and shuffle.
        """
        cell_pairs = _join_cells(
            cells.where(col("probe") == probing), cells.where("NOT probe")
        )
        low = "least(block_l, block_r)"
        high = "greatest(block_l, block_r)"
        tile = expr(f"int({high} * ({high} + 1) div 2 + {low})")
        cell_pairs = cell_pairs.where(_is_required_cell_pair(probing)).withColumn(
            "tile", tile
        )
        if not self.by_id.hot_hashes:
            return [cell_pairs.repartitionById(self.n_tasks, "tile")]
        tiled = cell_pairs.where("NOT (hot_l AND hot_r)").repartitionById(
            self.n_tasks, "tile"
        )
        return [tiled, cell_pairs.where("hot_l AND hot_r")]


class _Grids:
    """Layout that groups each token's entries by kind and salts the large groups.

    A cell's ``block`` is ``salt * N_KINDS + kind``.
    """

    def pack(self, flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Build cells sized so that a cell pair fits in a task, dropping tokens without pairs."""
        cell_size = get_max_cell_size(flagged.sparkSession)
        n_salts = F.transform("by_kind", lambda count: ceil(count / cell_size))
        grids = (
            count_pairs_per_token(flagged)
            .where("n_pairs > 0")
            .withColumn("_n_parts", n_salts)
        )
        block = hash_salt(get("_n_parts", entry_kind()), "id") * N_KINDS + entry_kind()
        return (
            salted_lookup_join(
                flagged, materialize(grids.select("token", "_n_parts")), "token"
            )
            .groupBy("token", "probe", "_n_parts", block.alias("block"))
            .agg(self._cell(columns).alias("cell"))
        )

    def meetings(self, cells: DataFrame, probing: bool) -> list[DataFrame]:
        """Join regular cells with each other or with probe cells, using one join key per cell pair.

        A cell paired with itself is shuffled only once.
        """
        join_keys = ["token", "block_l", "block_r"]

        def replicate_cells(
            own: str, is_probe: bool, other: str, other_is_probe: bool
        ) -> DataFrame:
            blocks = (
                f"if(_n_parts[{kind}] = 0 OR block & {kind} != 0, array(), "
                f"sequence({kind}, int(_n_parts[{kind}]) * {N_KINDS} - 1, {N_KINDS}))"
                for kind in range(N_KINDS)
                if bool(kind & PROBE_BIT) == other_is_probe
            )
            other_block = f"explode(concat({', '.join(blocks)})) AS block_{other}"
            return (
                cells.where(col("probe") == is_probe)
                .selectExpr(
                    "token", f"block AS block_{own}", f"cell AS cell_{own}", other_block
                )
                .where(_is_required_cell_pair(probing))
                .repartition(self._n_tasks(cells.sparkSession), *join_keys)
            )

        right_cells = replicate_cells("r", False, "l", probing).where(
            "block_l != block_r"
        )
        joined = (
            replicate_cells("l", probing, "r", False)
            .join(right_cells, join_keys, "left")
            .where("block_l = block_r OR cell_r IS NOT NULL")
        )
        return [
            joined.withColumns({"cell_r": coalesce("cell_r", "cell_l"), "tile": lit(0)})
        ]

    def _cell(self, columns: Sequence[str]) -> Column:
        return collect_list(struct(*columns))

    def _n_tasks(self, spark: SparkSession) -> int:
        return get_shuffle_partitions(spark)


@dataclass(frozen=True)
class _Stripes(_Grids):
    """Grid layout that shuffles each pair to the stripe of whichever id sorts first.

    Attributes:
        n_stripes: The stripe count, chosen so that each stripe fits in a task.
        n_waves: The number of waves needed at ``PAIRS_PER_WAVE`` each.
        by_id: The hot ids, which have too many tokens for one stripe. They sort after all others.
    """

    n_stripes: int
    n_waves: int
    by_id: SkewedKey

    @classmethod
    def plan(cls, flagged: DataFrame, stats: _PairLoad) -> Self | None:
        """Size the layout; return ``None`` if there are fewer ids than stripes.

        With so few ids, pairs repeat often enough for partial aggregation to work in plain grids.
        """
        spark = flagged.sparkSession
        n_stripes = task_count(spark, stats.n_pairs)
        if flagged.agg(approx_count_distinct("id")).first()[0] < n_stripes:
            return None
        return cls(
            n_stripes,
            compute_wave_count(spark, stats.n_pairs),
            SkewedKey.measure(flagged, "id"),
        )

    def meetings(self, cells: DataFrame, probing: bool) -> list[DataFrame]:
        """Partition pairs by stripe. Pairs of two hot ids stay in grids and are returned separately."""
        _, *columns = _fields(cells, "cell")
        (cell_pairs,) = super().meetings(cells, probing)
        striped = self._gather(cell_pairs, columns)
        if len(self.by_id.hot_hashes) < 2:
            return [striped]
        hot = cells.withColumn("cell", expr("filter(cell, entry -> entry._hot)"))
        return [
            striped,
            *super().meetings(
                _drop_entry_fields(hot.where("size(cell) > 0"), "_hot"), probing
            ),
        ]

    def _gather(self, met: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Shuffle each entry to its stripe, with the entries of the paired cell that sort after it.

        These partners are stored as one array per column, which compresses well and allows column
        pruning.
        """
        arrays = [f"_partners_{name}" for name in columns]
        sides = "if(block_l = block_r, array(true), array(true, false))"
        n_earlier = """if(is_alone, place + 1,
            size(filter(slice(_partners_id, 1, n_cool), partner -> partner <= entry.id)))"""
        directed_pairs = met.selectExpr("*", f"explode({sides}) AS is_left").selectExpr(
            "token",
            "block_l = block_r AS is_alone",
            "if(is_left, cell_l, cell_r) AS own",
            "if(is_left, cell_r, cell_l) AS other",
        )
        entries = directed_pairs.selectExpr(
            "token",
            "is_alone",
            "own",
            "size(array_remove(other._hot, true)) AS n_cool",
            *(
                f"other.{name} AS {array_col}"
                for name, array_col in zip(columns, arrays)
            ),
        ).select("*", posexplode("own").alias("place", "entry"))
        shuffle_input = (
            entries.where("NOT entry._hot")
            # Use a generator so the count is not re-evaluated for the filter and for each array.
            .selectExpr(
                "token", "entry", *arrays, f"stack(1, {n_earlier}) AS n_earlier"
            )
            .where("n_earlier < size(_partners_id)")
            .select(
                hash_salt(self.n_stripes, "entry.id").alias("tile"),
                "token",
                *(f"entry.{name}" for name in columns),
                *(
                    expr(f"slice({x}, n_earlier + 1, size({x}) - n_earlier) {x}")
                    for x in arrays
                ),
            )
        )
        partners = (
            col(array_col).alias(name) for name, array_col in zip(columns, arrays)
        )
        return shuffle_input.repartitionById(self.n_stripes, "tile").select(
            "tile",
            "token",
            lit(0).alias("block_l"),
            lit(1).alias("block_r"),
            array(struct(*columns)).alias("cell_l"),
            arrays_zip(*partners).alias("cell_r"),
        )

    def _cell(self, columns: Sequence[str]) -> Column:
        return sort_array(
            collect_list(struct(self.by_id.is_hot.alias("_hot"), *columns))
        )

    def _n_tasks(self, spark: SparkSession) -> int:
        return max(get_shuffle_partitions(spark), self.n_stripes // STRIPES_PER_SENDER)


def _fields(cells: DataFrame, cell: str) -> list[str]:
    return cells.schema[cell].dataType.elementType.names


def _drop_entry_fields(cells: DataFrame, *fields: str) -> DataFrame:
    if not fields:
        return cells
    return cells.withColumn(
        "cell", F.transform("cell", lambda entry: entry.dropFields(*fields))
    )


def _is_required_cell_pair(probing: bool) -> Column:
    """Return a filter that drops mirrored pairs, since regular cells match in both orders."""
    return lit(True) if probing else col("block_l") <= col("block_r")


def fill_missing_flags(entries: DataFrame) -> DataFrame:
    """Ensure that every ``FLAGS`` column exists, defaulting missing or null values to false."""
    existing = {
        name: coalesce(name, lit(False)) for name in FLAGS if name in entries.columns
    }
    return entries.withColumns(dict.fromkeys(FLAGS, lit(False)) | existing)


def entry_kind() -> Column:
    """Encode an entry's flags as an integer bitmask."""
    return expr(
        " + ".join(f"{1 << bit} * int({name})" for bit, name in enumerate(FLAGS))
    )


def count_pairs_per_token(flagged: DataFrame) -> DataFrame:
    """Count each token's entries (``n_entries``, ``by_kind``) and their pairs (``n_pairs``)."""
    unflagged_term = "by_kind[0] * (by_kind[0] - 1D) / 2"
    kind_pairs = combinations(range(N_KINDS), 2)
    cross_terms = (
        f"1D * by_kind[{a}] * by_kind[{b}]" for a, b in kind_pairs if not a & b
    )
    by_kind = array(*(count_if(col("kind") == kind) for kind in range(N_KINDS)))
    return (
        flagged.select("token", entry_kind().alias("kind"))
        .groupBy("token")
        .agg(F.count("*").alias("n_entries"), by_kind.alias("by_kind"))
        .withColumn("n_pairs", expr(" + ".join([unflagged_term, *cross_terms])))
    )


def _join_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join left and right cells on token, excluding pairs of two passive or two bystander cells.

    Lane 0 joins active cells to all cells, and lane 1 joins passive cells to active ones.
    """

    def add_suffix(suffix: str) -> list[str]:
        return [
            f"{name} AS {name}_{suffix}"
            for name in ("block", "hot", "bystander", "cell")
        ]

    keys = ["token", "lane", "salt"]
    left = left.withColumns(
        {"lane": expr("int(passive)"), "salt": expr("block % n_salts")}
    )
    right = right.withColumn("lane", explode_salts(expr("if(passive, 1, 2)")))
    right = right.withColumn("salt", explode_salts(col("n_salts")))
    joined = left.selectExpr(*keys, *add_suffix("l")).join(
        right.selectExpr(*keys, *add_suffix("r")), keys
    )
    return joined.where("NOT (bystander_l AND bystander_r)")


def _unpack(met: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode cell pairs into one row per entry pair, replacing cell metadata with entry columns."""
    met = met.selectExpr(
        "tile", "token", "block_l != block_r _across_blocks", "cell_l", "cell_r"
    )
    for side in "lr":
        aliases = [f"{name}_{side}" for name in columns]
        met = met.select("*", inline(f"cell_{side}").alias(*aliases))
    return met


def _order_pair_by_id(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return pairs.selectExpr(
        "tile",
        "token",
        *(f"if(id_l < id_r, {name}_l, {name}_r) AS {name}_a" for name in columns),
        *(f"if(id_l < id_r, {name}_r, {name}_l) AS {name}_b" for name in columns),
    )
