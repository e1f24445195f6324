"""Pair generation for large inputs, without shuffling a row per pair.

A tile in ``plans.tiling`` keeps all its pairs in a hash table, so a large input needs so many tasks
that nearly every co-occurrence of two entries is shuffled separately. A *packed* tile stores only
its entries, as arrays, and generates their pairs a few ids at a time. Its two blocks of ids can
therefore have millions of entries each.

Usually a tile needs a large fraction of its two blocks and reads them in full
(``plans.shared_blocks``). Otherwise an entry is replicated once per block in which its token has a
match. In that case Spark first partitions the entries by token, then shuffles them to their tiles
as *packed batches*: rows holding the compressed columns of some entries of one block.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh.functions.columns import Columns, hash_ids
from tastemesh.functions.meetings import (
    Cooccurrences,
    find_cooccurrences,
    factorize,
    decompress_array,
    compress_array,
)
from tastemesh.plans.parcels import (
    PACKED_BATCH_SCHEMA,
    lots,
    pack_by_group,
    apply_to_packed_groups,
)
from tastemesh.plans.shared_blocks import distribute_blocks, unpack_blocks
from tastemesh.plans.sizing import get_input_bytes, task_count
from tastemesh.plans.skew import SkewedKey
from tastemesh.plans.tiling import (
    FLAGS,
    entry_kind,
    count_pairs_per_token,
    fill_missing_flags,
)
from tastemesh.settings import ENTRIES_PER_BLOCK, PACKED_INPUT_BYTES
from tastemesh.shipping import settle_worker, ship_package

ARRAY_TYPES = {
    "bigint": np.int64,
    "int": np.int32,
    "double": np.float64,
    "boolean": np.bool_,
}

# With more blocks than this, batches would be too small to benefit from packing.
MAX_BLOCKS = 128

# Pairs cost a packed tile time but not memory, so it handles the pairs of this many regular tasks.
TASKS_PER_TILE = 8

# A token with more than this fraction of a block's entries is salted across partitions.
WHOLE_TOKEN_SHARE = 0.125

SENDERS_PER_BLOCK = 2

# Gathered rows are stored as arrays, so one task handles the pairs of this many regular tasks.
TASKS_PER_GROUP = 2

# Tiles read whole blocks if they need at least this fraction of the entries, on average.
MIN_NEEDED_SHARE = 0.125

# Whole blocks are not read if a single id has more than this many blocks' worth of entries.
MAX_PIECES = 12

TileFunction = Callable[[Columns, Cooccurrences], Columns]


def should_pack(df: DataFrame) -> bool:
    """Return whether the DataFrame's input size is known to exceed ``PACKED_INPUT_BYTES``."""
    return (get_input_bytes(df) or 0) > PACKED_INPUT_BYTES.get(df.sparkSession)


@dataclass(frozen=True)
class PackedTiles:
    """Packed entries, partitioned by the tile in which they are paired.

    Attributes:
        parcels: The packed batches, with one partition per tile.
        types: The NumPy dtype of each column carried with an entry.
        are_shared: Whether the packed batches are whole blocks.
        n_blocks: The number of blocks into which the ids are hashed.
        n_pairs: The number of co-occurrences of two entries.
        largest: The maximum number of entries per token.
    """

    parcels: DataFrame
    types: dict[str, type[np.generic]]
    are_shared: bool
    n_blocks: int
    n_pairs: float
    largest: int

    @classmethod
    def plan(
        cls, entries: DataFrame, are_sorted: bool = False, hubs_above: int | None = None
    ) -> Self | None:
        """Pack entries in the ``pair_streams`` input format, or return ``None`` to fall back to it.

        ``pair_streams`` is better for small inputs, non-numeric columns, beyond ``MAX_BLOCKS``, and
        if two ids may share more tokens than fit in a block. Nulls become NaN, 0 or false.

        Set ``are_sorted`` if the pairs are sorted downstream, to limit a tile to what fits in a task.
        Given ``hubs_above``, also return ``None`` if tokens with more entries produce most pairs.
        """
        spark = entries.sparkSession
        column_types = dict(entries.drop("token", *FLAGS).dtypes)
        is_numeric = column_types["id"] == "bigint" and set(
            column_types.values()
        ) <= set(ARRAY_TYPES)
        if not is_numeric or not should_pack(entries):
            return None

        flagged = fill_missing_flags(entries)
        block_size = ENTRIES_PER_BLOCK.get(spark)
        if (token_type := dict(entries.dtypes)["token"]) not in ARRAY_TYPES:
            flagged = flagged.withColumn("token", col("token").cast("string"))
        is_large = f"n_entries > {math.ceil(block_size * WHOLE_TOKEN_SHARE)}"
        is_hub = "false" if hubs_above is None else f"n_entries > {hubs_above}"
        stats = count_pairs_per_token(flagged).selectExpr(
            "zeroifnull(sum(n_pairs))",
            "zeroifnull(sum(n_entries) FILTER (WHERE n_pairs > 0))",
            f"zeroifnull(sum(n_entries) FILTER (WHERE n_pairs > 0 OR NOT {is_large}))",
            f"collect_list(token) FILTER (WHERE {is_large} AND n_pairs > 0)",
            f"collect_list(token) FILTER (WHERE {is_large} AND n_pairs = 0)",
            f"zeroifnull(sum(least(2 * n_pairs, n_entries * {MAX_BLOCKS})))",
            "zeroifnull(max(n_entries))",
            f"zeroifnull(sum(n_pairs) FILTER (WHERE {is_hub}))",
        )
        (
            n_pairs,
            n_paired,
            n_shuffled,
            salted_tokens,
            skipped_tokens,
            max_copies,
            max_token_entries,
            n_hub_pairs,
        ) = stats.first()
        n_tasks = task_count(spark, n_pairs if are_sorted else n_pairs / TASKS_PER_TILE)
        n_blocks = math.ceil(max(math.sqrt(2 * n_tasks), n_paired / block_size))
        if n_blocks > MAX_BLOCKS or 2 * n_hub_pairs > n_pairs:
            return None
        id_key = SkewedKey(("id",))
        if n_paired > 2 * block_size:
            id_key = SkewedKey.sift(entries, "id", above=block_size)
            if len(id_key.hot_hashes) > 1:
                return None

        integer_columns = [
            name for name, dtype in column_types.items() if dtype in ("bigint", "int")
        ]
        types = {name: ARRAY_TYPES[dtype] for name, dtype in column_types.items()}
        schema = pa.schema(
            dict.fromkeys(["tile", "side", "n_entries"], pa.int32())
            | {f"packed_{name}": pa.binary() for name in ("token", "kind", *types)}
        )
        shuffle_input = (
            flagged.where(~col("token").isin(skipped_tokens))
            .fillna(0, integer_columns)
            .fillna(False)
            .select("token", *column_types, entry_kind().cast("tinyint").alias("kind"))
        )
        ship_package(spark)
        if (
            token_type == "bigint"
            and max_copies >= MIN_NEEDED_SHARE * n_blocks * n_shuffled
        ):
            n_pieces = math.ceil(
                shuffle_input.where(id_key.is_hot).count() / block_size
            )
            if n_pieces <= MAX_PIECES and n_shuffled <= 2 * n_blocks * block_size:
                with_hot_flag = shuffle_input.withColumn("hot", id_key.is_hot)
                shared_blocks = distribute_blocks(
                    with_hot_flag, n_blocks, n_pieces, schema
                )
                return cls(
                    shared_blocks, types, True, n_blocks, n_pairs, max_token_entries
                )

        salted_position = (
            array_position(lit(salted_tokens), col("token"))
            if salted_tokens
            else lit(0)
        )
        n_map_tasks = max(
            math.ceil(SENDERS_PER_BLOCK * n_shuffled / block_size), n_blocks
        )
        packed_batches = (
            shuffle_input.withColumn("place", salted_position)
            .repartition(n_map_tasks, "token", when(col("place") > 0, col("id")))
            .mapInArrow(partial(_send, n_blocks, schema), from_arrow_schema(schema))
            .repartitionById(_tile_index(n_blocks, 0), "tile")
        )
        return cls(packed_batches, types, False, n_blocks, n_pairs, max_token_entries)

    def map(self, tile_fn: TileFunction, schema: pa.Schema) -> DataFrame:
        """Apply ``tile_fn`` to each tile's entries and each batch of their co-occurrences."""
        process_tiles = self._steps(tile_fn)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in process_tiles(batches):
                yield pa.record_batch(
                    [columns[name] for name in schema.names], schema=schema
                )

        return self.parcels.mapInArrow(map_partition, from_arrow_schema(schema))

    def gather(
        self,
        tile_fn: TileFunction,
        key: Sequence[str],
        combine_fn: Callable[[Columns], Columns],
        reduce_fn: Callable[[Iterator[Columns]], Iterable[Columns]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Shuffle the rows that ``map`` would return by key, using ``plans.parcels``.

        The key must start with one of a pair's ids. Each block has its own groups, so a tile emits
        only a few large packed batches. ``combine_fn`` is applied to each chunk before the shuffle,
        and ``reduce_fn`` to each group after it, as in ``apply_to_packed_groups``.
        """
        process_tiles = self._steps(tile_fn)
        n_blocks = self.n_blocks
        n_tasks = task_count(self.parcels.sparkSession, self.n_pairs / TASKS_PER_GROUP)
        groups_per_block = math.ceil(n_tasks / n_blocks)

        def assign_groups(chunk: Columns) -> np.ndarray:
            key_hash, block = np.divmod(hash_ids(chunk[key[0]]), n_blocks)
            key_hash += sum(hash_ids(chunk[name]) for name in key[1:])
            return block * groups_per_block + key_hash % groups_per_block

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pack_by_group(combine_fn(chunk), assign_groups)
                for chunk in lots(process_tiles(batches))
            )

        packed_batches = self.parcels.mapInArrow(
            pack_partition, from_arrow_schema(PACKED_BATCH_SCHEMA)
        )
        return apply_to_packed_groups(
            packed_batches, n_blocks * groups_per_block, reduce_fn, schema
        )

    def _steps(
        self, tile_fn: TileFunction
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]]:
        types = {"token": np.int64, "kind": np.int8, **self.types}
        unpack = unpack_blocks if self.are_shared else _unpack

        def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows_by_tile = {}
            for row in (row for batch in batches for row in batch.to_pylist()):
                rows_by_tile.setdefault(row["tile"], []).append(row)
            for tile_rows in rows_by_tile.values():
                entries, sides = unpack(tile_rows, types)
                right = np.flatnonzero(sides > 0) if sides.any() else None
                for cooccurrences in find_cooccurrences(
                    entries, np.flatnonzero(sides <= 0), right
                ):
                    yield tile_fn(entries, cooccurrences)
            settle_worker()

        return process_tiles


def _tile_index(block: int, other_block: int) -> int:
    low, high = sorted((block, other_block))
    return high * (high + 1) // 2 + low


def _send(
    n_blocks: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each entry to the blocks with another entry for its token, or to all if it is salted.

    Tiles only compare tokens, so tokens are replaced with delta-encoded surrogate keys.
    """
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    tokens = factorize(table["token"].combine_chunks()).astype(np.int64)
    blocks = hash_ids(table["id"].to_numpy()) % n_blocks
    order = np.argsort(blocks << 32 | tokens)
    columns = {
        name: table[name].to_numpy()[order]
        for name in table.column_names
        if name != "token"
    }
    tokens = tokens[order]
    blocks = blocks[order]
    salted_positions = columns.pop("place")
    token_keys = np.where(
        salted_positions > 0,
        -salted_positions,
        TaskContext.get().partitionId() << 32 | tokens,
    )
    offsets = blocks.searchsorted(np.arange(n_blocks + 1))

    def pack_batch(
        block: int, other_block: int, indices: np.ndarray
    ) -> dict[str, int | bytes]:
        return {
            "tile": _tile_index(block, other_block),
            "side": (block > other_block) - (block < other_block),
            "n_entries": len(indices),
            "packed_token": compress_array(np.diff(token_keys[indices], prepend=0)),
            **{
                f"packed_{name}": compress_array(values[indices])
                for name, values in columns.items()
            },
        }

    for other_block in range(n_blocks):
        token_counts = np.bincount(
            tokens[slice(*offsets[other_block:][:2])], minlength=tokens.max() + 1
        )
        needed = np.flatnonzero(
            (token_counts[tokens] > (blocks == other_block)) | (salted_positions > 0)
        )
        by_block = enumerate(np.split(needed, needed.searchsorted(offsets[1:-1])))
        packed_batches = [
            pack_batch(block, other_block, indices)
            for block, indices in by_block
            if len(indices)
        ]
        yield pa.RecordBatch.from_pylist(packed_batches, schema)
    settle_worker()


def _unpack(
    parcels: list[dict], types: dict[str, type[np.generic]]
) -> tuple[Columns, np.ndarray]:
    """Return a tile's entries and their sides: -1 and 1, or 0 if a block is paired with itself."""

    def decode_column(name: str) -> np.ndarray:
        parts = [
            decompress_array(row[f"packed_{name}"], row["n_entries"], types[name])
            for row in parcels
        ]
        return np.concatenate(
            [part.cumsum() for part in parts] if name == "token" else parts
        )

    sides = np.array([row["side"] for row in parcels], np.int8)
    return {name: decode_column(name) for name in types}, sides.repeat(
        [row["n_entries"] for row in parcels]
    )
