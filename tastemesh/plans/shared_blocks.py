"""Blocks of entries that are written once and read by all of their tiles.

When a token has entries in most blocks, each entry is needed in most tiles of its own block, and
replicating it per tile would make disk usage grow faster than the input. Instead, each block is
sorted by token and packed into one row, and these few rows are self-joined. A task reads two of
them and keeps the entries whose token appears in both.

A hot id with more entries than fit in a block gets a dedicated last block. That block is split into
*pieces*, which a tile filters one at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from tastemesh.functions.columns import Columns, hash_ids, concat_columns, take
from tastemesh.functions.meetings import decompress_array, compress_array
from tastemesh.plans import parcels


def distribute_blocks(
    entries: DataFrame, n_blocks: int, n_pieces: int, schema: pa.Schema
) -> DataFrame:
    """Return one partition of packed blocks per tile. Entries flagged ``hot`` are split into pieces."""

    def assign_groups(rows: Columns) -> np.ndarray:
        pieces = n_blocks + hash_ids(rows["token"]) % max(n_pieces, 1)
        return np.where(rows["hot"], pieces, hash_ids(rows["id"]) % n_blocks)

    packed_schema = pa.schema([("block", pa.int32()), *list(schema)[2:]])
    pack_block = parcels.on_whole_group(partial(_pack, n_blocks))
    blocks = (
        parcels.apply_to_packed_groups(
            parcels.pack_rows(entries, assign_groups),
            n_blocks + n_pieces,
            pack_block,
            packed_schema,
        )
        .repartitionById(n_blocks + bool(n_pieces), "block")
        .groupBy("block")
        .agg(collect_list(struct(*packed_schema.names[1:])))
    )
    sides_expr = "if(low = high, array(0), array(-1, 1))"
    return (
        blocks.toDF("low", "left")
        .hint("shuffle_replicate_nl")
        .join(blocks.toDF("high", "right"), expr("low <= high"))
        .selectExpr("*", f"explode({sides_expr}) AS side")
        .selectExpr(
            "int(high * (high + 1) div 2 + low) AS tile",
            "side",
            "inline(if(side > 0, `right`, `left`))",
        )
    )


def unpack_blocks(
    rows: list[dict], types: dict[str, type[np.generic]]
) -> tuple[Columns, np.ndarray]:
    """Return a tile's entries with a matching token, and their sides: -1 and 1, or 0 for one block."""

    def decode_row(row: dict) -> Columns:
        columns = {
            name: decompress_array(row[f"packed_{name}"], row["n_entries"], types[name])
            for name in types
        }
        return columns | {"token": columns["token"].cumsum()}

    left_row, *right_rows = sorted(rows, key=lambda row: row["side"])
    left = decode_row(left_row)
    right = []
    is_matched = np.zeros(left_row["n_entries"], bool)
    if not right_rows:
        return left, np.zeros(left_row["n_entries"], np.int8)
    for piece in map(decode_row, right_rows):
        is_matched |= _isin_sorted(left["token"], piece["token"])
        right.append(
            take(piece, np.flatnonzero(_isin_sorted(piece["token"], left["token"])))
        )
    entries = concat_columns([take(left, np.flatnonzero(is_matched)), *right])
    sides = np.ones(len(entries["token"]), np.int8)
    sides[: is_matched.sum()] = -1
    return entries, sides


def _pack(n_blocks: int, entries: Columns) -> dict[str, list]:
    block = (
        n_blocks if entries.pop("hot")[0] else hash_ids(entries["id"][:1])[0] % n_blocks
    )
    order = np.argsort(entries["token"])
    row = {"block": int(block), "n_entries": len(order)}
    for name, values in entries.items():
        encoded = (
            np.diff(values[order], prepend=0) if name == "token" else values[order]
        )
        row[f"packed_{name}"] = compress_array(encoded)
    return {name: [value] for name, value in row.items()}


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    return sorted_tokens.take(sorted_tokens.searchsorted(tokens), mode="clip") == tokens
