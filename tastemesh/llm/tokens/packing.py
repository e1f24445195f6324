"""Sequence packing of tokenized documents using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split. Pieces are hash-partitioned into shards
that are packed independently. Each shard has about the same length distribution, so packing
efficiency is close to that of a single global pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tastemesh.llm.common.batches import Columns, map_partitions, map_slices
from tastemesh.llm.common.joins import materialize_and_cleanup
from tastemesh.llm.common.ragged import RaggedArray, spans
from tastemesh.llm.tokens.chunks import ID_TYPE, ChunkEncoder, sanitize_texts
from tastemesh.plans.sizing import get_shuffle_partitions
from tastemesh.plans.skew import hash_salt

CONTEXT_LENGTH = 4096

# Use smaller slices for encoding, since the worker also holds the tokenizer and its cache.
TEXT_SLICE_BYTES = 1024 * 1024

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_SCHEMA = "sequence_id long, offset long"


def tokenize_and_split(
    documents_df: DataFrame,
    encoder: ChunkEncoder,
    end_id: int,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full windows and a remainder.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` in tokens, the
    document's total ``doc_tokens``, and the piece's ``ids`` as little-endian unsigned 32-bit
    integers. Each input row is treated as a document regardless of its ID. Null or empty text
    produces only the end token. Other columns are dropped. Empty input produces empty output.
    """
    split_fn = partial(
        _split_slice, encoder.shared(documents_df.sparkSession), end_id, window
    )
    return map_slices(
        sanitize_texts(documents_df), split_fn, PIECE_SCHEMA, TEXT_SLICE_BYTES
    )


def pack_pieces(
    pieces_df: DataFrame, window: int = CONTEXT_LENGTH, pieces_per_shard: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Within each shard, pieces are placed in the best-fitting open window in descending order of
    length, with ties broken by ``doc_id`` and ``start``. Pieces in a sequence are contiguous from
    offset 0. Sequence IDs are unique but not consecutive. A ``length`` outside 1 to ``window``
    raises an error. Empty input produces empty output.
    """
    placement_schema = StructType.fromDDL(PLACEMENT_SCHEMA)
    pieces_df = materialize_and_cleanup(pieces_df.drop(*placement_schema.names))
    n_shards = max(math.ceil(pieces_df.count() / pieces_per_shard), 1)
    n_partitions = min(n_shards, get_shuffle_partitions(pieces_df.sparkSession))
    shard = hash_salt(n_shards, "doc_id", "start", "length")
    sorted_df = (
        pieces_df.select(shard.alias("shard"), struct("*").alias("piece"))
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions(
            "shard", desc("piece.length"), "piece.doc_id", "piece.start"
        )
    )
    schema = StructType(pieces_df.schema.fields + placement_schema.fields)
    return map_partitions(sorted_df, partial(_pack, window, n_shards), schema)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and the token ``ids``. The IDs are
    padded to ``window`` unless ``n_tokens`` is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(
                token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
            ).alias("ids"),
        )
    )


class OpenWindows:
    """The open windows of one shard, indexed by remaining capacity for best-fit lookup.

    The index is a segment tree with one leaf per capacity. A node is true if any window's remaining
    capacity falls within the node's range.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._n_leaves = 1 << window.bit_length()
        self._tree = [False] * (2 * self._n_leaves)
        self._by_capacity: dict[int, list[int]] = defaultdict(list)
        self._n_windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting window and return the window index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece must have 1 to {self._window} tokens, not {length}"
            )
        if capacity := self._tightest(length):
            window_index = self._by_capacity[capacity].pop()
            self._refresh(capacity)
        else:
            window_index = self._n_windows
            capacity = self._window
            self._n_windows += 1
        if capacity > length:
            self._by_capacity[capacity - length].append(window_index)
            self._refresh(capacity - length)
        return window_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        """Return the smallest remaining capacity of at least ``length``, or 0 if there is none."""
        node = self._n_leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return 0
            node += 1
        while node < self._n_leaves:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        return node - self._n_leaves

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        is_open = bool(self._by_capacity[capacity])
        while node and self._tree[node] != is_open:
            self._tree[node] = is_open
            is_open = is_open or self._tree[node ^ 1]
            node //= 2


def _split_slice(
    encoder: Broadcast, end_id: int, window: int, rows: pa.RecordBatch
) -> Columns:
    encoded = encoder.value.encode_texts(rows["text"])
    token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
        ID_TYPE, copy=False
    )
    doc_tokens = encoded.lengths + 1
    n_pieces = -(-doc_tokens // window)
    starts = RaggedArray.of_lengths(window * spans(0, n_pieces), n_pieces)
    lengths = np.minimum(starts.spread(doc_tokens) - starts.values, window)
    return {
        "doc_id": rows["doc_id"].take(starts.rows),
        "start": starts.values,
        "length": lengths,
        "doc_tokens": starts.spread(doc_tokens),
        "ids": RaggedArray.of_lengths(token_ids, lengths).to_binary(),
    }


def _pack(
    window: int, n_shards: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack a stream of sorted pieces, keeping only the current shard's open windows in memory."""
    current_shard, windows = None, OpenWindows(window)
    for rows in slices:
        pieces = pa.RecordBatch.from_struct_array(rows["piece"])
        sequence_ids, offsets = [], []
        for shard, length in zip(
            rows["shard"].to_pylist(), pieces["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                windows = OpenWindows(window)
            window_index, offset = windows.place(length or 0)
            sequence_ids.append(window_index * n_shards + shard)
            offsets.append(offset)
        passthrough_columns = dict(zip(pieces.column_names, pieces.columns))
        yield {**passthrough_columns, "sequence_id": sequence_ids, "offset": offsets}
