"""Block-partitioned ALS ratings, cached so that iterations shuffle only vectors and equations.

The ratings are shuffled and packed once. In each iteration, a block receives its item vectors,
solves for its user vectors, and sends each item's partial normal equations to that item's *shard*.
The shard sums the partial equations, solves them, and returns the result to the source blocks. An
item therefore costs one row of sums per block, regardless of how many ratings it has.

In a large catalog, most items have only one or two ratings per block. Their row of sums, whose size
is quadratic in the rank, would be larger than the raw user vectors and ratings. In that case the
block sends the raw observations, and the shard aggregates them.

A user with too many ratings for one block is *split* across dedicated blocks. Split users are
solved on the shards in the same way, before the items are.

A *message* has a ``side``, a ``shard``, a ``block``, a list of ``ids`` and one row of ``values``
per id. All of its rows have the same type: vectors, observations or equations. Arrays are
serialized as binary, which Spark copies in bulk, whereas it converts lists to and from Arrow
element by element. Between tasks, messages are *encoded*: ids and values are losslessly compressed.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, flatten, transform, when
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh.functions.columns import hash_ids, deserialize_columns, serialize_columns
from tastemesh.functions.doubles import (
    decompress_ids,
    decompress_matrix,
    compress_ids,
    compress_matrix,
)
from tastemesh.functions.ridge import GroupContributions, Ridge
from tastemesh.functions.vectors import seeded_vector
from tastemesh.operators.ratings import select_rating_columns
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import SkewedKey, hash_salt
from tastemesh.schema import ITEMS, USERS
from tastemesh.session import without_adaptive_execution
from tastemesh.settings import RATINGS_PER_QUERY, RATINGS_PER_TASK
from tastemesh.shipping import settle_worker, ship_package

BLOCK_ARRAYS = {
    "user_ids": np.int64,
    "item_ids": np.int64,
    "users": np.int32,
    "items": np.int32,
    "ratings": np.float64,
}
BLOCK_SCHEMA = ", ".join(
    [
        "block int",
        *(f"{name} binary" for name in BLOCK_ARRAYS),
        "item_list array<bigint>",
    ]
)
MESSAGE_SCHEMA = pa.schema(
    {
        "side": pa.string(),
        "shard": pa.int32(),
        "block": pa.int32(),
        "ids": pa.binary(),
        "values": pa.binary(),
        "factor": pa.struct(
            {
                "id": pa.int64(),
                "n_ratings": pa.int64(),
                "features": pa.list_(pa.float32()),
            }
        ),
    }
)

# Sentinel block id for fitted model output. Each message has a ``factor``, not ids and values.
MODEL = -1

# Below this many ratings, task startup overhead exceeds the time spent solving.
MIN_RATINGS_PER_TASK = 100_000

# Approximate number of ratings per shard. Each contributes at most one row of equations.
RATINGS_PER_SHARD = 1_000_000

ITERATIONS_PER_QUERY = 10


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings packed into cached blocks. Created by ``blocked``.

    Attributes:
        spark: Session of the input ratings. The blocks' own session has AQE disabled.
        packed: One cached row of ``BLOCK_SCHEMA`` per block, in ``n_tasks`` partitions.
        n_tasks: Number of partitions that hold the blocks.
        n_shards: Number of shards, each processed by one task.
        split_blocks: Ids of the blocks that hold the ratings of split users.
        n_ratings: Total number of ratings across all blocks.
    """

    spark: SparkSession
    packed: DataFrame
    n_tasks: int
    n_shards: int
    split_blocks: range
    n_ratings: int

    @property
    def iterations_per_query(self) -> int:
        """Number of iterations to chain in a single query.

        With split users this is 1: an iteration reads its input twice, so it must be materialized.
        """
        iteration_budget = max(
            RATINGS_PER_QUERY.get(self.spark) // max(self.n_ratings, 1), 1
        )
        return 1 if self.split_blocks else min(iteration_budget, ITERATIONS_PER_QUERY)

    def seeded_items(self, rank: int, seed: int) -> DataFrame:
        """Build the messages that send each block its initial item vectors."""
        vectors = transform("item_list", lambda item: seeded_vector(item, rank, seed))
        values = flatten(vectors).cast("array<double>").alias("values")
        initial_vectors = self.packed.select(
            "block", col("item_list").alias("ids"), values
        )
        return initial_vectors.mapInArrow(
            _route_vectors, from_arrow_schema(MESSAGE_SCHEMA)
        )

    def iterate(
        self, item_vectors: DataFrame, ridge: Ridge, publish: bool
    ) -> DataFrame:
        """Run one iteration and return new item vectors, plus ``MODEL`` messages if ``publish``."""
        step = _Step(ridge, self.n_shards, publish)
        if not self.split_blocks:
            return self._exchange(self.packed, item_vectors, step.sum_items, step)
        is_split = col("block") >= self.split_blocks.start
        user_vectors = self._exchange(
            self.packed.where(is_split),
            item_vectors.where(is_split),
            step.sum_users,
            step,
        )
        input_vectors = item_vectors.where(~is_split).union(
            user_vectors.where(is_split)
        )
        result = self._exchange(self.packed, input_vectors, step.sum_items, step)
        return (
            result.union(user_vectors.where(col("block") == MODEL))
            if publish
            else result
        )

    def folded(self, messages: DataFrame) -> DataFrame:
        """Compact the output of ``iterate`` for storage by deduplicating vectors across blocks."""
        return self._recoded(messages, _pack_responses)

    def unfolded(self, compacted: DataFrame) -> DataFrame:
        """Expand the output of ``folded`` back into per-block item vector messages."""
        return self._recoded(compacted.where(col("block") != MODEL), _unpack_responses)

    def _recoded(self, messages: DataFrame, transform_fn: Callable) -> DataFrame:
        if self.n_ratings <= RATINGS_PER_TASK.get(self.spark):
            return messages
        return messages.mapInArrow(transform_fn, from_arrow_schema(MESSAGE_SCHEMA))

    def _exchange(
        self,
        blocks: DataFrame,
        vectors: DataFrame,
        aggregate_fn: Callable,
        step: "_Step",
    ) -> DataFrame:
        """Shuffle vectors to the blocks, then solve their partial equations on the shards."""
        schema = from_arrow_schema(MESSAGE_SCHEMA)
        vectors_by_block = vectors.repartitionById(self.n_tasks, "block").groupBy(
            "block"
        )

        def aggregate_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            return _encode_messages(
                aggregate_fn(_RatingBlock.of(block), _decode_messages(messages))
            )

        return (
            blocks.drop("item_list")
            .groupBy("block")
            .cogroup(vectors_by_block)
            .applyInArrow(aggregate_block, schema)
            .repartitionById(self.n_shards, "shard")
            .mapInArrow(step.answer, schema)
        )


@contextmanager
def blocked(train: DataFrame) -> Iterator[RatingBlocks]:
    """Partition ratings into blocks of about ``RATINGS_PER_TASK``, cached until the context exits.

    If an executor is lost, its blocks are recomputed from the materialized ratings.
    """
    spark = train.sparkSession
    train = materialize(select_rating_columns(train))
    ship_package(spark)
    block_size = RATINGS_PER_TASK.get(spark)
    n_cores = spark.sparkContext.defaultParallelism
    is_split = SkewedKey.measure(train, USERS.id, above=block_size).is_hot
    n_ratings, n_split_ratings = train.agg(count("*"), count_if(is_split)).first()

    # Use at least two partitions. Spark does not treat two single-partition inputs as
    # co-partitioned, and would reshuffle the blocks.
    parallelism = max(min(n_ratings // MIN_RATINGS_PER_TASK + 1, n_cores), 2)
    n_shards = max(math.ceil(n_ratings / RATINGS_PER_SHARD), parallelism // 2, 2)
    n_regular_blocks = max(
        math.ceil((n_ratings - n_split_ratings) / block_size), parallelism
    )
    split_blocks = range(
        n_regular_blocks, n_regular_blocks + math.ceil(n_split_ratings / block_size)
    )
    n_tasks = min(split_blocks.stop, max(n_shards, n_cores))

    split_block_id = n_regular_blocks + hash_salt(len(split_blocks) or 1, ITEMS.id)
    packed = (
        without_adaptive_execution(train)
        .withColumn(
            "block",
            when(is_split, split_block_id).otherwise(
                hash_salt(n_regular_blocks, USERS.id)
            ),
        )
        .repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(_pack, BLOCK_SCHEMA)
        .repartitionById(n_tasks, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        yield RatingBlocks(spark, packed, n_tasks, n_shards, split_blocks, n_ratings)
    finally:
        packed.unpersist()


def extract_factors(messages: DataFrame) -> DataFrame:
    """Extract ``side``, ``id``, ``n_ratings`` and ``features`` from the ``MODEL`` messages."""
    return messages.where(col("block") == MODEL).select("side", "factor.*")


class _RatingBlock(NamedTuple):
    """A row of ``BLOCK_SCHEMA``. ``users`` and ``items`` are indices into the sorted id arrays."""

    block: int
    user_ids: np.ndarray
    item_ids: np.ndarray
    users: np.ndarray
    items: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> Self:
        arrays = {
            name: _concat_from_binary(row[name], dtype)
            for name, dtype in BLOCK_ARRAYS.items()
        }
        return cls(row["block"][0].as_py(), **arrays)

    def by_user(self, item_vectors: np.ndarray) -> GroupContributions:
        """Return the observations keyed by user, sorted by that key."""
        return self._observations(self.users, item_vectors, self.items)

    def by_item(self, user_vectors: np.ndarray) -> GroupContributions:
        """Return the observations keyed by item, unsorted."""
        return self._observations(self.items, user_vectors, self.users)

    def _observations(
        self, groups: np.ndarray, vectors: np.ndarray, indices: np.ndarray
    ) -> GroupContributions:
        values = np.vstack([vectors.T.take(indices, axis=1), self.ratings])
        return GroupContributions(groups.astype(np.intp), values)


@dataclass(frozen=True)
class _Step:
    """Block-side and shard-side message handlers for one ALS iteration."""

    ridge: Ridge
    n_shards: int
    publish: bool

    def sum_users(self, block: _RatingBlock, messages: pa.Table) -> pa.Table:
        """Compute a block's partial normal equations for split users."""
        return self._report(
            USERS.name,
            block.block,
            block.user_ids,
            block.by_user(_sort_values_by_id(messages)),
        )

    def sum_items(self, block: _RatingBlock, messages: pa.Table) -> pa.Table:
        """Compute a block's partial item equations, first solving for user vectors if not given."""
        vectors = _sort_values_by_id(messages)
        outputs = []
        if messages["side"][0].as_py() == ITEMS.name:
            fitted = self.ridge.fit(len(block.user_ids), block.by_user(vectors))
            vectors = fitted[:, 1:]
            if self.publish:
                outputs.append(
                    self._to_shards(USERS.name, MODEL, block.user_ids, fitted)
                )
        outputs.append(
            self._report(
                ITEMS.name, block.block, block.item_ids, block.by_item(vectors)
            )
        )
        return pa.concat_tables(outputs)

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum and solve each id's partial equations, and send the solution to its source blocks."""
        messages = _decode_messages(pa.Table.from_batches(batches, MESSAGE_SCHEMA))
        for side in messages["side"].unique():
            yield from self._solve(
                messages.filter(pc.equal(messages["side"], side))
            ).to_batches()
        settle_worker()

    def _solve(self, messages: pa.Table) -> pa.Table:
        side, shard = (messages[name][0].as_py() for name in ("side", "shard"))
        sizes, n_values = _lengths(messages["ids"]), _lengths(messages["values"])
        ids, id_indices = np.unique(
            _concat_from_binary(messages["ids"], np.int64), return_inverse=True
        )
        source_blocks = messages["block"].to_numpy().astype(np.int64)
        if source_blocks[0] == MODEL:
            return _build_model_messages(side, shard, ids, _sort_values_by_id(messages))

        def get_contributions(width: int) -> GroupContributions:
            has_width = n_values // sizes == width
            values = _concat_from_binary(
                messages["values"].filter(has_width), np.float64
            ).reshape(-1, width)
            return GroupContributions(
                id_indices[has_width.repeat(sizes)], values.T
            ).in_order()

        fitted = self.ridge.fit(
            len(ids),
            get_contributions(self.ridge.rank + 1),
            get_contributions(self.ridge.width),
        )
        routing_keys = np.sort(source_blocks.repeat(sizes) * len(ids) + id_indices)
        source_blocks, id_indices = np.divmod(
            routing_keys[np.diff(routing_keys, prepend=-1) > 0], len(ids)
        )
        blocks, sizes = np.unique(source_blocks, return_counts=True)
        outputs = [
            _encode_messages(
                _build_messages(
                    side, shard, blocks, sizes, ids[id_indices], fitted[id_indices, 1:]
                )
            )
        ]
        if self.publish:
            outputs.append(_build_model_messages(side, shard, ids, fitted))
        return pa.concat_tables(outputs)

    def _report(
        self,
        side: str,
        source_block: int,
        ids: np.ndarray,
        observations: GroupContributions,
    ) -> pa.Table:
        """Emit each id's raw observations or its partial equations, whichever is smaller."""
        is_summed = np.bincount(observations.groups) > self.ridge.most_unsummed
        unsummed = observations.take(np.flatnonzero(~is_summed[observations.groups]))
        # Assigning unsummed observations to a dummy group 0 is faster than copying all the others.
        regrouped = observations._replace(
            groups=(is_summed * is_summed.cumsum())[observations.groups]
        )
        equations = self.ridge.equations(regrouped, 1 + is_summed.sum())[1:]
        outputs = [
            self._to_shards(
                side, source_block, ids[unsummed.groups], unsummed.values.T
            ),
            self._to_shards(side, source_block, ids[is_summed], equations),
        ]
        settle_worker()
        return pa.concat_tables(outputs)

    def _to_shards(
        self, side: str, source_block: int, ids: np.ndarray, rows: np.ndarray
    ) -> pa.Table:
        shard_ids = hash_ids(ids) % self.n_shards
        order = np.argsort(shard_ids, kind="stable")
        shards, sizes = np.unique(shard_ids, return_counts=True)
        return _build_messages(
            side, shards, source_block, sizes, ids[order], rows[order]
        )


def _pack(ratings: pa.Table) -> pa.Table:
    user_ids, user_indices = np.unique(
        ratings[USERS.id].cast(pa.int64()), return_inverse=True
    )
    item_ids, item_indices = np.unique(
        ratings[ITEMS.id].cast(pa.int64()), return_inverse=True
    )
    order = np.lexsort((item_indices, user_indices))
    rating_values = ratings["rating"].cast(pa.float64()).to_numpy()
    arrays = (
        user_ids,
        item_ids,
        user_indices[order],
        item_indices[order],
        rating_values[order],
    )
    binary_columns = (
        [array.astype(dtype).tobytes()]
        for array, dtype in zip(arrays, BLOCK_ARRAYS.values())
    )
    return pa.table(
        [ratings["block"][:1], *binary_columns, [item_ids]],
        [*_RatingBlock._fields, "item_list"],
    )


def _route_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, values = (batch[name].flatten().to_numpy() for name in ("ids", "values"))
        block_ids = batch["block"].to_numpy()
        sizes = batch["ids"].value_lengths().to_numpy()
        vectors = values.reshape(len(ids), -1)
        yield from _encode_messages(
            _build_messages(ITEMS.name, 0, block_ids, sizes, ids, vectors)
        ).to_batches()


def _pack_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a shard's responses into one row: distinct vectors, with a routing table in ``ids``."""
    messages = pa.Table.from_batches(batches, MESSAGE_SCHEMA)
    yield from messages.filter(pc.equal(messages["block"], MODEL)).to_batches()
    if responses := _decode_messages(
        messages.filter(pc.not_equal(messages["block"], MODEL))
    ):
        ids = _concat_from_binary(responses["ids"], np.int64)
        blocks = responses["block"].to_numpy().repeat(_lengths(responses["ids"]))
        vectors = _concat_from_binary(responses["values"], np.float64).reshape(
            len(ids), -1
        )
        payload = {
            "ids": pa.array([serialize_columns({"block": blocks, "id": ids})]),
            "values": pa.array(
                [vectors[np.unique(ids, return_index=True)[1]].tobytes()]
            ),
        }
        yield from _build_message_table(ITEMS.name, 0, 0, 1, payload).to_batches()


def _unpack_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        routes = deserialize_columns(row["ids"])
        unique_ids, id_indices = np.unique(routes["id"], return_inverse=True)
        vectors = np.frombuffer(row["values"], np.float64).reshape(len(unique_ids), -1)[
            id_indices
        ]
        blocks, sizes = np.unique(routes["block"], return_counts=True)
        order = np.argsort(routes["block"], kind="stable")
        responses = _build_messages(
            ITEMS.name, 0, blocks, sizes, routes["id"][order], vectors[order]
        )
        yield from _encode_messages(responses).to_batches()


def _encode_messages(messages: pa.Table) -> pa.Table:
    """Compress the ids and values of each message.

    A user's observations are contiguous, so that user's vector is stored only once per message.
    """

    def compress(id_bytes: bytes, value_bytes: bytes) -> tuple[bytes, bytes]:
        ids = np.frombuffer(id_bytes, np.int64)
        values = np.frombuffer(value_bytes, np.float64).reshape(len(ids), -1)
        return compress_ids(ids), compress_matrix(values)

    return _transform_payloads(messages, compress)


def _decode_messages(messages: pa.Table) -> pa.Table:
    def decompress(id_bytes: bytes, value_bytes: bytes) -> tuple[bytes, bytes]:
        values = decompress_matrix(value_bytes)
        return decompress_ids(id_bytes, len(values)).tobytes(), values.tobytes()

    return _transform_payloads(messages, decompress)


def _transform_payloads(messages: pa.Table, transform_fn: Callable) -> pa.Table:
    payloads = [
        transform_fn(x.as_py(), y.as_py())
        for x, y in zip(messages["ids"], messages["values"])
    ]
    for name, column in zip(("ids", "values"), zip(*payloads)):
        field_index = MESSAGE_SCHEMA.get_field_index(name)
        messages = messages.set_column(field_index, name, pa.array(column, pa.binary()))
    return messages


def _build_messages(
    side: str,
    shards: np.ndarray | int,
    blocks: np.ndarray | int,
    sizes: np.ndarray,
    ids: np.ndarray,
    values: np.ndarray,
) -> pa.Table:
    """Split ids and their value rows into consecutive messages of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    payload = {
        "ids": _split_to_binary(ids, offsets),
        "values": _split_to_binary(values, offsets * values.shape[1]),
    }
    return _build_message_table(side, shards, blocks, len(sizes), payload)


def _build_model_messages(
    side: str, shard: int, ids: np.ndarray, fitted: np.ndarray
) -> pa.Table:
    counts = fitted[:, 0].astype(np.int64)
    vectors = fitted[:, 1:].astype(np.float32)
    features = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1])
    factors = pa.record_batch({"id": ids, "n_ratings": counts, "features": features})
    return _build_message_table(
        side, shard, MODEL, len(ids), {"factor": factors.to_struct_array()}
    )


def _build_message_table(
    side: str,
    shards: np.ndarray | int,
    blocks: np.ndarray | int,
    n_messages: int,
    payload: dict[str, pa.Array],
) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(n_messages, field.type) for field in MESSAGE_SCHEMA
    }
    routing_columns = {
        "side": pa.repeat(side, n_messages),
        "shard": np.full(n_messages, shards, np.int32),
        "block": np.full(n_messages, blocks, np.int32),
    }
    return pa.table(null_columns | routing_columns | payload).cast(MESSAGE_SCHEMA)


def _sort_values_by_id(messages: pa.Table) -> np.ndarray:
    ids = _concat_from_binary(messages["ids"], np.int64)
    return _concat_from_binary(messages["values"], np.float64).reshape(len(ids), -1)[
        np.argsort(ids)
    ]


def _split_to_binary(array: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at the given element offsets into one binary value per slice."""
    buffers = map(pa.py_buffer, [offsets * array.itemsize, array.ravel()])
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def _concat_from_binary(column: pa.ChunkedArray, kind: type[np.number]) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in column), kind)


def _lengths(column: pa.ChunkedArray) -> np.ndarray:
    """Return the number of ids or values in each message. Both are eight bytes wide."""
    return pc.binary_length(column).to_numpy() // 8
