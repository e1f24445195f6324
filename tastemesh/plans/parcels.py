"""Shuffle large numbers of narrow numeric rows as compressed columns.

Spark shuffles such a row in about twenty bytes. Here a task processes one *chunk* of rows at a time
and serializes the rows of each *group* into one *packed batch*, at about five bytes per row. Each
group is processed by one task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tastemesh.functions.columns import (
    Columns,
    columns_of,
    hash_ids,
    concat_columns,
    take,
    deserialize_columns,
    serialize_columns,
)
from tastemesh.shipping import settle_worker, ship_package

PACKED_BATCH_SCHEMA = pa.schema({"group": pa.int32(), "parcel": pa.binary()})

ROWS_PER_CHUNK = 1 << 20
ROWS_PER_BATCH = 1 << 16

Partitioner = Callable[[Columns], np.ndarray]


def lots(parts: Iterable[Columns]) -> Iterator[Columns]:
    """Rebatch the rows into non-empty chunks of about ``ROWS_PER_CHUNK`` rows."""
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(part)
        n_rows += len(next(iter(part.values())))
        if n_rows >= ROWS_PER_CHUNK:
            chunk = concat_columns(buffer)
            buffer = []
            n_rows = 0
            yield chunk
    if n_rows:
        yield concat_columns(buffer)


def pack_by_group(chunk: Columns, partitioner: Partitioner) -> pa.RecordBatch:
    """Serialize a chunk into one packed batch per group, preserving row order within each group."""
    groups = partitioner(chunk)
    sizes = np.bincount(groups)
    order = np.argsort(groups.astype(np.min_scalar_type(len(sizes))), kind="stable")
    payloads = [
        serialize_columns(take(chunk, indices))
        for indices in np.split(order, sizes.cumsum())
        if len(indices)
    ]
    return pa.record_batch(
        [np.flatnonzero(sizes), payloads], schema=PACKED_BATCH_SCHEMA
    )


def pack_rows(df: DataFrame, partitioner: Partitioner) -> DataFrame:
    """Serialize rows into packed batches. Only float columns may contain nulls, which become NaN."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pack_by_group(chunk, partitioner)
            for chunk in lots(map(columns_of, batches))
        )
        settle_worker()

    ship_package(df.sparkSession)
    return df.mapInArrow(pack_partition, from_arrow_schema(PACKED_BATCH_SCHEMA))


def apply_to_packed_groups(
    packed_batches: DataFrame,
    n_groups: int,
    reduce_fn: Callable[[Iterator[Columns]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Shuffle packed batches by group and apply ``reduce_fn`` to each group's deserialized rows."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            deserialize_columns(payload.as_py())
            for batch in batches
            for payload in batch["parcel"]
        )
        for columns in reduce_fn(parts):
            table = pa.table([columns[name] for name in schema.names], schema=schema)
            yield from table.to_batches(ROWS_PER_BATCH)
        settle_worker()

    return packed_batches.repartitionById(n_groups, "group").mapInArrow(
        reduce_partition, from_arrow_schema(schema)
    )


def on_whole_group(
    reduce_fn: Callable[[Columns], Columns],
) -> Callable[[Iterator[Columns]], list[Columns]]:
    """Wrap ``reduce_fn`` for ``apply_to_packed_groups`` to run once on each whole, non-empty group."""

    def apply(parts: Iterator[Columns]) -> list[Columns]:
        if not (buffer := list(parts)):
            return []
        combined = concat_columns(buffer)
        buffer.clear()
        return [reduce_fn(combined)]

    return apply


def join_rows(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    hot_ids: Sequence[int],
    n_groups: int,
) -> DataFrame:
    """Inner join on two 64-bit ids. The inputs must have no nulls and must differ in their columns.

    Rows are partitioned by the first id, salted with the second if the first is in ``hot_ids``.
    """
    first_key, second_key = key = list(key)
    left_columns = left_df.columns
    schema = to_arrow_schema(left_df.join(right_df, key).schema)

    def assign_groups(chunk: Columns) -> np.ndarray:
        salts = np.where(
            np.isin(chunk[first_key], np.array(hot_ids, np.int64)),
            hash_ids(chunk[second_key]),
            0,
        )
        return (hash_ids(chunk[first_key]) + salts) % n_groups

    def join_group(parts: Iterator[Columns]) -> Iterator[Columns]:
        left, right = [], []
        for part in parts:
            (left if list(part) == left_columns else right).append(pa.table(part))
        if left and right:
            left = pa.concat_tables(left)
            right = pa.concat_tables(right)
            yield columns_of(
                left.join(right, key, join_type="inner", use_threads=False)
            )

    return apply_to_packed_groups(
        pack_rows(left_df, assign_groups).union(pack_rows(right_df, assign_groups)),
        n_groups,
        join_group,
        schema,
    )
