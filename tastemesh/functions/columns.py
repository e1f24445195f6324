"""Rows of numbers inside a task, held as one array per column."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tastemesh.functions.numeric import DECIMALS

Columns = dict[str, np.ndarray]


def columns_of(rows: pa.RecordBatch | pa.Table) -> Columns:
    """Arrow rows as arrays. Only floats may be null, and become NaN."""
    return {
        name: rows[name].to_numpy(zero_copy_only=False) for name in rows.schema.names
    }


def serialize_columns(columns: Columns) -> bytes:
    """Compress rows without loss. Floats such as ratings recur, and ids share their high bytes."""
    kinds = {name: x.dtype.kind for name, x in columns.items()}
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        use_dictionary=[name for name in kinds if kinds[name] == "f"],
        column_encoding={
            name: "BYTE_STREAM_SPLIT" for name in kinds if kinds[name] == "i"
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_columns(wrapped: bytes) -> Columns:
    """The rows that were given to ``wrap``."""
    return columns_of(pq.ParquetFile(pa.BufferReader(wrapped)).read(use_threads=False))


def take(columns: Columns, rows: np.ndarray | slice) -> Columns:
    """Some of the rows."""
    return {name: values[rows] for name, values in columns.items()}


def concat_columns(parts: Sequence[Columns]) -> Columns:
    """The rows of one or more parts."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Fibonacci hashing, so that ids with a common stride still spread over all parts."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32).view(np.int64)


def sort_by_keys(columns: Columns, *keys: np.ndarray) -> Columns:
    """The rows in ascending order of some values, of which the first counts most."""
    values = pa.record_batch(list(keys), [str(place) for place in range(len(keys))])
    order = pc.sort_indices(
        values, [(name, "ascending") for name in values.schema.names]
    )
    return take(columns, order.to_numpy().view(np.int64))


def dense_group_ids(columns: Columns, key: Sequence[str]) -> np.ndarray:
    """For rows in order of a key: the number of each row's key, from 0."""
    changes = np.any([columns[name][1:] != columns[name][:-1] for name in key], axis=0)
    return np.append(0, changes.cumsum())


def top_k_per_key(
    columns: Columns, key: Sequence[str], score: np.ndarray, k: int | None
) -> Columns:
    """Each key's ``k`` best rows, or all, with ``rank`` from 1.

    Scores are compared at publishing precision, and ties go to the lower ``neighbor_id``.
    """
    with np.errstate(over="ignore"):
        descending = -np.rint(score * 10.0**DECIMALS)
    rows = sort_by_keys(
        columns, *(columns[name] for name in key), descending, columns["neighbor_id"]
    )
    sizes = np.bincount(dense_group_ids(rows, key))
    rows["rank"] = np.arange(1, len(score) + 1) - (sizes.cumsum() - sizes).repeat(sizes)
    return rows if k is None else take(rows, np.flatnonzero(rows["rank"] <= k))
