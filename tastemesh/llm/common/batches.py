"""Helpers for applying vectorized functions to a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.plans.sizing import get_shuffle_partitions
from tastemesh.shipping import ship_package

# Vectorized functions need up to about 30 times their input size in working memory.
SLICE_BYTES = 2 * 1024 * 1024

# The executor and its Python worker each hold several copies of a batch outside Spark-managed
# memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7_000_000

type Columns = Mapping[str, Any]


def map_partitions(
    frame: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to an iterator over the record batch slices of each partition.

    ``transform`` yields any number of batches, each a mapping of column names to arrays. Slices
    are never empty and exceed ``slice_bytes`` only if they hold a single row. If the session has
    no Arrow batch size limit configured, it is set to ``BATCH_BYTES`` instead of Spark's 64 MB.
    """
    spark = frame.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        slices = (
            chunk for batch in batches for chunk in _split_batch(batch, slice_bytes)
        )
        for columns in transform(slices):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return frame.mapInArrow(process_partition, schema)


def map_slices(
    frame: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but call ``transform`` once per slice."""
    return map_partitions(
        frame, lambda slices: map(transform, slices), schema, slice_bytes
    )


def derive(
    frame: DataFrame,
    source: str,
    transform: Callable[[pa.Array], Columns],
    added: str,
    keep_source: bool = False,
) -> DataFrame:
    """Add the columns that ``transform`` computes from ``source``, one output row per input row.

    ``added`` is the DDL schema of the new columns. ``source`` is dropped unless ``keep_source``
    is set.
    """
    added_schema = StructType.fromDDL(added)
    retained_schema = frame.drop(
        *added_schema.names, *([] if keep_source else [source])
    ).schema
    retained_names = retained_schema.names

    def add_columns(rows: pa.RecordBatch) -> Columns:
        return {
            **{name: rows[name] for name in retained_names},
            **transform(rows[source]),
        }

    return map_slices(
        frame, add_columns, StructType(retained_schema.fields + added_schema.fields)
    )


def map_cells(
    frame: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Repartition by the long column ``cell`` and apply ``transform`` to batches of whole cells.

    A cell is the set of rows with the same ``cell`` value. Each batch is sorted by cell. The
    caller is responsible for limiting cell size.
    """

    def process_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_cells(slices):
            yield from transform(batch)

    repartitioned_df = frame.repartition(
        get_shuffle_partitions(frame.sparkSession), "cell"
    )
    return map_partitions(
        repartitioned_df.sortWithinPartitions("cell"), process_partition, schema
    )


def map_each_cell(
    frame: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_cells``, but call ``transform`` once per cell. Intended for large cells."""
    return map_cells(frame, lambda batch: map(transform, split_cells(batch)), schema)


def split_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch from ``map_cells`` into one batch per cell."""
    _, starts, sizes = np.unique(batch["cell"], return_index=True, return_counts=True)
    return (batch.slice(start, size) for start, size in zip(starts, sizes))


def to_numpy_arrays(rows: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. They must be flat and contain no nulls."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def _release_freed_memory() -> None:
    """Return unused Arrow memory to the OS.

    Python workers are reused, and their allocators retain memory freed by earlier stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), max_bytes)
        yield from _split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch


def _align_batches_to_cells(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in slices:
        (cell_ids,) = to_numpy_arrays(batch, "cell")
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        if buffered_bytes >= SLICE_BYTES and last_cell_start > 0:
            yield pa.concat_batches([*buffer, batch.slice(0, last_cell_start)])
            buffer = []
            buffered_bytes = 0
            batch = batch.slice(last_cell_start)
        elif (
            buffered_bytes >= SLICE_BYTES
            and buffer[-1]["cell"][-1].as_py() != cell_ids[0]
        ):
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)
