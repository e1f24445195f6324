"""Exact semi and anti joins on Parquet files that shuffle only the join keys.

The key columns are read with each row's file and row index, and joined on their own. Matches are
encoded as a bitmap with one bit per row, which is broadcast to a second scan that reads all
columns. If the bitmap is too large for one broadcast, the files are scanned in several passes,
each with its own part of the bitmap.
"""

import math
import uuid
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tastemesh.plans.branches import map_concurrently, union_all
from tastemesh.plans.lineage import as_stored, materialize, tidy
from tastemesh.plans.skew import join_stored

# Maximum number of 64-bit bitmap words to broadcast. Each pass targets half this size.
MAX_WORDS_PER_WAVE = 1 << 20


def has_positions(rows: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan with only deterministic projections and filters."""
    plan = node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_parquet_scan = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return is_parquet_scan and plan.deterministic()


@tidy
def join_in_place(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join on the columns of ``keys`` by row position.

    ``rows`` must satisfy ``has_positions``. If several passes are needed, each is materialized so
    that only a few broadcasts are in use at a time.
    """
    bitmap = _marks(rows, keys)
    n_passes = math.ceil(2 * bitmap.count() / MAX_WORDS_PER_WAVE)
    position_name = f"place_{uuid.uuid4().hex}"
    indexed_df = rows.withColumn(position_name, _place(rows))
    position = col(position_name)

    def join_file_range(hash_range: tuple[int, int]) -> DataFrame:
        min_hash = hash_range[0]
        max_hash = hash_range[1] - 1
        range_bitmap = bitmap.where(col("file").between(min_hash, max_hash))
        if range_bitmap.count() <= MAX_WORDS_PER_WAVE:
            range_bitmap = broadcast(range_bitmap)
        is_bit_set = range_bitmap.bits.bitwiseAND(position.bit) != 0
        conditions = [
            position.file == range_bitmap.file,
            position.word == range_bitmap.word,
            is_bit_set,
        ]
        return (
            indexed_df.where(position.file.between(min_hash, max_hash))
            .join(range_bitmap, conditions, how)
            .drop(position_name)
        )

    if n_passes <= 1:
        return join_file_range((-(2**63), 2**63))
    hash_ranges = pairwise(2**64 * i // n_passes - 2**63 for i in range(n_passes + 1))
    results = map_concurrently(
        rows.sparkSession,
        lambda bounds: materialize(join_file_range(bounds)),
        hash_ranges,
    )
    return as_stored(union_all(results))


def _marks(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Build the ``(file, word, bits)`` match bitmap, sorted so each pass reads only its range."""
    key_names = [f"key_{i}" for i in range(len(keys.columns))]
    key_positions = rows.select(*keys.columns, _place(rows)).toDF(*key_names, "place")
    return materialize(
        join_stored(
            key_positions,
            materialize(keys.toDF(*key_names).distinct()),
            key_names,
            "left_semi",
        )
        .select("place.*")
        .groupBy("file", "word")
        .agg(bit_or("bit").alias("bits"))
        .orderBy("file", "word")
    )


def _place(rows: DataFrame) -> Column:
    """Return a row's bitmap position: path hash ``file``, index ``word`` and mask ``bit``."""
    metadata = rows.metadataColumn("_metadata")
    shift = (metadata.row_index % 64).cast("int")
    return struct(
        xxhash64(metadata.file_path).alias("file"),
        shiftright(metadata.row_index, 6).alias("word"),
        call_function("shiftleft", lit(1).cast("long"), shift).alias("bit"),
    )
