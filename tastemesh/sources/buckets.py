"""Parquet tables partitioned by a hash bucket of one column, so lookups can prune partitions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tastemesh.plans.sizing import get_input_bytes
from tastemesh.plans.skew import hash_salt
from tastemesh.settings import BYTES_PER_BUCKET
from tastemesh.sources.tables import overwrite_output

# The bucket count is also a partition column, so reads do not depend on the current settings.
N_BUCKETS, BUCKET = "_n_buckets", "_bucket"

# Cap on the number of partition directories. Past this limit, the buckets get larger instead.
MAX_BUCKETS = 65_536

# Split each bucket across tasks: a task sorts the rows it writes, and in memory they take many
# times their size on disk.
PARTS_PER_BUCKET = 8


def write_buckets(df: DataFrame, path: str, column: str) -> None:
    """Write a table hash-partitioned by ``column``, one bucket per ``BYTES_PER_BUCKET`` of input.

    Each bucket is written in several parts, and skewed buckets are split further. If the input fits
    in one bucket or its size is unknown, the table is written unpartitioned.
    """
    n_required = math.ceil(
        (get_input_bytes(df) or 0) / BYTES_PER_BUCKET.get(df.sparkSession)
    )
    n_buckets = min(n_required, MAX_BUCKETS)
    if n_buckets <= 1:
        overwrite_output(df, path, "parquet")
        return
    partition_cols = {
        N_BUCKETS: lit(n_buckets),
        BUCKET: _bucket(col(column), n_buckets),
    }
    salted = df.withColumns(
        partition_cols | {"_part": hash_salt(PARTS_PER_BUCKET, *df.columns)}
    )
    rebalanced = salted.hint("rebalance", BUCKET, "_part").drop("_part")
    overwrite_output(rebalanced, path, "parquet", partition_by=list(partition_cols))


def read_buckets(
    df: DataFrame, column: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows of a bucketed table scan, pruned to the buckets of any ``lookup_keys``."""
    if BUCKET not in df.columns:
        return df
    if lookup_keys is not None:
        key = col(column).cast(df.schema[column].dataType)
        buckets = lookup_keys.select(
            _bucket(key, df.select(N_BUCKETS).first()[0])
        ).distinct()
        df = df.where(col(BUCKET).isin([bucket for (bucket,) in buckets.collect()]))
    return df.drop(N_BUCKETS, BUCKET)


def _bucket(key: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))
