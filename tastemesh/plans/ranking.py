"""Ranking and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import SkewedKey

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot group is reduced map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def row_numbers(
    df: DataFrame, key: str | SkewedKey, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    key = SkewedKey.of(df, key)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*key.columns).orderBy(*order_by))
        .cast("bigint")
    )
    if not key.hot_hashes:
        return df.withColumn(output_col, row_number)
    hot_df = range_partitioned_row_numbers(
        df.where(key.is_hot), key.columns, order_by, output_col
    )
    return df.where(~key.is_hot).withColumn(output_col, row_number).unionByName(hot_df)


def range_partitioned_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Compute ``row_numbers`` for a few very large groups, sorting each across many tasks.

    Each task numbers its own range partition, which is then offset by the count of preceding rows.
    The offsets table has at most one row per group plus one per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*group_by).orderBy("_range")
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(count("*").alias("n_rows"), F.max("_serial").alias("last"))
        .select(
            *group_by,
            "_range",
            (F.sum("n_rows").over(cumulative_window) - col("last")).alias("_shift")
        )
    )
    return partitioned.join(broadcast(offsets), [*group_by, "_range"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
