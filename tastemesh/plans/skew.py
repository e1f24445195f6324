"""Skew-aware joins and group aggregations that distribute hot keys across many tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, detects skew by input size rather than output size, and never splits a window partition.
These helpers cover the remaining cases. They affect only partitioning, never the result.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tastemesh.plans.branches import map_concurrently
from tastemesh.plans.sizing import is_small, get_shuffle_partitions
from tastemesh.settings import HOT_KEY_ROWS

# Bounds every collect and broadcast in this module. A key outside the top MAX_HOT_KEYS holds
# less than 1/MAX_HOT_KEYS of the rows and is treated as not skewed.
MAX_HOT_KEYS = 4096

# Use more salts than partitions, because salts are hashed to partitions and some collide.
SALTS_PER_PARTITION = 4

# Hash buckets for prefiltering keys: few enough to fit in any task's hash table, yet enough
# that each holds a small share of the rows.
SIEVE_GROUPS = 4096


@dataclass(frozen=True)
class SkewedKey:
    """Key columns and the hashes of their hot (overly frequent) values.

    Measure once and reuse the result for any DataFrame with a similar key distribution. Stale
    statistics affect only performance, not correctness.
    """

    columns: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()

    @classmethod
    def measure(cls, rows: DataFrame, *columns: str, above: int | None = None) -> Self:
        """Detect hot keys with ``count``, unless the input is too small for skew to matter."""
        return (
            cls(columns) if is_small(rows) else cls.count(rows, *columns, above=above)
        )

    @classmethod
    def count(cls, rows: DataFrame, *columns: str, above: int | None = None) -> Self:
        """Eagerly count rows per key and keep the keys with more than ``above`` rows."""
        hot_keys = (
            rows.groupBy(xxhash64(*columns).alias("key_hash"))
            .count()
            .where(col("count") > (above or HOT_KEY_ROWS.get(rows.sparkSession)))
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(columns, tuple(row.key_hash for row in hot_keys))

    @classmethod
    def sift(cls, rows: DataFrame, *columns: str, above: int) -> Self:
        """Detect hot keys in two passes, for a high threshold and input that is cheap to rescan.

        A key cannot have more rows than its hash bucket. Counting the buckets first avoids
        shuffling a partial count for every key that a task sees.
        """
        bucket = hash_salt(SIEVE_GROUPS, *columns)
        bucket_counts = rows.groupBy(bucket.alias("group")).count()
        hot_buckets = [
            row.group for row in bucket_counts.where(col("count") > above).collect()
        ]
        if not hot_buckets:
            return cls(columns)
        return cls.count(rows.where(bucket.isin(hot_buckets)), *columns, above=above)

    @classmethod
    def measure_each(cls, rows: DataFrame, *columns: str) -> list[Self]:
        """Detect hot keys separately for each of the given columns."""
        if is_small(rows):
            return [cls((name,)) for name in columns]
        return map_concurrently(
            rows.sparkSession, lambda name: cls.measure(rows, name), columns
        )

    @classmethod
    def of(cls, rows: DataFrame, key: "str | SkewedKey") -> "SkewedKey":
        """Measure ``key`` if it is a column name; otherwise return it unchanged."""
        return cls.measure(rows, key) if isinstance(key, str) else key

    @property
    def is_hot(self) -> Column:
        """Boolean column that is true for rows with a hot key."""
        if not self.hot_hashes:
            return lit(False)
        columns = ", ".join(f"`{name}`" for name in self.columns)
        return expr(f"xxhash64({columns}) IN ({', '.join(map(str, self.hot_hashes))})")

    @property
    def place(self) -> Column:
        """The 1-based frequency rank of a row's hot key."""
        hashes = expr(f"array({', '.join(f'{value}L' for value in self.hot_hashes)})")
        return array_position(hashes.cast("array<bigint>"), xxhash64(*self.columns))


def hash_salt(n_salts: Column | int, *columns: str) -> Column:
    """Return a salt from 0 to ``n_salts - 1`` that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_salts)).cast("int")


def explode_salts(n_salts: Column | int) -> Column:
    """Return a generator expression that replicates a row once per salt."""
    return explode(sequence(lit(0), (lit(n_salts) - 1).cast("int")))


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str | SkewedKey, how: str = "inner"
) -> DataFrame:
    """Join rows to a table with at most one row per key, salting the hot keys of ``rows``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key = SkewedKey.of(rows, key)
    if not key.hot_hashes:
        return rows.join(table, list(key.columns), how)
    n_salts = _salt_count(rows, key)
    salted = rows.withColumn("_salt", hash_salt(n_salts, *rows.columns))
    replicated = table.withColumn("_salt", explode_salts(n_salts))
    return salted.join(replicated, [*key.columns, "_salt"], how).drop("_salt")


def join_stored(
    rows: DataFrame, table: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table.

    Its size is known, so a small table is broadcast. Larger ones use ``salted_lookup_join``.
    """
    if is_small(table):
        return rows.join(broadcast(table), key, how)
    return salted_lookup_join(rows, table, SkewedKey.measure(rows, *key), how)


def repartition_salted(rows: DataFrame, key: str | SkewedKey) -> DataFrame:
    """Repartition by key, salting hot keys across several partitions.

    Useful before an aggregation whose result is much wider than its input rows. Without
    co-location, each row would be shuffled as its own partial aggregate.
    """
    key = SkewedKey.of(rows, key)
    if not key.hot_hashes:
        return rows.repartition(*key.columns)
    return rows.repartition(
        *key.columns, hash_salt(_salt_count(rows, key), *rows.columns)
    )


def repartition_salted_distinct(rows: DataFrame, key: SkewedKey) -> DataFrame:
    """Repartition like ``repartition_salted`` and deduplicate.

    Duplicate rows get the same salt, so a single shuffle does both.
    """
    salted = rows.withColumn("_salt", hash_salt(_salt_count(rows, key), *rows.columns))
    return salted.repartition(*key.columns, "_salt").distinct().drop("_salt")


def _salt_count(rows: DataFrame, key: SkewedKey) -> Column:
    return when(
        key.is_hot, SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)


def with_group_aggregates(
    rows: DataFrame, key: str | SkewedKey, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row. Keys must not be null.

    Non-skewed groups use a window. Hot groups are pre-aggregated and the results, at most
    ``MAX_HOT_KEYS`` rows, are broadcast-joined back, so their rows are never shuffled.
    """
    key = SkewedKey.of(rows, key)
    window = Window.partitionBy(*key.columns)
    window_exprs = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    if not key.hot_hashes:
        return rows.withColumns(window_exprs)
    hot_rows = rows.where(key.is_hot)
    hot_aggs = hot_rows.groupBy(*key.columns).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    non_hot_rows = rows.where(~key.is_hot).withColumns(window_exprs)
    return non_hot_rows.unionByName(
        hot_rows.join(broadcast(hot_aggs), list(key.columns))
    )


def fan_out(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join of two materialized tables, balancing tasks by output size.

    If one side is small, it is broadcast and the other side is not partitioned by the join key.
    """
    if is_small(right):
        repartitioned = left.repartition(
            get_shuffle_partitions(left.sparkSession), *left.columns
        )
        return repartitioned.join(broadcast(right), key)
    if is_small(left):
        return broadcast(left).join(right, key)
    return _grid_join(left, right, key)


def _grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Salt both sides of each hot key, giving every salt combination its own join key."""
    grids = broadcast(_compute_hot_key_grids(left, right, key))
    join_keys = [key, "_left", "_right"]

    def salt_side(rows: DataFrame, own: str, other: str) -> DataFrame:
        n_own, n_other = (coalesce(f"n{side}", lit(1)) for side in (own, other))
        return (
            rows.join(grids, key, "left")
            .where(n_other > 0)
            .withColumns(
                {own: hash_salt(n_own, *rows.columns), other: explode_salts(n_other)}
            )
            .drop("n_left", "n_right")
            .repartition(get_shuffle_partitions(rows.sparkSession), *join_keys)
        )

    joined = salt_side(left, "_left", "_right").join(
        salt_side(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")


def _compute_hot_key_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the salt count per side (0 if empty) for up to ``MAX_HOT_KEYS`` hot keys."""
    max_rows = HOT_KEY_ROWS.get(left.sparkSession)
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    matches_per_salt = f"least(greatest(right_rows, 1), {max_rows})"
    return (
        tagged_keys.groupBy(key)
        .agg(
            expr("count_if(is_left) left_rows"),
            expr("count_if(NOT is_left) right_rows"),
        )
        .withColumn(
            "work", expr("greatest(1D * left_rows * right_rows, left_rows, right_rows)")
        )
        .where(col("work") > max_rows)
        .orderBy(desc("work"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            key,
            f"least(ceil(left_rows * {matches_per_salt} / {max_rows}), {max_salts}) AS n_left",
            f"least(ceil(right_rows / {max_rows}), {max_salts}) AS n_right",
        )
    )
