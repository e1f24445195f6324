"""Deduplication of identical records before a pairwise search.

Each group of duplicates is represented by its ``leader``, the lowest id in the group. Only leaders
are compared. The resulting group-level pairs, called *links*, are either expanded to all group
members as the last step or just counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, explode, expr, when

from tastemesh.functions.numeric import count_pairs
from tastemesh.plans.sizing import get_shuffle_partitions
from tastemesh.plans.skew import explode_salts, hash_salt, with_group_aggregates

LINK_ENDS = ["id_a", "id_b", "n_copies_a", "n_copies_b"]

# Groups are split into rows of about this many members, each with its own salted join key.
COPIES_PER_PART = 256

# When all pairs are needed, pairing smaller groups' members directly is cheaper than shuffling links.
MIN_DENSE_COPIES = 16


def with_group_leaders(rows: DataFrame, group_key: str) -> DataFrame:
    """Add the ``leader`` and ``n_copies`` of each group of rows with the same ``group_key``."""
    return with_group_aggregates(
        rows, group_key, leader=F.min("id"), n_copies=count("*")
    )


def ungroup_small_groups(rows: DataFrame) -> DataFrame:
    """Split groups with fewer than ``MIN_DENSE_COPIES`` members into singleton groups."""
    is_small_group = col("n_copies") < MIN_DENSE_COPIES
    leader = when(is_small_group, col("id")).otherwise(col("leader"))
    n_copies = when(is_small_group, 1).otherwise(col("n_copies"))
    return rows.withColumns({"leader": leader, "n_copies": n_copies})


def select_leaders(rows: DataFrame) -> DataFrame:
    """Return the leader row of each group."""
    return rows.where(col("id") == col("leader"))


def build_self_links(rows: DataFrame, *values: Column) -> DataFrame:
    """Return a self-link for each group with more than one member."""
    endpoint_columns = [
        col(name).alias(f"{name}_{suffix}")
        for name in ("id", "n_copies")
        for suffix in "ab"
    ]
    return (
        select_leaders(rows)
        .where(col("n_copies") > 1)
        .select(*endpoint_columns, *values)
    )


def link_pair_count() -> Column:
    """Return the number of id pairs that a link represents."""
    n_a = col("n_copies_a")
    n_b = col("n_copies_b")
    return when(col("id_a") == col("id_b"), count_pairs(n_a)).otherwise(n_a * n_b)


def expand_links(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Expand links into all member pairs ``id_a < id_b``, keeping each link's value columns."""
    value_columns = [name for name in links.columns if name not in LINK_ENDS]
    return (
        _join_group_members(links, rows, rows)
        .where("id_a != id_b OR copy_a < copy_b")
        .selectExpr(
            "least(copy_a, copy_b) AS id_a",
            "greatest(copy_a, copy_b) AS id_b",
            *value_columns,
        )
    )


def expand_dense_links(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Like ``expand_links``, for so many links that computing them twice is cheaper than a shuffle.

    Links between two singleton groups are already pairs, so they skip the shuffle.
    """
    is_pair = expr("n_copies_a = 1 AND n_copies_b = 1")
    pairs = links.where(is_pair).drop("n_copies_a", "n_copies_b")
    return expand_links(links.where(~is_pair), rows).unionByName(pairs)


def expand_links_between(
    links: DataFrame, rows_a: DataFrame, rows_b: DataFrame
) -> DataFrame:
    """Expand links into the pairs with ``id_a`` in ``rows_a`` and ``id_b`` in ``rows_b``."""
    value_columns = [name for name in links.columns if name not in LINK_ENDS]
    forward = "struct(id_a, id_b, n_copies_a, n_copies_b)"
    backward = (
        "struct(id_b id_a, id_a id_b, n_copies_b n_copies_a, n_copies_a n_copies_b)"
    )
    symmetric_links = links.selectExpr(
        f"inline(array_distinct(array({forward}, {backward})))", *value_columns
    )
    return (
        _join_group_members(symmetric_links, rows_a, rows_b)
        .where("copy_a != copy_b")
        .selectExpr("copy_a AS id_a", "copy_b AS id_b", *value_columns)
    )


def _join_group_members(
    links: DataFrame, rows_a: DataFrame, rows_b: DataFrame
) -> DataFrame:
    """Join both endpoints' group members as arrays, exploding them only after the last shuffle."""

    def n_salts(count_column: str) -> Column:
        return ceil(col(count_column) / COPIES_PER_PART)

    for suffix, rows in (("a", rows_a), ("b", rows_b)):
        members = rows.groupBy(
            col("leader").alias(f"id_{suffix}"),
            hash_salt(n_salts("n_copies"), "id").alias("_part"),
        ).agg(collect_list("id").alias(f"copy_{suffix}"))
        links = (
            links.withColumn("_part", explode_salts(n_salts(f"n_copies_{suffix}")))
            .repartition(
                get_shuffle_partitions(links.sparkSession), f"id_{suffix}", "_part"
            )
            .join(members, [f"id_{suffix}", "_part"])
            .drop("_part")
        )
    return links.withColumn("copy_a", explode("copy_a")).withColumn(
        "copy_b", explode("copy_b")
    )
