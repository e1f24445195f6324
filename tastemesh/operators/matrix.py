"""Views of the sparse user-item matrix: id indices, sparse rows, profiles and the k-core."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)

from tastemesh.operators.ratings import (
    select_rating_columns,
    count_degrees,
    interactions,
    filter_side,
    drop_null_ids,
)
from tastemesh.plans.lineage import materialize, release_tables
from tastemesh.plans.ranking import range_partitioned_row_numbers, row_numbers
from tastemesh.plans.skew import SkewedKey, salted_lookup_join, with_group_aggregates
from tastemesh.schema import ITEMS, RATING_KEY, MatrixSide


def id_dictionary(history: DataFrame) -> DataFrame:
    """Return ``(side, id, idx)`` with the zero-based index of each user and item in id order."""
    return _positions(count_degrees(drop_null_ids(history)).select("side", "id"))


def _positions(ids: DataFrame) -> DataFrame:
    return range_partitioned_row_numbers(ids, ["side"], ["id"], "idx").withColumn(
        "idx", col("idx") - 1
    )


def utility_matrix(history: DataFrame) -> DataFrame:
    """Return the binary matrix as sparse rows: ``user_id``, vector ``size`` and ``item_idx``."""
    pairs = materialize(interactions(history))
    item_ids = pairs.select(
        lit(ITEMS.name).alias("side"), col("item_id").alias("id")
    ).distinct()
    item_indices = filter_side(_positions(item_ids), ITEMS)
    return (
        salted_lookup_join(pairs, item_indices, "item_id")
        .groupBy("user_id")
        .agg(sort_array(collect_list("idx")).alias("item_idx"))
        .select(
            "user_id", item_indices.agg(count("*")).scalar().alias("size"), "item_idx"
        )
    )


def profiles(ratings: DataFrame, side: MatrixSide) -> DataFrame:
    """Return one row per id with ``n_ratings`` and a ``profile`` of all its ratings in id order.

    A profile must fit in a single row. Use ``profile_blocks`` for a side that may have hot keys.
    """
    return ratings.groupBy(side.id).agg(
        count("*").alias("n_ratings"), _collect_profile(side)
    )


def profile_blocks(
    ratings: DataFrame, side: MatrixSide, block_size: int = 1000
) -> DataFrame:
    """Return ``profiles`` split into numbered blocks; ``n_ratings`` is the total across blocks."""
    ratings = materialize(select_rating_columns(ratings))
    key = SkewedKey.measure(ratings, side.id)
    block = floor((col("position") - 1) / block_size).cast("int").alias("block")
    blocks = (
        row_numbers(ratings, key, [side.other], "position")
        .groupBy(side.id, block)
        .agg(_collect_profile(side))
    )
    totals = ratings.groupBy(side.id).agg(count("*").alias("n_ratings"))
    return salted_lookup_join(blocks, totals, key).select(
        side.id, "block", "n_ratings", "profile"
    )


def _collect_profile(side: MatrixSide) -> Column:
    return sort_array(collect_list(struct(side.other, "rating"))).alias("profile")


def dense_core(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Return the largest subset in which every user and item has at least ``min_ratings`` ratings.

    Adds the counts within this k-core as ``n_user`` and ``n_item``. Each iteration drops users
    below the minimum, then items below it, and passes only the remaining ratings to the next.
    """
    ratings = materialize(ratings.select(*RATING_KEY, "rating"))
    user_key, item_key = SkewedKey.measure_each(ratings, *RATING_KEY)
    while True:
        with_user_counts = with_group_aggregates(
            select_rating_columns(ratings), user_key, n_user=count("*")
        )
        active_user_ratings = materialize(
            with_user_counts.where(col("n_user") >= min_ratings)
        )
        with_item_counts = with_group_aggregates(
            active_user_ratings, item_key, n_item=count("*")
        )
        core = materialize(with_item_counts.where(col("n_item") >= min_ratings))
        has_converged = core.count() == active_user_ratings.count()
        release_tables(ratings, active_user_ratings)
        if has_converged:
            return core.select(*RATING_KEY, "rating", "n_user", "n_item")
        ratings = core
