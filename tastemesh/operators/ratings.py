"""Clean and reshape the raw rating history into the inputs of the other operators.

A *history* has ``user_id``, ``item_id``, ``rating`` and ``rated_at`` and may contain nulls,
duplicates and updated ratings. *Ratings* have one finite ``rating`` per ``(user_id, item_id)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tastemesh.functions.numeric import is_finite
from tastemesh.schema import ITEM_PAIR, RATING_KEY, SIDES, MatrixSide


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``item_id``."""
    return df.where(col("user_id").isNotNull() & col("item_id").isNotNull())


def interactions(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(user_id, item_id)`` pairs, ignoring all other columns."""
    return drop_null_ids(df).select(*RATING_KEY).distinct()


def normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Put the lower item id first, and drop duplicates, self-pairs and pairs with a null."""
    return (
        pairs.where(col("item_a") != col("item_b"))
        .select(least(*ITEM_PAIR).alias("item_a"), greatest(*ITEM_PAIR).alias("item_b"))
        .distinct()
    )


def current_ratings(history: DataFrame) -> DataFrame:
    """Return the latest finite ``rating`` and its ``rated_at`` for each user-item pair.

    ``n_rows`` is the pair's number of valid rows. Null timestamps sort as the oldest, and ties are
    broken by the higher rating.
    """
    return (
        drop_null_ids(history)
        .where(is_finite("rating"))
        .groupBy(*RATING_KEY)
        .agg(
            F.max(struct("rated_at", "rating")).alias("latest"),
            count("*").alias("n_rows"),
        )
        .select(*RATING_KEY, "latest.rating", "latest.rated_at", "n_rows")
    )


def select_rating_columns(ratings: DataFrame) -> DataFrame:
    """Select ``(user_id, item_id, rating)``, returning the input itself if it already matches."""
    columns = [*RATING_KEY, "rating"]
    return ratings if ratings.columns == columns else ratings.select(*columns)


def mean_ratings(ratings: DataFrame, side: MatrixSide) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per user or per item."""
    return ratings.groupBy(side.id).agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )


def overall_mean(ratings: DataFrame) -> Column:
    """Return the global mean rating as a scalar subquery."""
    return ratings.agg(avg("rating")).scalar()


def count_degrees(pairs: DataFrame) -> DataFrame:
    """Count the rows of each user and each item, returning ``(side, id, n_ratings)``."""
    endpoints = (
        struct(lit(side.name).alias("side"), col(side.id).alias("id")) for side in SIDES
    )
    return (
        pairs.select(inline(array(*endpoints)))
        .groupBy("side", "id")
        .agg(count("*").alias("n_ratings"))
    )


def filter_side(df: DataFrame, side: MatrixSide) -> DataFrame:
    """Filter a ``(side, id, ...)`` table to one side and rename ``id`` to that side's id column."""
    return (
        df.where(col("side") == side.name).drop("side").withColumnRenamed("id", side.id)
    )


def to_entries(pairs: DataFrame, side: MatrixSide, *columns: Column | str) -> DataFrame:
    """Alias one side's ids as ``id`` and the other's as ``token``, as the pairing plans expect."""
    return pairs.select(
        col(side.id).alias("id"), col(side.other).alias("token"), *columns
    )
