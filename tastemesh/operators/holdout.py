"""Split ratings into training and test sets."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    pmod,
    xxhash64,
)

from tastemesh.operators.ratings import select_rating_columns, interactions
from tastemesh.plans.branches import map_concurrently
from tastemesh.plans.lineage import as_stored, materialize
from tastemesh.plans.ranking import row_numbers
from tastemesh.plans.skew import SkewedKey, salted_lookup_join
from tastemesh.schema import RATING_KEY

SPLIT_HASH_BUCKETS = 1_000_000


def holdout_truth(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ground-truth ratings for the requested pairs."""
    return select_rating_columns(ratings).join(requests, RATING_KEY, "left_semi")


def holdout_train(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the training ratings, excluding the requested pairs."""
    return select_rating_columns(ratings).join(requests, RATING_KEY, "left_anti")


def split_by_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Flag the ratings that match ``requests`` as ``is_test``. Requests must be distinct."""
    test_pairs = requests.withColumn("is_test", lit(True))
    return (
        select_rating_columns(ratings)
        .join(test_pairs, RATING_KEY, "left")
        .fillna(False, "is_test")
    )


@dataclass(frozen=True)
class HoldOut:
    """A train/test split: the pairs to predict, the training ratings and the ground truth."""

    requests: DataFrame
    train: DataFrame
    truth: DataFrame

    @classmethod
    def of_requests(cls, ratings: DataFrame, requests: DataFrame) -> Self:
        """Hold out the ratings of the requested pairs. Requests may contain duplicates or nulls.

        The ratings are computed and joined once, and both sets read the same materialized table.
        """
        distinct_requests = interactions(requests)
        dfs = [distinct_requests, split_by_requests(ratings, distinct_requests)]
        return cls.of_stored(*map_concurrently(ratings.sparkSession, materialize, dfs))

    @classmethod
    def of_stored(cls, requests: DataFrame, split: DataFrame) -> Self:
        """Build from distinct requests and their ``split_by_requests``, both materialized."""
        holdout = cls.of_split(split)
        return cls(requests, as_stored(holdout.train), as_stored(holdout.truth))

    @classmethod
    def of_split(cls, split: DataFrame) -> Self:
        """Hold out the ratings flagged as ``is_test``."""
        truth = select_rating_columns(split.where(col("is_test")))
        return cls(
            truth.select(*RATING_KEY),
            select_rating_columns(split.where(~col("is_test"))),
            truth,
        )


def random_split(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Flag ratings as ``is_test`` by hashing their key, so each pair's assignment is stable."""
    bucket = pmod(xxhash64(lit(seed), *RATING_KEY), lit(SPLIT_HASH_BUCKETS))
    return select_rating_columns(ratings).withColumn(
        "is_test", bucket < test_fraction * SPLIT_HASH_BUCKETS
    )


def latest_split(ratings: DataFrame, test_divisor: int = 5) -> DataFrame:
    """Flag the latest ``n // test_divisor`` of each user's ``n`` ratings as ``is_test``.

    ``recency`` is the 1-based row number by descending ``rated_at``, with nulls last and ties
    broken by ``item_id``.
    """
    ratings = materialize(ratings.select(*RATING_KEY, "rating", "rated_at"))
    user_key = SkewedKey.measure(ratings, "user_id")
    test_counts = ratings.groupBy("user_id").agg(
        floor(count("*") / test_divisor).alias("n_test")
    )
    ranked = row_numbers(
        ratings, user_key, [desc_nulls_last("rated_at"), "item_id"], "recency"
    )
    return salted_lookup_join(ranked, test_counts, user_key).select(
        *RATING_KEY,
        "rating",
        "recency",
        (col("recency") <= col("n_test")).alias("is_test"),
    )
