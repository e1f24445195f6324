"""Top-k recommendations of unseen items using user-based or item-based collaborative filtering.

Both methods return ``(user_id, item_id, rank, score)``, ranked by score with ties broken by lower
item id. Each user has *sources* (nearest neighbors, or rated items), and each source supplies
*candidate* items. An item's score is the weighted mean of the contributions from those sources.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tastemesh.functions.numeric import rounded_sort_key, round_to_precision, total
from tastemesh.functions.pearson import weighted_mean
from tastemesh.operators.neighborhood import closest_neighbors
from tastemesh.operators.ratings import select_rating_columns, mean_ratings
from tastemesh.plans.branches import map_concurrently, union_all
from tastemesh.plans.lineage import as_stored, materialize
from tastemesh.plans.ranking import row_numbers, top_k
from tastemesh.plans.sizing import task_count
from tastemesh.plans.skew import fan_out, salted_lookup_join, hash_salt
from tastemesh.plans.tiling import compute_wave_count
from tastemesh.schema import ITEMS, RATING_KEY, USERS
from tastemesh.settings import HOT_KEY_ROWS

# With fewer shared raters, item correlations are often 1 by chance and unreliable for ranking.
MIN_SHARED_RATERS = 5

MAX_RATINGS_PER_SLICE = 4096


def recommend_user_based(
    ratings: DataFrame, k: int = 10, n_neighbors: int = 20
) -> DataFrame:
    """Recommend items rated by a user's nearest neighbors, scored as in user-based prediction."""
    ratings_with_stats = _RatingsWithStats.of(ratings)
    users = mean_ratings(ratings_with_stats.ratings, USERS)
    sources = (
        closest_neighbors(ratings_with_stats.ratings, USERS, n_neighbors)
        .join(users, "user_id")
        .selectExpr(
            "user_id",
            "neighbor_id AS source",
            "similarity",
            "mean_rating - neighbor_mean AS shift",
        )
    )
    candidates = ratings_with_stats.ratings.withColumnRenamed("user_id", "source")
    adjusted_rating = expr("rating + shift")
    if ratings_with_stats.most_ratings <= HOT_KEY_ROWS.get(ratings.sparkSession):
        return ratings_with_stats.best_unseen(sources, candidates, adjusted_rating, k)

    sources = materialize(_with_candidate_limit(sources, users, k))
    regular_sources = sources.where("depth IS NULL").drop("depth")
    return ratings_with_stats.best_unseen(
        regular_sources,
        candidates,
        adjusted_rating,
        k,
        _score_hot_source_candidates(sources, candidates),
    )


def recommend_item_based(
    ratings: DataFrame, k: int = 10, n_neighbors: int = 20
) -> DataFrame:
    """Recommend the nearest neighbors of a user's items, scored as in item-based prediction."""
    ratings_with_stats = _RatingsWithStats.of(ratings)
    sources = as_stored(
        ratings_with_stats.ratings.withColumnRenamed("item_id", "source")
    )
    candidates = closest_neighbors(
        ratings_with_stats.ratings, ITEMS, n_neighbors, MIN_SHARED_RATERS
    ).selectExpr("item_id AS source", "neighbor_id AS item_id", "similarity")
    return ratings_with_stats.best_unseen(sources, candidates, col("rating"), k)


@dataclass(frozen=True)
class _RatingsWithStats:
    """Materialized ratings, with their total count and the maximum count per user."""

    ratings: DataFrame
    n_ratings: int
    most_ratings: int

    @classmethod
    def of(cls, ratings: DataFrame) -> Self:
        materialized = materialize(select_rating_columns(ratings))
        user_counts = materialized.groupBy("user_id").count()
        return cls(
            materialized,
            *user_counts.agg(F.sum("count"), F.max("count")).fillna(1).first(),
        )

    def best_unseen(
        self,
        sources: DataFrame,
        candidates: DataFrame,
        rating_expr: Column,
        k: int,
        extra_contributions: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top ``k`` candidates, excluding items the user has already rated.

        Candidates are shuffled to their users as arrays, so they can be exploded, aggregated and
        reduced to the top ``k`` in one task without another shuffle. The catalog is hashed into
        enough slices to keep the arrays, and the most active user's contributions, small. With many
        contributions, users are processed in sequential waves to limit shuffle disk usage.
        """
        spark = self.ratings.sparkSession
        n_slices = math.ceil(self.most_ratings / MAX_RATINGS_PER_SLICE)
        item_slice = hash_salt(n_slices, "item_id").alias("slice")
        candidates_agg = collect_list(struct(*candidates.drop("source").columns)).alias(
            "offers"
        )
        sources, candidate_lists = map_concurrently(
            spark,
            materialize,
            [sources, candidates.groupBy("source", item_slice).agg(candidates_agg)],
        )
        source_fanout = (
            sources.groupBy("source").count().join(candidate_lists, "source")
        )
        (n_contributions,) = source_fanout.agg(
            total(col("count") * size("offers"))
        ).first()

        seen_items = self.ratings.select(
            "user_id", item_slice, expr("array(struct(item_id)) offers")
        )
        n_waves = compute_wave_count(spark, n_contributions)
        n_tasks = task_count(spark, (n_contributions + self.n_ratings) / n_waves)

        def rank_wave(wave: int) -> DataFrame:
            in_wave = hash_salt(n_waves, "user_id") == wave
            user_candidates = fan_out(sources.where(in_wave), candidate_lists, "source")
            if extra_contributions is not None:
                grouped_extras = extra_contributions.where(in_wave).groupBy(
                    *sources.columns, item_slice
                )
                user_candidates = user_candidates.unionByName(
                    grouped_extras.agg(candidates_agg)
                )
            item_lists = user_candidates.unionByName(
                seen_items.where(in_wave), allowMissingColumns=True
            )
            is_unseen = expr("every(source IS NOT NULL) AS unseen")
            scored = (
                _explode_candidates_by_user(item_lists, n_tasks, n_slices)
                .groupBy("user_id", "slice", "item_id")
                .agg(weighted_mean(rating_expr).alias("score"), is_unseen)
                .where("unseen")
            )
            top_items = top_k(
                scored,
                ["user_id"],
                [rounded_sort_key(col("score")).desc(), "item_id"],
                k,
            )
            return top_items.select(
                *RATING_KEY, "rank", round_to_precision("score").alias("score")
            )

        if n_waves == 1:
            return rank_wave(0)
        return union_all(materialize(rank_wave(wave)) for wave in range(n_waves))


def _explode_candidates_by_user(
    item_lists: DataFrame, n_tasks: int, n_slices: int
) -> DataFrame:
    """Repartition the lists by user and explode them to one row per candidate.

    The lists are shuffled as one array per field to reduce shuffle size. With a single slice, the
    partition key is ``user_id`` alone, so Spark can rank each user without another shuffle.
    """
    partition_key = ["user_id", "slice"] if n_slices > 1 else ["user_id"]
    other_columns = item_lists.drop("offers").columns
    fields = item_lists.schema["offers"].dataType.elementType.names
    return (
        item_lists.select(
            *other_columns, *(col(f"offers.{name}").alias(name) for name in fields)
        )
        .repartition(n_tasks, *partition_key)
        .select(*other_columns, inline(arrays_zip(*fields)))
    )


def _with_candidate_limit(sources: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Add a candidate limit, ``depth``, to hot sources that dominate a user's candidates.

    ``depth`` is null for all other sources. Items supplied only by the dominant source are ranked
    by its rating. Among its top ``depth`` items, at least ``k`` are neither rated by the user nor
    supplied by another source, so none of its lower-ranked exclusive items can reach the top ``k``.
    """
    source_sizes = users.selectExpr("user_id AS source", "n_ratings AS n_offers")
    n_candidates = col("n_offers")
    depth = (
        k
        + col("n_ratings")
        + F.sum(n_candidates).over(Window.partitionBy("user_id"))
        - n_candidates
    )
    is_dominant = n_candidates > greatest(
        depth, lit(HOT_KEY_ROWS.get(users.sparkSession))
    )
    return (
        salted_lookup_join(materialize(sources), source_sizes, "source")
        .join(users, "user_id")
        .select(*sources.columns, when(is_dominant, depth).alias("depth"))
    )


def _score_hot_source_candidates(
    sources: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each hot source's contributions for its top items and items other sources share."""
    hot_sources = sources.where("depth IS NOT NULL")
    hot_candidates = materialize(
        salted_lookup_join(
            candidates, hot_sources.select("source").distinct(), "source"
        )
    )
    ranked = row_numbers(hot_candidates, "source", [desc("rating"), "item_id"], "place")
    top_candidates = hot_sources.withColumn(
        "place", explode(sequence(lit(1), "depth"))
    ).join(ranked, ["source", "place"])
    other_sources = sources.where("depth IS NULL").join(
        hot_sources.select("user_id"), "user_id", "left_semi"
    )
    other_candidates = fan_out(
        other_sources.select("user_id", "source"), candidates.drop("rating"), "source"
    )
    required_keys = (
        top_candidates.select(*RATING_KEY)
        .union(other_candidates.select(*RATING_KEY))
        .distinct()
    )
    return required_keys.join(hot_sources, "user_id").join(
        hot_candidates, ["source", "item_id"]
    )
