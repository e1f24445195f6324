"""Queries for user-based and item-based collaborative filtering.

User-based queries exclude the requested pairs from training. Item-based queries use all ratings.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import (
    baseline,
    correlation,
    evidence,
    item_based,
    neighborhood,
    recommendation,
    user_based,
)
from tastemesh.operators.audience import similar_items
from tastemesh.operators.holdout import holdout_train
from tastemesh.operators.ratings import select_rating_columns
from tastemesh.plans.branches import map_concurrently_if_small, union_all
from tastemesh.plans.lineage import make_unique_path, materialize, tidy
from tastemesh.queries import preparation
from tastemesh.queries.inputs import (
    load_holdout,
    load_ratings,
    load_ratings_and_requests,
)
from tastemesh.schema import ITEM_PAIR, ITEMS, SIDES, USERS, MatrixSide
from tastemesh.sources import sinks
from tastemesh.sources.csv_files import PREDICTIONS_CSV, read_results
from tastemesh.sources.tables import publish_table

NEIGHBORHOOD_SIZE = 20
ITEM_WEIGHT_COLUMNS = [*ITEM_PAIR, "n_shared", "similarity"]


@tidy
def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item pair's ratings by the same user, the input to item correlation."""
    return correlation.co_ratings(load_ratings(spark, data_dir), ITEMS)


@tidy
def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of user pairs that share at least two training items."""
    train = preparation.holdout_train(spark, data_dir)
    return correlation.similarities(
        correlation.compute_pair_moments(train, USERS), USERS
    )


@tidy
def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every item pair with at least one common rater."""
    moments = correlation.compute_pair_moments(
        load_ratings(spark, data_dir), ITEMS, min_shared=1
    )
    return correlation.similarities(moments, ITEMS).select(*ITEM_WEIGHT_COLUMNS)


@tidy
def item_similarity_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of only the similar item pairs found by MinHash LSH."""
    ratings = materialize(select_rating_columns(load_ratings(spark, data_dir)))
    moments = correlation.compute_listed_moments(ratings, ITEMS, similar_items(ratings))
    return correlation.similarities(moments, ITEMS).select(*ITEM_WEIGHT_COLUMNS)


@tidy
def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item similarity graph, with an edge in each direction for every nonzero weight."""
    return neighborhood.neighbors(load_ratings(spark, data_dir), ITEMS)


@tidy
def rank_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of each user's neighbors in the training set by signed similarity."""
    ranked = neighborhood.rank_neighbors(
        preparation.holdout_train(spark, data_dir), USERS
    )
    return ranked.select(
        "user_id", "neighbor_id", "rank", "similarity", "neighbor_mean"
    )


@tidy
def top_item_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each item's top 20 positively correlated neighbors as a serving table."""
    top_neighbors = neighborhood.closest_neighbors(
        load_ratings(spark, data_dir),
        ITEMS,
        NEIGHBORHOOD_SIZE,
        recommendation.MIN_SHARED_RATERS,
    )
    return publish_table(
        top_neighbors.select(
            "item_id", "neighbor_id", "rank", "similarity", "n_shared"
        ),
        f"{output or make_unique_path(spark, 'item-model')}/neighbors",
    )


@tidy
def predict_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the requested ratings from all correlated users who rated the item."""
    holdout = load_holdout(spark, data_dir)
    return user_based.predict_user_based(holdout.train, holdout.requests)


@tidy
def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the user-based predictions as sorted text files and read them back."""
    path = f"{output or make_unique_path(spark, 'export')}/predictions"
    sinks.write_predictions(materialize(predict_user_based(spark, data_dir)), path)
    return read_results(spark, path, PREDICTIONS_CSV)


@tidy
def predict_user_based_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the requested ratings from the 20 most similar users who rated the item."""
    holdout = load_holdout(spark, data_dir)
    predictions = user_based.predict_user_based(
        holdout.train, holdout.requests, NEIGHBORHOOD_SIZE
    )
    return predictions.drop("is_fallback")


@tidy
def predict_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the requested ratings from the user's other ratings, weighted by item correlation."""
    ratings, requests = load_ratings_and_requests(spark, data_dir)
    return item_based.predict_item_based(ratings, requests)


@tidy
def predict_item_based_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the requested ratings using only the similar items found by MinHash LSH."""
    ratings, requests = load_ratings_and_requests(spark, data_dir)
    predictions = item_based.predict_item_based(
        ratings, requests, similar_items(ratings)
    )
    return predictions.drop("n_neighbors")


@tidy
def unpredictable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that need a fallback under each neighborhood method, with the reason."""
    ratings, requests = load_ratings_and_requests(spark, data_dir)
    ratings_by_side = {USERS: holdout_train(ratings, requests), ITEMS: ratings}

    def find_fallback_pairs(side: MatrixSide) -> DataFrame:
        pairs = evidence.unpredictable_pairs(ratings_by_side[side], requests, side)
        return materialize(pairs.selectExpr(f"'{side.name}_based' AS method", "*"))

    return union_all(
        map_concurrently_if_small(ratings, tidy(find_fallback_pairs), SIDES)
    )


@tidy
def explain_item_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated items that contribute most to each item-based prediction."""
    ratings, requests = load_ratings_and_requests(spark, data_dir)
    return item_based.explain_item_predictions(ratings, requests)


@tidy
def recommend_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user from their 20 nearest neighbors' training ratings."""
    return recommendation.recommend_user_based(
        preparation.holdout_train(spark, data_dir)
    )


@tidy
def recommend_item_based(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten unseen items per user from the nearest neighbors of their rated items."""
    return publish_table(
        recommendation.recommend_item_based(load_ratings(spark, data_dir)),
        f"{output or make_unique_path(spark, 'item-based')}/recommendations",
    )


@tidy
def predict_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the global mean plus user and item biases, as a baseline for the other methods."""
    holdout = load_holdout(spark, data_dir)
    return baseline.predict_bias_baseline(holdout.train, holdout.requests)
