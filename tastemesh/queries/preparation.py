"""Queries that clean, split, reshape and profile the ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs.validation import validate_sources
from tastemesh.operators import holdout, matrix, profiling, ratings
from tastemesh.plans.branches import map_concurrently
from tastemesh.plans.lineage import make_unique_path, materialize, tidy
from tastemesh.queries.inputs import (
    load_history,
    load_holdout,
    load_ratings,
    load_requests,
)
from tastemesh.schema import ITEMS, USERS
from tastemesh.sources import csv_files
from tastemesh.sources.lines import classify_table
from tastemesh.sources.sinks import write_request_pairs
from tastemesh.sources.tables import read_table

LINE_TABLES = {
    "rating_lines": csv_files.RATINGS_CSV,
    "request_lines": csv_files.USER_ITEM_CSV,
    "pair_lines": csv_files.PAIRS_CSV,
}


@tidy
def validate_input_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the valid, header and malformed lines of each CSV file stored in the line tables.

    With ``strict``, raise ``MalformedLineError`` at the first malformed line instead.
    """

    def classify(table: str) -> DataFrame:
        return classify_table(read_table(spark, data_dir, table), LINE_TABLES[table])

    classified = dict(zip(LINE_TABLES, map_concurrently(spark, classify, LINE_TABLES)))
    return validate_sources(classified, strict)


@tidy
def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid rating per user and item, the deduplicated input to every predictor."""
    return load_ratings(spark, data_dir)


@tidy
def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs, ignoring rating values, for set similarity queries."""
    return ratings.interactions(load_history(spark, data_dir))


@tidy
def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user and item ids to contiguous indices, for consumers that need small ids."""
    return matrix.id_dictionary(load_history(spark, data_dir))


@tidy
def utility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the binary user-item matrix, with one sparse row per user."""
    return matrix.utility_matrix(load_history(spark, data_dir))


@tidy
def holdout_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth ratings of the requested pairs, for evaluating predictions."""
    return holdout.holdout_truth(
        load_ratings(spark, data_dir), load_requests(spark, data_dir)
    )


@tidy
def holdout_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings, excluding the requested pairs to prevent data leakage."""
    return holdout.holdout_train(
        load_ratings(spark, data_dir), load_requests(spark, data_dir)
    )


@tidy
def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into one sorted array."""
    return matrix.profiles(load_ratings(spark, data_dir), USERS)


@tidy
def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's ratings into sorted blocks of 1,000 to bound row size for hot items."""
    return matrix.profile_blocks(load_ratings(spark, data_dir), ITEMS)


@tidy
def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's training mean, the baseline and fallback for user-based prediction."""
    return ratings.mean_ratings(holdout_train(spark, data_dir), USERS)


@tidy
def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the rating history that would break or bias a predictor."""
    return profiling.ratings_quality_report(load_history(spark, data_dir))


@tidy
def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by rating count, to identify hot items and popular default recommendations."""
    return profiling.item_rating_stats(load_ratings(spark, data_dir))


@tidy
def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user and item skew, with the number of co-rating pairs at each activity level."""
    return profiling.activity_distribution(load_history(spark, data_dir))


@tidy
def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's cold-start status and whether it has a ground-truth rating."""
    return profiling.request_coverage(load_holdout(spark, data_dir))


@tidy
def holdout_random_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag a reproducible 20% of the ratings as the test set and write it as request files."""
    split = materialize(holdout.random_split(load_ratings(spark, data_dir)))
    write_request_pairs(
        split.where("is_test"), f"{output or make_unique_path(spark, 'split')}/requests"
    )
    return split


@tidy
def holdout_latest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most recent 20% of each user's ratings as the test set, for temporal evaluation."""
    return holdout.latest_split(load_ratings(spark, data_dir))


@tidy
def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core by iteratively dropping users and items with fewer than five ratings."""
    return matrix.dense_core(load_ratings(spark, data_dir))


@tidy
def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct rater count, per year and overall, from the raw history."""
    return profiling.approx_audience_sizes(load_history(spark, data_dir))
