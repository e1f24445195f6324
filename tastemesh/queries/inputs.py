"""Loaders for the cleaned inputs shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.holdout import HoldOut
from tastemesh.operators.ratings import (
    select_rating_columns,
    current_ratings,
    interactions,
)
from tastemesh.plans.branches import map_concurrently
from tastemesh.plans.lineage import materialize
from tastemesh.sources.tables import read_table


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating history."""
    return read_table(spark, data_dir, "ratings")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest rating for each user-item pair."""
    return current_ratings(load_history(spark, data_dir))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct requests with a non-null user and item."""
    return interactions(read_table(spark, data_dir, "requests"))


def load_ratings_and_requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the latest ratings and the distinct requests, materializing both for reuse."""
    dfs = [
        select_rating_columns(load_ratings(spark, data_dir)),
        load_requests(spark, data_dir),
    ]
    return map_concurrently(spark, materialize, dfs)


def load_holdout(spark: SparkSession, data_dir: str) -> HoldOut:
    """Load the latest ratings, holding out those of the requested user-item pairs."""
    requests = read_table(spark, data_dir, "requests")
    return HoldOut.of_requests(load_ratings(spark, data_dir), requests)
