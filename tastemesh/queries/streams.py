"""Streaming queries that process all available files of a table and return the job's result.

When rerun with the same ``output``, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.plans.lineage import make_unique_path, tidy
from tastemesh.queries.inputs import load_ratings
from tastemesh.sources.tables import stream_table
from tastemesh.streaming.models import AlsRefreshJob, ErrorMonitorJob, ScoreRequestsJob
from tastemesh.streaming.ratings import ItemActivityJob, UserMeansJob
from tastemesh.streaming.similarity import SignaturesJob, SimilarItemsJob


@tidy
def stream_user_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each user's rating count and mean as events add, update and withdraw ratings."""
    job = UserMeansJob(spark, output or make_unique_path(spark, "user-means"))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


@tidy
def stream_item_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily activity per item, including late events, to spot trending and hot items."""
    job = ItemActivityJob(spark, output or make_unique_path(spark, "item-activity"))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


@tidy
def stream_minhash_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each item's MinHash signature incrementally, without rescanning the history."""
    job = SignaturesJob(spark, output or make_unique_path(spark, "signatures"))
    return job.catch_up(stream_table(spark, data_dir, "ratings"))


@tidy
def stream_similar_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the similar item pairs, adding and removing pairs as new ratings arrive."""
    job = SimilarItemsJob(spark, output or make_unique_path(spark, "similar-items"))
    return job.catch_up(stream_table(spark, data_dir, "ratings"))


@tidy
def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a stream of prediction requests with a stored item-based model."""
    job = ScoreRequestsJob(spark, output or make_unique_path(spark, "scoring"))
    job.prepare(load_ratings(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "requests"))


@tidy
def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily error of user-based predictions on incoming ratings to detect model drift."""
    job = ErrorMonitorJob(spark, output or make_unique_path(spark, "error-monitor"))
    job.prepare(load_ratings(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


@tidy
def stream_als_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the ALS model from rating events, publishing a new version per micro-batch."""
    job = AlsRefreshJob(spark, output or make_unique_path(spark, "model-refresh"))
    job.prepare(load_ratings(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))
