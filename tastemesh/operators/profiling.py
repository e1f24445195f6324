"""Data profiling reports: data quality, popularity, skew and cold starts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    zeroifnull,
)

from tastemesh.functions.numeric import is_finite, count_pairs, total, utc_date
from tastemesh.operators.holdout import HoldOut
from tastemesh.operators.ratings import (
    count_degrees,
    interactions,
    mean_ratings,
    drop_null_ids,
)
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import SkewedKey, salted_lookup_join
from tastemesh.schema import ITEMS, RATING_KEY, SIDES

STAR_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def ratings_quality_report(history: DataFrame) -> DataFrame:
    """Return a single row of data quality metrics. An input row can fail several checks.

    ``n_repeats`` counts duplicate rows beyond the first, and ``n_conflicts`` counts user-item pairs
    with more than one distinct finite rating.
    """
    has_ids = col("user_id").isNotNull() & col("item_id").isNotNull()
    rating = when(is_finite("rating"), col("rating"))

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("count"))

    metrics = {
        "n_rows": col("count"),
        "n_null_id": row_count_if(~has_ids),
        "n_no_rating": row_count_if(rating.isNull()),
        "n_off_scale": row_count_if(~rating.isin(STAR_SCALE)),
        "n_no_time": row_count_if(col("rated_at").isNull()),
        "n_repeats": col("count") - 1,
    }
    return (
        history.groupBy(*RATING_KEY, "rating", "rated_at")
        .count()
        .groupBy(*RATING_KEY)
        .agg(
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
            (F.min(rating) < F.max(rating)).alias("differs"),
        )
        .agg(
            *(total(name).alias(name) for name in metrics),
            count_if(has_ids & col("differs")).alias("n_conflicts"),
        )
    )


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return per-item ``n_ratings``, ``mean_rating``, rating ``share`` and ``popularity_rank``."""
    items = materialize(mean_ratings(ratings, ITEMS))
    # Rank distinct counts to keep the global window small: N ratings yield at most sqrt(2 * N).
    preceding_window = Window.orderBy(desc("n_ratings")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_ratings = col("n_ratings")
    n_items = col("count")
    stats_by_count = (
        items.groupBy("n_ratings")
        .count()
        .select(
            n_ratings,
            (n_ratings / F.sum(n_ratings * n_items).over(full_window)).alias("share"),
            (zeroifnull(F.sum(n_items).over(preceding_window)) + 1).alias(
                "popularity_rank"
            ),
        )
    )
    return salted_lookup_join(items, stats_by_count, "n_ratings").select(
        *items.columns, "share", "popularity_rank"
    )


def activity_distribution(history: DataFrame) -> DataFrame:
    """Count users, items and their co-rating pairs by power-of-two activity ``level``."""
    level = expr("shiftleft(1L, length(bin(n_ratings)) - 1)").alias("level")
    return (
        count_degrees(interactions(history))
        .groupBy("side", level)
        .agg(
            count("*").alias("n_ids"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum(count_pairs(col("n_ratings"))).alias("n_pairs"),
            F.max("n_ratings").alias("max_degree"),
        )
    )


def with_training_stats(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Add the counts ``n_user`` and ``n_item`` and the means ``user_mean`` and ``item_mean``."""
    result = requests
    for side, join_key in zip(SIDES, SkewedKey.measure_each(requests, *RATING_KEY)):
        stats = mean_ratings(train, side).toDF(
            side.id, f"n_{side.name}", f"{side.name}_mean"
        )
        result = salted_lookup_join(result, stats, join_key, "left")
    count_columns = ["n_user", "n_item"]
    return result.fillna(0, count_columns).select(
        *requests.columns, *count_columns, "user_mean", "item_mean"
    )


def request_coverage(holdout: HoldOut) -> DataFrame:
    """Return each request's training counts, cold-start ``status`` and ground truth flag."""
    is_known_user = col("n_user") > 0
    is_known_item = col("n_item") > 0
    status = (
        when(is_known_user & is_known_item, "warm")
        .when(is_known_item, "cold_user")
        .when(is_known_user, "cold_item")
        .otherwise("cold_both")
    )
    has_truth = col("rating").isNotNull().alias("has_truth")
    return (
        with_training_stats(holdout.requests, holdout.train)
        .join(holdout.truth, RATING_KEY, "left")
        .select(*RATING_KEY, "n_user", "n_item", status.alias("status"), has_truth)
    )


def approx_audience_sizes(history: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``approx_raters`` per item and ``period`` (a UTC year, or ``all``).

    A single scan builds one HyperLogLog sketch per item and year; ``all`` is their union.
    """
    year = F.year(utc_date("rated_at")).cast("string").alias("year")
    return (
        drop_null_ids(history)
        .groupBy("item_id", year)
        .agg(count("*").alias("n_rows"), hll_sketch_agg("user_id").alias("raters"))
        .withColumn("period", explode(array_compact(array("year", lit("all")))))
        .groupBy("item_id", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters"),
        )
    )
