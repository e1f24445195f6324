"""Evaluation metrics for predictions, recommendation lists and pair searches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tastemesh.functions.numeric import round_to_precision
from tastemesh.operators.holdout import HoldOut
from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import materialize
from tastemesh.plans.reports import aggregate_rows
from tastemesh.schema import ITEM_PAIR, RATING_KEY

# Histogram bucket labels for absolute error, in stars.
ERROR_BUCKETS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def prediction_errors(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Join predictions to actual ratings, adding ``abs_error`` and ``squared_error``."""
    return (
        truth.join(predictions, RATING_KEY)
        .withColumn(
            "abs_error", round_to_precision(F.abs(col("prediction") - col("rating")))
        )
        .withColumn("squared_error", col("abs_error") * col("abs_error"))
    )


def error_aggregates(*names: str) -> list[Column]:
    """Return the named aggregate expressions over the output of ``prediction_errors``.

    Valid names are ``n_scored``, ``n_fallback``, ``buckets``, ``rmse``, ``mae`` and
    ``squared_sum``.
    """
    aggregates = {
        "n_scored": count("abs_error"),
        "n_fallback": count_if(col("is_fallback") & col("abs_error").isNotNull()),
        "buckets": array(*_bucket_counts()),
        "rmse": sqrt(avg("squared_error")),
        "mae": avg("abs_error"),
        "squared_sum": F.sum("squared_error"),
    }
    return [aggregates[name].alias(name) for name in names]


def _bucket_counts() -> list[Column]:
    error = col("abs_error")
    last_bucket = len(ERROR_BUCKETS) - 1
    bounded_counts = [
        count_if((error >= low) & (error < low + 1)) for low in range(last_bucket)
    ]
    return [*bounded_counts, count_if(error >= last_bucket)]


def error_histogram(errors: DataFrame) -> DataFrame:
    """Return ``(bucket, n)`` for each of the ``ERROR_BUCKETS``, including empty buckets."""
    rows = (
        {"bucket": lit(label), "n": n}
        for label, n in zip(ERROR_BUCKETS, _bucket_counts())
    )
    return aggregate_rows(errors, rows)


def error_report(errors: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize prediction errors in a single row.

    The columns are ``n_requested``, ``n_scored``, ``buckets``, ``rmse`` and ``rmse_requested``.
    ``rmse_requested`` divides by the number of distinct requests, so it understates the error of
    a method that skips some.
    """
    n_requested = requests.agg(count("*")).scalar().alias("n_requested")
    return (
        errors.agg(*error_aggregates("n_scored", "buckets", "rmse", "squared_sum"))
        .select(n_requested, "*")
        .withColumn("rmse_requested", sqrt(try_divide("squared_sum", "n_requested")))
        .drop("squared_sum")
    )


def compare_predictions(
    predictions: Mapping[str | int, DataFrame],
    truth: DataFrame,
    label_col: str,
    *metrics: str,
) -> DataFrame:
    """Return one row of ``error_aggregates`` per prediction set, with its name in ``label_col``."""
    truth = materialize(truth)
    return union_all(
        prediction_errors(df, truth).agg(
            lit(name).alias(label_col), *error_aggregates(*metrics)
        )
        for name, df in predictions.items()
    )


def error_quantiles(
    errors: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Return ``(pct, n_scored, abs_error)``, using approximate quantiles to avoid a full sort."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("abs_error", fractions, QUANTILE_ACCURACY)
    rows = (
        {
            "pct": lit(percentile),
            "n_scored": count("abs_error"),
            "abs_error": quantiles[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return aggregate_rows(errors, rows)


def error_by_user_activity(
    errors: DataFrame, train: DataFrame, thresholds: Sequence[int] = (1, 5, 20, 100)
) -> DataFrame:
    """Aggregate errors by user activity.

    ``min_ratings`` is the highest threshold that the user's training rating count reaches, or 0.
    """
    thresholds_met = (
        when(col("count") >= threshold, threshold) for threshold in thresholds
    )
    user_errors = errors.groupBy("user_id").agg(
        *error_aggregates("n_scored", "n_fallback", "squared_sum")
    )
    return (
        user_errors.join(train.groupBy("user_id").count(), "user_id", "left")
        .groupBy(greatest(lit(0), *thresholds_met).alias("min_ratings"))
        .agg(
            *(F.sum(name).alias(name) for name in ("n_scored", "n_fallback")),
            sqrt(try_divide(F.sum("squared_sum"), F.sum("n_scored"))).alias("rmse"),
        )
    )


def ranking_metrics(
    recommendations: DataFrame,
    holdout: HoldOut,
    cutoffs: Sequence[int] = (1, 5, 10),
    min_rating: float = 4.0,
) -> DataFrame:
    """Compute precision, recall, hit rate and catalog coverage at each cutoff ``k``.

    An item is relevant if its held-out rating is at least ``min_rating``. All metrics are computed
    over the users who have a relevant item, whether or not they have recommendations.
    """
    relevant = materialize(holdout.truth.where(col("rating") >= min_rating))
    user_recs = materialize(
        recommendations.join(relevant.select("user_id").distinct(), "user_id")
    )
    user_hits = (
        relevant.join(user_recs, RATING_KEY, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            *(count_if(col("rank") <= k).alias(f"hits_{k}") for k in cutoffs),
        )
    )
    best_ranks = user_recs.groupBy("item_id").agg(F.min("rank").alias("rank"))
    item_ranks = (
        holdout.train.select("item_id").distinct().join(best_ranks, "item_id", "left")
    )

    def metrics_at(k: int) -> dict[str, Column]:
        hits = col(f"hits_{k}")
        return {
            "k": lit(k),
            "n_users": count("user_id"),
            "precision_at_k": avg(hits / k),
            "recall_at_k": avg(hits / col("n_relevant")),
            "hit_rate": avg((hits > 0).cast("int")),
            "coverage": try_divide(count_if(col("rank") <= k), count("item_id")),
        }

    return aggregate_rows(
        user_hits.unionByName(item_ranks, allowMissingColumns=True),
        map(metrics_at, cutoffs),
    )


def confusion_metrics(
    tp: Column, n_found: Column, n_listed: Column
) -> dict[str, Column]:
    """Return TP, FP, FN, precision and recall columns. Ratios are null if the divisor is zero."""
    return {
        "tp": tp,
        "fp": n_found - tp,
        "fn": n_listed - tp,
        "pair_precision": try_divide(tp, n_found),
        "pair_recall": try_divide(tp, n_listed),
    }


def pair_precision_recall(
    found_pairs: DataFrame, expected_pairs: DataFrame
) -> DataFrame:
    """Return one row of metrics comparing two sets of distinct pairs with ``item_a < item_b``."""
    joined = found_pairs.select(*ITEM_PAIR, lit(True).alias("found")).join(
        expected_pairs.select(*ITEM_PAIR, lit(True).alias("listed")), ITEM_PAIR, "full"
    )
    counts = {"n_found": count("found"), "n_listed": count("listed")}
    tp = count_if(col("found") & col("listed"))
    return aggregate_rows(joined, [counts | confusion_metrics(tp, **counts)])
