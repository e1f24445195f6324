"""Baseline predictor: the global mean plus a user bias and an item bias (Koren, 2010)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from tastemesh.functions.numeric import round_to_precision
from tastemesh.operators.ratings import select_rating_columns
from tastemesh.plans.branches import run_concurrently
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import SkewedKey, salted_lookup_join
from tastemesh.schema import ITEMS, RATING_KEY, USERS, MatrixSide

# Sweeps in the same query plan reuse the ratings shuffles, but longer plans are slow to optimize.
SWEEPS_PER_PLAN = 2


def predict_bias_baseline(
    train: DataFrame, requests: DataFrame, sweeps: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return ``user_bias``, ``item_bias`` and ``prediction`` for each distinct request.

    Each sweep refits the item biases and then the user biases, each to the other's residuals.
    ``damping`` is a pseudo-count that shrinks biases toward 0. Unknown ids get a bias of 0.
    """
    if sweeps < 1:
        raise ValueError("the baseline needs at least one sweep")
    train = materialize(select_rating_columns(train))
    global_mean, (user_key, item_key), request_keys = run_concurrently(
        train.sparkSession,
        lambda: lit(train.agg(avg("rating")).first()[0]).cast("double"),
        lambda: SkewedKey.measure_each(train, *RATING_KEY),
        lambda: SkewedKey.measure_each(requests, *RATING_KEY),
    )

    def fit_biases(side: MatrixSide, df: DataFrame, other_bias_col: str) -> DataFrame:
        residual_sum = F.sum(col("rating") - global_mean - col(other_bias_col))
        return df.groupBy(side.id).agg(
            (residual_sum / (count("*") + damping)).alias(f"{side.name}_bias")
        )

    with_user_bias = train.withColumn("user_bias", lit(0.0))
    for sweep in range(1, sweeps + 1):
        item_biases = fit_biases(ITEMS, with_user_bias, "user_bias")
        if sweep % SWEEPS_PER_PLAN == 0:
            item_biases = materialize(item_biases)
        user_biases = fit_biases(
            USERS, salted_lookup_join(train, item_biases, item_key), "item_bias"
        )
        with_user_bias = salted_lookup_join(train, user_biases, user_key)

    for biases, key in zip((user_biases, item_biases), request_keys):
        requests = salted_lookup_join(requests, biases, key, "left")
    user_bias = zeroifnull("user_bias")
    item_bias = zeroifnull("item_bias")
    return requests.select(
        *RATING_KEY,
        round_to_precision(user_bias).alias("user_bias"),
        round_to_precision(item_bias).alias("item_bias"),
        round_to_precision(global_mean + user_bias + item_bias).alias("prediction"),
    )
