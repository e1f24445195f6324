"""User-based collaborative filtering with mean-centered neighbor ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, zeroifnull

from tastemesh.functions.numeric import round_to_precision
from tastemesh.functions.pearson import weighted_mean
from tastemesh.operators.evidence import top_k_selector, find_evidence
from tastemesh.operators.ratings import (
    select_rating_columns,
    mean_ratings,
    overall_mean,
)
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import salted_lookup_join
from tastemesh.schema import RATING_KEY, USERS

VOTE_FACTS = ("neighbor_mean", "similarity", "rating")


def predict_user_based(
    train: DataFrame, requests: DataFrame, k: int | None = None
) -> DataFrame:
    """Return ``prediction``, ``n_neighbors`` and ``is_fallback`` for each distinct request.

    The prediction is ``mean(u) + sum(w * (rating - neighbor_mean)) / sum(|w|)``, unclipped, over
    all neighbors who rated the item or over the ``k`` nearest. If there are none, it falls back to
    the user's mean rating, or to the global mean for an unknown user.
    """
    train = materialize(select_rating_columns(train))
    evidence = find_evidence(
        train, requests, USERS, VOTE_FACTS, None if k is None else top_k_selector(k)
    )
    return predict_from_evidence(train, requests, evidence)


def predict_from_evidence(
    train: DataFrame, requests: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Like ``predict_user_based``, but with given evidence, e.g. from a stored ``NeighborhoodModel``."""
    deviations = evidence.groupBy(*RATING_KEY).agg(
        weighted_mean(expr("rating - neighbor_mean")).alias("deviation"),
        count("*").alias("n_neighbors"),
    )
    baseline = coalesce("mean_rating", overall_mean(train))
    return (
        salted_lookup_join(requests, mean_ratings(train, USERS), "user_id", "left")
        .join(deviations, RATING_KEY, "left")
        .select(
            *RATING_KEY,
            round_to_precision(baseline + zeroifnull("deviation")).alias("prediction"),
            zeroifnull("n_neighbors").alias("n_neighbors"),
            col("deviation").isNull().alias("is_fallback"),
        )
    )
