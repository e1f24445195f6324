"""Entity resolution: merge users with matching ratings so that a model counts each person once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, expr, struct

from tastemesh.functions.numeric import round_to_precision
from tastemesh.functions.sets import fingerprint
from tastemesh.operators.correlation import compute_listed_moments
from tastemesh.operators.ratings import select_rating_columns
from tastemesh.operators.set_join import SetFamily
from tastemesh.plans.components import connected_components
from tastemesh.plans.copies import select_leaders, with_group_leaders
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import salted_lookup_join, with_group_aggregates
from tastemesh.schema import USERS


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum shared items, Jaccard similarity and rating correlation for two users to match."""

    min_shared: int = 10
    min_jaccard: float = 0.5
    min_correlation: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.min_correlation <= 1:
            raise ValueError("the least correlation must be above 0 and at most 1")


def resolve_accounts(
    ratings: DataFrame, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Group transitively matching users into accounts, each identified by its lowest user id.

    Returns ``(user_id, account_id, n_users)``. No match is missed. Eligible users with identical
    ratings match by definition, so only one of them is compared with other users. ``ratings`` is
    read more than once and should be cheap to recompute.
    """
    profiles = materialize(
        ratings.withColumn("entry", struct("item_id", "rating"))
        .groupBy(col("user_id").alias("id"))
        .agg(fingerprint("entry"), expr("min(rating) < max(rating) AS varies"))
    )
    is_eligible = col("varies") & (col("fingerprint.size") >= thresholds.min_shared)
    grouped = with_group_leaders(profiles.where(is_eligible), "fingerprint")
    user_to_leader = materialize(grouped.select("id", "leader"))
    leader_ratings = salted_lookup_join(
        ratings,
        select_leaders(user_to_leader).selectExpr("id AS user_id"),
        "user_id",
        "left_semi",
    )
    edges = _links(
        materialize(select_rating_columns(leader_ratings)), thresholds
    ).union(user_to_leader)
    accounts = materialize(
        profiles.join(connected_components(edges), "id", "left").selectExpr(
            "id AS user_id", "coalesce(root, id) AS account_id"
        )
    )
    return with_group_aggregates(accounts, "account_id", n_users=count("*"))


def merge_ratings(ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the latest rating for each account and item, with its timestamp and user id.

    Null timestamps sort as oldest. Ties go to the higher rating, then to the lower user id.
    """
    sort_key = struct("rated_at", "rating", bitwise_not("user_id").alias("inverted_id"))
    return (
        salted_lookup_join(ratings, accounts, "user_id")
        .groupBy("account_id", "item_id", "n_users")
        .agg(F.max(sort_key).alias("winner"))
        .selectExpr(
            "account_id",
            "item_id",
            "winner.rating",
            "winner.rated_at",
            "~winner.inverted_id AS user_id",
            "n_users",
        )
    )


def _links(ratings: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Return matching user pairs, using an exact set join to limit the pairs to correlate."""
    family = SetFamily.of(ratings, USERS)
    overlapping = family.exact_links(thresholds.min_jaccard)
    candidate_pairs = family.pairs(
        overlapping.where(col("n_intersection") >= thresholds.min_shared)
    )
    correlations = compute_listed_moments(ratings, USERS, candidate_pairs)
    return correlations.where(
        round_to_precision("similarity") >= thresholds.min_correlation
    ).select("id_a", "id_b")
