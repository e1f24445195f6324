"""Jaccard similarity between items by audience, and between users by rated items.

These operators accept any DataFrame with ``user_id`` and ``item_id``. Rating values, duplicates and
rows with a null id are ignored. Pairs are returned with the lower id first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tastemesh.functions.minhash import DEFAULT_BANDING, Banding
from tastemesh.functions.numeric import total
from tastemesh.functions.sets import overlap_columns, meets_threshold
from tastemesh.operators.evaluation import confusion_metrics
from tastemesh.operators.overlap_classes import OverlapClasses
from tastemesh.operators.ratings import to_entries, interactions, normalize_pairs
from tastemesh.operators.set_join import SetFamily
from tastemesh.plans.branches import run_concurrently, map_concurrently
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import shared_tokens, join_both_ids
from tastemesh.plans.reports import aggregate_rows
from tastemesh.plans.skew import with_group_aggregates
from tastemesh.schema import ITEM_PAIR, ITEMS, USERS

DEFAULT_JACCARD_THRESHOLD = 0.5


def similar_items(
    df: DataFrame,
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    banding: Banding = DEFAULT_BANDING,
) -> DataFrame:
    """Find item pairs whose audiences meet a Jaccard threshold, using MinHash LSH.

    ``n_intersection``, ``n_union`` and ``jaccard`` are exact, so there are no false positives. With
    the default banding, a pair with similarity 0.5 is missed with a probability of 0.3%.
    """
    family = SetFamily.of(df, ITEMS, hashes=banding.hashes)
    return family.pairs(family.lsh_links(threshold, banding))


def similar_items_exact(
    df: DataFrame, threshold: float = DEFAULT_JACCARD_THRESHOLD
) -> DataFrame:
    """Find similar item pairs like ``similar_items``, but with no false negatives."""
    family = SetFamily.of(df, ITEMS)
    return family.pairs(family.exact_links(threshold))


def similar_users(
    df: DataFrame, threshold: float = DEFAULT_JACCARD_THRESHOLD, min_items: int = 5
) -> DataFrame:
    """Find pairs of users who rated similar sets of at least ``min_items`` items.

    Uses the exact join, because MinHash would pair many users through an item they all rated.
    """
    family = SetFamily.of(df, USERS, min_items)
    return family.pairs(family.exact_links(threshold))


def pair_jaccard(df: DataFrame) -> DataFrame:
    """Compute the overlap of every pair of items that share a rater.

    The output size is quadratic in the most active user's item count. Overlaps are computed
    between classes of items and expanded to item pairs at the end.
    """
    return _to_item_overlaps(OverlapClasses.of(df, ITEMS).all_overlaps())


def listed_pair_jaccard(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the overlap of each given pair; ``jaccard`` is null if neither item has a rater."""
    return _compute_listed_overlaps(
        materialize(to_entries(interactions(df), ITEMS)), pairs
    )


def _compute_listed_overlaps(members: DataFrame, pairs: DataFrame) -> DataFrame:
    normalized_pairs = normalize_pairs(pairs).toDF("id_a", "id_b")
    sizes = members.groupBy("id").agg(count("*").alias("size"))
    pairs_with_sizes = materialize(
        join_both_ids(normalized_pairs, sizes, "left").fillna(0)
    )
    counts = (
        shared_tokens(pairs_with_sizes, members)
        .groupBy("id_a", "id_b")
        .agg(count("*").alias("n_intersection"))
    )
    return _to_item_overlaps(
        pairs_with_sizes.join(counts, ["id_a", "id_b"], "left").fillna(0)
    )


def _to_item_overlaps(counts: DataFrame) -> DataFrame:
    return counts.withColumnsRenamed(ITEMS.pair_names).select(
        *ITEM_PAIR, *overlap_columns()
    )


def identical_audiences(df: DataFrame) -> DataFrame:
    """Find items with identical sets of raters, using the lowest item id as the group id."""
    duplicates = SetFamily.of(df, ITEMS).sets.where("n_copies > 1")
    return duplicates.selectExpr(
        "id AS item_id",
        "leader AS group_id",
        "n_copies AS group_size",
        "size AS n_raters",
    )


def similar_item_clusters(
    df: DataFrame, threshold: float = DEFAULT_JACCARD_THRESHOLD
) -> DataFrame:
    """Return ``(item_id, cluster_id, cluster_size)`` for connected components of similar items."""
    clusters = OverlapClasses.of(df, ITEMS).clusters(threshold)
    assignments = materialize(clusters.toDF("item_id", "cluster_id"))
    return with_group_aggregates(assignments, "cluster_id", cluster_size=count("*"))


def threshold_sweep(
    df: DataFrame,
    pairs: DataFrame,
    percentages: Sequence[int] = (30, 40, 50, 60, 70, 80, 90),
) -> DataFrame:
    """Compute precision and recall of similar pairs against ``pairs`` at each Jaccard threshold.

    Only the given pairs are scored individually. Similar pairs are counted by overlap class.
    """
    members = to_entries(materialize(interactions(df)), ITEMS)
    predicted_counts, listed_overlaps = run_concurrently(
        df.sparkSession,
        lambda: OverlapClasses.of_members(members, ITEMS).pair_counts(
            min(percentages) / 100
        ),
        lambda: _compute_listed_overlaps(members, pairs),
    )
    n_intersection = col("n_intersection")
    n_union = col("n_union")
    counts = predicted_counts.withColumnRenamed("n_pairs", "found").unionByName(
        listed_overlaps.select(n_intersection, n_union, lit(1).alias("listed")),
        allowMissingColumns=True,
    )

    def build_metrics(percentage: int) -> dict[str, Column]:
        is_similar = (n_union > 0) & meets_threshold(
            n_intersection, n_union, percentage / 100
        )
        n_predicted, tp = (
            total(when(is_similar, col(name))) for name in ("found", "listed")
        )
        return {
            "threshold_pct": lit(percentage),
            **confusion_metrics(tp, n_predicted, total("listed")),
        }

    return aggregate_rows(counts, map(build_metrics, percentages))


def similar_pair_changes(
    before: DataFrame, after: DataFrame, threshold: float = DEFAULT_JACCARD_THRESHOLD
) -> DataFrame:
    """Return pairs that are similar in either version of the ratings and whose similarity changed.

    ``change`` is ``added``, ``removed`` or ``shifted``. The search is limited to items whose raters
    differ between the versions.
    """
    spark = before.sparkSession
    old_sets, new_sets = map_concurrently(
        spark, lambda df: SetFamily.of(df, ITEMS), [before, after]
    )
    version_counts = (
        old_sets.members.union(new_sets.members).groupBy("id", "token").count()
    )
    changed_ids = materialize(version_counts.where("count = 1").select("id").distinct())

    def find_similar_pairs(family: SetFamily) -> DataFrame:
        return materialize(family.exact_pairs_of(changed_ids, threshold))

    def add_missing_pairs(
        family: SetFamily, pairs: DataFrame, other_pairs: DataFrame, output_col: str
    ) -> DataFrame:
        missing = _compute_listed_overlaps(
            family.members, other_pairs.join(pairs, ITEM_PAIR, "left_anti")
        )
        return pairs.unionByName(missing).select(
            *ITEM_PAIR, zeroifnull("jaccard").alias(output_col)
        )

    old_pairs, new_pairs = map_concurrently(
        spark, find_similar_pairs, [old_sets, new_sets]
    )
    old_scores, new_scores = run_concurrently(
        spark,
        lambda: add_missing_pairs(old_sets, old_pairs, new_pairs, "jaccard_before"),
        lambda: add_missing_pairs(new_sets, new_pairs, old_pairs, "jaccard_after"),
    )
    old_jaccard = col("jaccard_before")
    new_jaccard = col("jaccard_after")
    change_type = (
        when(old_jaccard < threshold, "added")
        .when(new_jaccard < threshold, "removed")
        .otherwise("shifted")
    )
    changed_pairs = old_scores.join(new_scores, ITEM_PAIR).where(
        old_jaccard != new_jaccard
    )
    return changed_pairs.select(
        *ITEM_PAIR, change_type.alias("change"), old_jaccard, new_jaccard
    )
