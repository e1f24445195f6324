"""Exact top-k similar items by the Jaccard similarity of their raters, with no threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, isnotnull, struct

from tastemesh.functions.sets import overlap_columns
from tastemesh.operators.set_join import SetFamily
from tastemesh.plans.branches import union_all
from tastemesh.plans.copies import select_leaders
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import is_anchor, pair_counts, with_anchors
from tastemesh.plans.ranking import top_k
from tastemesh.plans.skew import salted_lookup_join
from tastemesh.schema import ITEMS

LINK_COLUMNS = ["id", "neighbor_id", "jaccard"]


def top_similar_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's ``k`` most similar items as ``(item_id, neighbor_id, rank, jaccard)``.

    Ties are broken by id. Neither a user who rated everything nor a large group of items with
    identical raters causes quadratic work: items are not joined on their anchor, and each group
    shares one neighbor list.
    """
    family = SetFamily.of(ratings, ITEMS)
    entries = materialize(with_anchors(family.leader_members()))
    candidates = [
        _best(_find_non_anchor_links(entries), k).select(LINK_COLUMNS),
        _find_anchor_only_links(entries, k),
        select_leaders(family.sets).selectExpr(
            "id", "id AS neighbor_id", "1D AS jaccard"
        ),
    ]
    max_jaccard = F.max("jaccard").alias("jaccard")
    links = union_all(candidates).groupBy("id", "neighbor_id").agg(max_jaccard)
    neighbors = _expand_groups_to_items(
        materialize(_best(links, k + 1).select(LINK_COLUMNS)), family.sets, k
    )
    return neighbors.selectExpr("id AS item_id", "neighbor_id", "rank", "jaccard")


def _best(links: DataFrame, k: int) -> DataFrame:
    return top_k(links, ["id"], [desc("jaccard"), "neighbor_id"], k)


def _find_non_anchor_links(entries: DataFrame) -> DataFrame:
    """Return links in both directions between items that share a token other than a common anchor."""
    flagged = entries.withColumns(
        {"passive": is_anchor(), "anchored": isnotnull("anchor")}
    )
    n_anchors = expr(
        "if(anchored_a AND anchored_b AND anchor_a = anchor_b, 1, 0) AS n_anchors"
    )
    counts = pair_counts(flagged, ["size_a", "size_b", n_anchors], are_sorted=True)
    return (
        counts.withColumn("n_intersection", expr("count + n_anchors"))
        .select("id_a", "id_b", *overlap_columns())
        .selectExpr("stack(2, id_a, id_b, id_b, id_a) AS (id, neighbor_id)", "jaccard")
    )


def _find_anchor_only_links(entries: DataFrame, k: int) -> DataFrame:
    """Return top-k candidate links between items, assuming that they share only their anchor.

    For such items, similarity decreases with the neighbor's set size, so only the ``k + 1`` smallest
    sets per anchor are needed. For items that share more, this underestimates the similarity, and
    the exact value takes precedence when the candidates are merged.
    """
    anchor_entries = entries.where(is_anchor())
    smallest_sets = (
        top_k(anchor_entries, ["token"], ["size", "id"], k + 1)
        .groupBy("token")
        .agg(collect_list(struct("id", "size")).alias("smallest"))
    )
    return (
        salted_lookup_join(anchor_entries, smallest_sets, "token")
        .selectExpr("id", "size", "inline(smallest) AS (neighbor_id, neighbor_size)")
        .selectExpr("id", "neighbor_id", "1 / (size + neighbor_size - 1) AS jaccard")
    )


def _expand_groups_to_items(links: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """Expand each group's top ``k + 1`` groups into each item's top ``k`` items, excluding itself."""
    lowest_ids = (
        top_k(sets, ["leader"], ["id"], k + 1)
        .groupBy(col("leader").alias("neighbor_id"))
        .agg(collect_list("id").alias("copies"))
    )
    expanded = salted_lookup_join(links, lowest_ids, "neighbor_id").selectExpr(
        "id", "explode(copies) AS neighbor_id", "jaccard"
    )
    group_neighbors = (
        _best(expanded, k + 1)
        .groupBy(col("id").alias("leader"))
        .agg(collect_list(struct("neighbor_id", "jaccard")).alias("shelf"))
    )
    item_neighbors = salted_lookup_join(
        sets.select("id", "leader"), group_neighbors, "leader"
    )
    return _best(
        item_neighbors.selectExpr("id", "inline(shelf)").where("id != neighbor_id"), k
    )
