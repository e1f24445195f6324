"""Association rules of the form "most users who rated A (or A and B) also rated C".

Frequent itemsets are mined level by level, so a triple is only counted if two of its pairs are
frequent. Excluding any ``min_support - 1`` users still leaves every frequent itemset with at least
one rater, so up to that many of the most active users are skipped when generating pairs and
triples. Instead, each item has a bit ``mask`` recording which of them rated it, and the number of
bits that an itemset's masks have in common is added to its support.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, count, count_distinct, expr

from tastemesh.functions.sets import meets_threshold
from tastemesh.operators.ratings import to_entries, interactions
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import (
    pair_counts,
    aggregate_pairs,
    find_popular_tokens,
    shared_tokens,
)
from tastemesh.plans.skew import join_stored, salted_lookup_join
from tastemesh.schema import ITEM_PAIR, ITEMS

MASK_BITS = 64
COMMON_MASK = "mask_a & mask_b AS mask"


def association_rules(
    ratings: DataFrame, min_support: int = 10, min_confidence: float = 0.5
) -> DataFrame:
    """Return all rules with one or two antecedent items that meet the support and confidence minimums.

    The antecedent is ``item_a < item_b``, or ``item_a = item_b`` for a single item. ``n_condition``
    users rated the antecedent, and ``support`` of them also rated the consequent ``then_item``.
    ``confidence`` is ``support / n_condition``, and ``lift`` is the confidence divided by the
    fraction of all users who rated ``then_item``. Rating values and duplicates are ignored.
    """
    if min_support < 1:
        raise ValueError(f"a rule needs a support of at least 1, not {min_support}")
    raters = materialize(to_entries(interactions(ratings), ITEMS))
    most_active_users = find_popular_tokens(raters, min(min_support - 1, MASK_BITS))
    ranked = raters.join(broadcast(materialize(most_active_users)), "token", "left")
    mask = expr("zeroifnull(bit_or(shiftleft(1L, place))) AS mask")
    frequent_items = materialize(
        ranked.groupBy("id")
        .agg(count("*").alias("size"), mask)
        .where(f"size >= {min_support}")
    )
    entries = materialize(
        salted_lookup_join(
            ranked.where("place IS NULL").drop("place"), frequent_items, "id"
        )
    )
    pairs = materialize(_pairs(entries).where(f"support >= {min_support}"))
    triples = materialize(
        _count_triples(entries, pairs).where(f"support >= {min_support}")
    )

    rules = _build_single_item_rules(pairs).unionByName(
        _build_two_item_rules(triples, pairs)
    )
    confident_rules = rules.where(
        meets_threshold(col("support"), col("n_condition"), min_confidence)
    )
    n_users = raters.agg(count_distinct("token")).scalar()
    confidence = col("support") / col("n_condition")
    consequents = frequent_items.withColumnRenamed("id", "then_item")
    return join_stored(materialize(confident_rules), consequents, ["then_item"]).select(
        *ITEM_PAIR,
        "then_item",
        "n_condition",
        "support",
        confidence.alias("confidence"),
        (confidence / (col("size") / n_users)).alias("lift"),
    )


def _pairs(entries: DataFrame) -> DataFrame:
    return _with_support(pair_counts(entries, ["size_a", "size_b", expr(COMMON_MASK)]))


def _count_triples(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each triple over the raters of its ``rarest`` item by pairing the co-rated items.

    A popular item is rarely the less frequent item of a pair, so its raters are seldom expanded.
    """
    a_is_rarer = "size_a <= size_b"
    co_rated_items = shared_tokens(pairs, entries.select("id", "token")).selectExpr(
        f"if({a_is_rarer}, id_b, id_a) AS id",
        f"struct(if({a_is_rarer}, id_a, id_b) AS rarest, token AS user_id) AS token",
        "mask",
    )
    carry = [col("token.rarest").alias("rarest"), expr(COMMON_MASK)]
    return _with_support(
        aggregate_pairs(
            materialize(co_rated_items), [count("*").alias("count")], carry=carry
        )
    )


def _with_support(counts: DataFrame) -> DataFrame:
    return counts.withColumn("support", col("count") + bit_count("mask")).drop("count")


def _build_single_item_rules(pairs: DataFrame) -> DataFrame:
    both_directions = "stack(2, id_a, id_a, id_b, size_a, id_b, id_b, id_a, size_b)"
    return pairs.selectExpr(
        f"{both_directions} AS (item_a, item_b, then_item, n_condition)", "support"
    )


def _build_two_item_rules(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    rules = triples.selectExpr(
        "stack(3, id_a, id_b, rarest, id_a, rarest, id_b, id_b, rarest, id_a) AS (x, y, then_item)",
        "support",
    ).selectExpr(
        "least(x, y) AS item_a", "greatest(x, y) AS item_b", "then_item", "support"
    )
    antecedents = pairs.select("id_a", "id_b", "support").toDF(
        *ITEM_PAIR, "n_condition"
    )
    return join_stored(rules, antecedents, ITEM_PAIR)
