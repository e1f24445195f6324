"""Tests for accounts, association rules and ranges: edge cases on synthetic ratings, and job output."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from tastemesh.operators import accounts, rules
from tastemesh.operators.ratings import current_ratings
from tastemesh.plans.lineage import materialize
from tastemesh.queries.neighborhood_sql import PREDICT_USER_BASED_SQL
from tastemesh.schema import HISTORY_SCHEMA, REQUEST_SCHEMA
from tests.odd_tables import LOWEST_ID, BASE_TIMESTAMP
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    count_intermediate_rows,
)


def test_accounts_transitively_link_users_meeting_all_match_criteria(strained):
    def make_profile(items, rating_fn=lambda item: 1.0 + item % 5):
        return {item: rating_fn(item) for item in items}

    profiles = {
        LOWEST_ID: make_profile(range(15)),
        2: make_profile(range(5, 20)),
        3: make_profile(range(10, 25)),
        4: make_profile(range(9)),
        5: make_profile(range(15), lambda item: 5.0 - item % 5),
        6: make_profile(range(15, 31 + 1)),
        7: make_profile(range(50, 70), lambda _: 3.0),
        8: make_profile(range(50, 70), lambda _: 3.0),
    } | {
        duplicate_user: make_profile(range(80, 90))
        for duplicate_user in range(100, 400)
    }
    rows = [
        (user, *entry, BASE_TIMESTAMP)
        for user, profile in profiles.items()
        for entry in profile.items()
    ]
    ratings = materialize(
        current_ratings(strained.createDataFrame(rows, HISTORY_SCHEMA))
    )
    resolved = materialize(accounts.resolve_accounts(ratings))
    assert collect_by_key(resolved.select("user_id", "account_id", "n_users"), 1) == (
        {user: (user, 1) for user in profiles}
        | dict.fromkeys([LOWEST_ID, 2, 3], (LOWEST_ID, 3))
        | dict.fromkeys(range(100, 400), (100, 300))
    )
    merged = accounts.merge_ratings(ratings, resolved).where(
        f"account_id = {LOWEST_ID}"
    )
    source_users = [
        user for _, user in sorted(collect_rows(merged.select("item_id", "user_id")))
    ]
    assert source_users == [LOWEST_ID] * 15 + [2] * 5 + [3] * 5


@pytest.mark.parametrize("min_support", [1, 4])
def test_association_rules_match_brute_force(spark, min_support):
    rng = random.Random(min_support)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 9))) for _ in range(30)]
    counts = Counter(
        itemset
        for basket in baskets
        for n in (1, 2, 3)
        for itemset in combinations(basket, n)
    )
    expected = []
    for items, support in counts.items():
        for consequent in items if len(items) > 1 and support >= min_support else ():
            antecedent = tuple(item for item in items if item != consequent)
            if (confidence := support / counts[antecedent]) >= 0.5:
                metrics = (
                    counts[antecedent],
                    support,
                    confidence,
                    confidence * 30 / counts[(consequent,)],
                )
                expected.append((antecedent[0], antecedent[-1], consequent, *metrics))
    rows = [(user, item) for user, basket in enumerate(baskets) for item in basket]
    actual = rules.association_rules(
        spark.createDataFrame(rows * 2, REQUEST_SCHEMA), min_support
    )
    assert_same_rows(collect_rows(actual), expected)


def test_hot_users_count_toward_support_without_row_explosion(spark):
    rated_pairs = spark.range(9000).selectExpr(
        "explode(array(-1, -2, id div 3)) user_id", "id item_id"
    )

    def mine_rules():
        assert rules.association_rules(rated_pairs, min_support=3).count() == 3000 * (
            6 + 3
        )

    assert count_intermediate_rows(mine_rules) < 150_000
