"""Tests that hot users and unusual ratings keep results exact and cost bounded. Data is synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tastemesh import settings
from tastemesh.operators import audience, correlation
from tastemesh.operators.overlap_classes import OverlapClasses
from tastemesh.operators.user_based import predict_user_based
from tastemesh.plans import copies
from tastemesh.schema import ITEMS, PAIR_SCHEMA, REQUEST_SCHEMA, USERS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    count_plan_rows,
    collect_rows,
    count_intermediate_rows,
)
from tests.test_hard_inputs import make_ratings_df


def assign_random_ratings(pairs, seed=0):
    rng = random.Random(seed)
    return {pair: rng.randint(1, 10) / 2 for pair in pairs}


def generate_hot_user_ratings():
    """Generate ratings from three overlapping hot users, single-item users and users with a few items."""
    rng, pairs = random.Random(1), []
    for item in range(110):
        raters = [-user for user in (1, 2, 3) if rng.random() > user / 4.5]
        raters += rng.sample(range(40), rng.choice([0, 0, 1, 2]))
        raters += range(1000 + 10 * item, 1000 + 10 * item + rng.randrange(4))
        pairs += [(user, item) for user in raters]
    return assign_random_ratings(pairs)


HOT_USER_RATINGS = generate_hot_user_ratings()
RATERS_BY_ITEM = brute_force.raters_by_item(HOT_USER_RATINGS)
OVERLAPS = {
    (a, b): (
        len(RATERS_BY_ITEM[a] & RATERS_BY_ITEM[b]),
        len(RATERS_BY_ITEM[a] | RATERS_BY_ITEM[b]),
    )
    for a, b in combinations(sorted(RATERS_BY_ITEM), 2)
    if RATERS_BY_ITEM[a] & RATERS_BY_ITEM[b]
}


def make_hot_user_catalog(spark, n_items, items_per_user, hot_users=(-1,)):
    """Build a ratings DataFrame in which every item is rated by all hot users and one regular user."""
    pairs = [
        (user, item)
        for item in range(n_items)
        for user in (*hot_users, item // items_per_user)
    ]
    return make_ratings_df(spark, assign_random_ratings(pairs))


@pytest.fixture(scope="module")
def touchy(spark):
    """Return a session in which a user with a few dozen items is both a hub and an oversized bucket."""
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, 200)
    session.conf.set(settings.PAIRS_PER_TASK.key, 900)
    session.conf.set(settings.CROWDED_BUCKET.key, 12)
    return session


def test_overlaps_with_multiple_hubs(touchy, monkeypatch):
    monkeypatch.setattr(copies, "MIN_DENSE_COPIES", 3)
    jaccard_df = audience.pair_jaccard(make_ratings_df(touchy, HOT_USER_RATINGS))
    assert collect_by_key(jaccard_df.drop("jaccard")) == OVERLAPS


def test_correlations_with_multiple_hubs(touchy):
    ratings = HOT_USER_RATINGS | {
        (user, 7): 3 + user / 1e6 for user in RATERS_BY_ITEM[7]
    }
    expected = []
    for a, b in OVERLAPS:
        xs, ys = (
            [ratings[user, item] for user in RATERS_BY_ITEM[a] & RATERS_BY_ITEM[b]]
            for item in (a, b)
        )
        means = sum(xs) / len(xs), sum(ys) / len(ys)
        expected.append((a, b, len(xs), *means, brute_force.pearson(xs, ys)))
    moments_df = correlation.compute_pair_moments(
        make_ratings_df(touchy, ratings), ITEMS, min_shared=1
    )
    assert_same_rows(
        collect_rows(correlation.similarities(moments_df, ITEMS)), expected
    )


def test_pair_counts_with_multiple_oversized_buckets(touchy):
    counts_df = OverlapClasses.of(
        make_ratings_df(touchy, HOT_USER_RATINGS), ITEMS
    ).pair_counts(0.25)
    assert collect_by_key(counts_df) == Counter(
        pair for pair in OVERLAPS.values() if 4 * pair[0] >= pair[1]
    )


def test_clusters_with_multiple_oversized_buckets(touchy):
    expected = brute_force.connected_components(
        brute_force.similar_items(HOT_USER_RATINGS, 0.6)
    )
    clusters_df = audience.similar_item_clusters(
        make_ratings_df(touchy, HOT_USER_RATINGS), 0.6
    )
    assert collect_by_key(clusters_df.drop("cluster_size"), 1) == expected
    assert len(set(expected.values())) > 1 and len(expected) < len(RATERS_BY_ITEM)


@pytest.mark.parametrize(("items_per_fan", "hot_users"), [(1, [-1]), (2, [-1, -2])])
def test_threshold_sweep_scales_linearly_with_hot_user_items(
    spark, items_per_fan, hot_users
):
    def measure_cost(n_items):
        def run_sweep():
            ratings_df = make_hot_user_catalog(spark, n_items, items_per_fan, hot_users)
            sweep_df = audience.threshold_sweep(
                ratings_df, spark.createDataFrame([(0, 5)], PAIR_SCHEMA)
            )
            assert collect_by_key(sweep_df, 1)[30][:3] == (
                1,
                n_items * (n_items - 1) // 2 - 1,
                0,
            )

        return count_intermediate_rows(run_sweep)

    assert measure_cost(2000) < 2.1 * measure_cost(1000) < 100_000


def test_pairs_sharing_only_a_hub_are_not_aggregated_shuffled_or_materialized(spark):
    def correlate():
        row_counts = count_plan_rows(
            correlation.compute_pair_moments(
                make_hot_user_catalog(spark, 1500, 2), ITEMS, min_shared=1
            )
        )
        assert row_counts["result"] == 1500 * 1499 // 2
        assert row_counts["aggregated"] + row_counts["shuffled"] < 30_000

    assert count_intermediate_rows(correlate) < 30_000


@pytest.mark.parametrize(
    ("items_per_fan", "most_rows"), [(1, 1000), (30, 10_000), (2, 30_000)]
)
def test_overlap_shuffle_scales_with_class_count(spark, items_per_fan, most_rows):
    row_counts = count_plan_rows(
        audience.pair_jaccard(make_hot_user_catalog(spark, 1500, items_per_fan))
    )
    assert row_counts["result"] == 1500 * 1499 // 2
    assert row_counts["aggregated"] + row_counts["shuffled"] < most_rows


def test_unusual_ratings_do_not_materialize_all_pairs(spark):
    base_ratings = assign_random_ratings(
        (user, item) for user in range(300) for item in range(6)
    )
    requests = [(user, 6) for user in range(300)]

    def measure_cost(ratings):
        def correlate_and_predict():
            train_df = make_ratings_df(spark, ratings)
            assert (
                correlation.compute_pair_moments(train_df, USERS).count()
                == 300 * 299 // 2
            )
            predict_user_based(
                train_df, spark.createDataFrame(requests, REQUEST_SCHEMA)
            )

        return count_intermediate_rows(correlate_and_predict)

    nearly_equal = {(0, item): 3 + item / 1e7 for item in range(6)}
    baseline_cost = measure_cost(base_ratings)
    assert measure_cost(base_ratings | {(5, 5): 3.25, (6, 1): 3.14159}) == baseline_cost
    assert (
        baseline_cost
        < measure_cost(base_ratings | nearly_equal)
        <= baseline_cost + 4 * 299
    )
