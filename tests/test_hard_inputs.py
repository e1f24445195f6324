"""Tests that extreme ratings stay exact and that skew changes neither results nor asymptotic cost."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest

from tastemesh import settings
from tastemesh.functions.minhash import Banding, HashFamily
from tastemesh.operators import audience, correlation, evidence, set_join
from tastemesh.operators.item_index import ItemIndex
from tastemesh.operators.user_based import predict_user_based
from tastemesh.schema import EVENT_SCHEMA, ITEMS, PAIR_SCHEMA, REQUEST_SCHEMA
from tests import brute_force
from tests.support import collect_by_key, collect_rows

# One row per item, holding the ratings from users 0, 1 and 2.
EXTREME_RATING_VECTORS = [
    [1.0, 2.0, 4.0],
    [3.0, 3.000001, 3.000002],
    [1e7 + 1, 1e7 + 2, 1e7 + 3],
    [1.0, 2.0, 1e200],
    [100000.1, 100000.2, 100000.7],
    [-1.7e308, 1.7e308, 1e308],
    [0.0, 5e-324, 1.5e-323],
    [0.1, 0.1, 0.1],
    [1.7e308] * 3,
]
EXTREME_RATINGS = {
    (user, item): rating
    for item, vector in enumerate(EXTREME_RATING_VECTORS)
    for user, rating in enumerate(vector)
}


def exact_pearson(xs, ys):
    xs, ys = (
        [3 * Fraction(x) - sum(map(Fraction, values)) for x in values]
        for values in (xs, ys)
    )
    covariance = math.sumprod(xs, ys)
    variance_product = math.sumprod(xs, xs) * math.sumprod(ys, ys)
    return (
        math.sqrt(covariance**2 / variance_product) * (1 if covariance > 0 else -1)
        if variance_product
        else 0.0
    )


EXTREME_WEIGHTS = {
    (a, b): exact_pearson(xs, ys)
    for (a, xs), (b, ys) in combinations(enumerate(EXTREME_RATING_VECTORS), 2)
}


def make_ratings_df(spark, ratings):
    rows = [(*pair, rating) for pair, rating in ratings.items()]
    return spark.createDataFrame(rows, f"{REQUEST_SCHEMA}, rating double")


def collect_similarities(similarities_df):
    return collect_by_key(similarities_df.select("item_a", "item_b", "similarity"))


def record_calls(monkeypatch, target, name, extract):
    """Spy on ``target.name`` and return a list that collects ``extract(result, *args)`` per call."""
    calls, original = [], getattr(target, name)

    def wrapper(*args):
        result = original(*args)
        calls.append(extract(result, *args))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls


@pytest.mark.parametrize("min_shared", [None, 1, 2])
def test_correlations_of_extreme_ratings(spark, min_shared):
    ratings_df = make_ratings_df(spark, EXTREME_RATINGS)
    if min_shared:
        moments_df = correlation.compute_pair_moments(ratings_df, ITEMS, min_shared)
    else:
        pairs_df = spark.createDataFrame(list(EXTREME_WEIGHTS), PAIR_SCHEMA)
        moments_df = correlation.compute_listed_moments(ratings_df, ITEMS, pairs_df)
    weights = collect_similarities(correlation.similarities(moments_df, ITEMS))
    assert weights == pytest.approx(EXTREME_WEIGHTS, abs=1e-9)


@pytest.mark.parametrize(
    ("predict", "expected", "order", "pairs_per_task"),
    [
        (predict_user_based, brute_force.user_based, 1, 10**6),
    ],
)
def test_pair_count_scales_with_requests_given_two_hot_ids(
    spark, monkeypatch, predict, expected, order, pairs_per_task
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set(settings.PAIRS_PER_TASK.key, pairs_per_task)
    pair_counts = record_calls(
        monkeypatch,
        evidence,
        "pair_streams",
        lambda streams, _: streams[0].pairs.count(),
    )
    requests = [(entity, 2 + (entity + 1) % 7)[::order] for entity in range(20)]
    for n_entities in (500, 1000):
        ratings = {
            (entity, token)[::order]: rng.randint(1, 10) / 2
            for entity in range(n_entities)
            for token in (0, 1, 2 + entity % 7)
        }
        requests_df = session.createDataFrame(requests, REQUEST_SCHEMA)
        predictions_df = predict(make_ratings_df(session, ratings), requests_df)
        actual = collect_by_key(predictions_df.drop("n_neighbors", "is_fallback"))
        assert actual == pytest.approx(expected(ratings, requests), abs=1e-8)
    assert pair_counts[1] < 2.1 * pair_counts[0] < 2.1 * 20 * 500 * 1.2


def test_oversized_buckets_yield_same_pairs_as_regular_buckets(spark, strained):
    rng = random.Random(2)
    banding = Banding(HashFamily.seeded(6), n_bands=3)
    rows = [
        (user, item)
        for item in range(150)
        for user in (0, 1, *rng.sample(range(2, 14), 2))
    ]
    expected, actual = (
        collect_by_key(
            audience.similar_items(
                session.createDataFrame(rows, REQUEST_SCHEMA), 0.5, banding
            )
        )
        for session in (spark, strained)
    )
    assert actual == expected
    assert expected and expected.keys() < brute_force.similar_items(rows).keys()


def test_indexed_items_are_not_compared_with_each_other(spark, tmp_path, monkeypatch):
    def make_raters_df(items):
        rows = [(user, item) for item in items for user in (0, 1, 2, 3, 1000 + item)]
        return spark.createDataFrame(rows, REQUEST_SCHEMA)

    pair_counts = record_calls(
        monkeypatch, set_join, "shared_tokens", lambda _, pairs_df, __: pairs_df.count()
    )
    index = ItemIndex(spark, str(tmp_path))
    index.add(0, make_raters_df(range(60)))
    assert (
        index.match_new_items(make_raters_df([100, 101])).count()
        == pair_counts[0]
        == 120
    )


def test_unchanged_duplicate_groups_are_not_expanded(spark, monkeypatch):
    rows = [(0, item) for item in range(300)] + [(1, 500), (1, 501)]
    before_df, after_df = (
        spark.createDataFrame(rows + new, REQUEST_SCHEMA) for new in ([], [(2, 500)])
    )
    row_counts = record_calls(
        monkeypatch, set_join, "expand_links_between", lambda df, *_: df.count()
    )
    assert collect_rows(audience.similar_pair_changes(before_df, after_df)) == [
        (500, 501, "shifted", 1, 0.5)
    ]
    assert row_counts == [1, 1]
