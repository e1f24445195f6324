"""Tests for matrix factorization models, using NumPy references and holdout accuracy."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastemesh.functions.vectors import seeded_vector
from tastemesh.operators import als
from tastemesh.operators.factor_model import AlsSettings
from tastemesh.operators.holdout import HoldOut, random_split
from tastemesh.plans.lineage import materialize
from tastemesh.schema import REQUEST_SCHEMA
from tests import brute_force
from tests.odd_tables import HISTORY, REQUESTS
from tests.support import collect_by_key

RATINGS = brute_force.latest_ratings(HISTORY)
REQUESTED_PAIRS = {pair for pair in REQUESTS if None not in pair}
TRAIN = {
    pair: rating for pair, rating in RATINGS.items() if pair not in REQUESTED_PAIRS
}
N_USER, N_ITEM = (Counter(ids) for ids in zip(*TRAIN))
WARM_START_PAIRS = {
    (user, item) for user, item in REQUESTED_PAIRS if N_USER[user] and N_ITEM[item]
}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


def make_low_rank_split(spark):
    """Build a holdout split of a rank-2 matrix with large IDs and one item rated by every user."""
    rng = np.random.default_rng(4)
    user_factors = rng.uniform(0.3, 1.7, (200, 2))
    item_factors = rng.uniform(0.3, 1.7, (60, 2))
    rows = [
        (user - 2**40, item + 2**40, float(user_factors[user] @ item_factors[item]))
        for user in range(200)
        for item in range(60)
        if item == 0 or rng.random() < 0.3
    ]
    ratings_df = spark.createDataFrame(rows, f"{REQUEST_SCHEMA}, rating double")
    return HoldOut.of_split(materialize(random_split(ratings_df)))


def ridge_solution(vectors, ratings):
    vectors = np.array(vectors)
    return np.linalg.solve(
        vectors.T @ vectors + 0.01 * len(ratings) * np.eye(5), vectors.T @ ratings
    )


def k_means_cost(points, seed):
    centers = points[np.random.default_rng(seed).choice(len(points), 10, replace=False)]
    for _ in range(30):
        distances = np.square(points[:, None] - centers).sum(axis=2)
        nearest = distances.argmin(axis=1)
        centers = np.array(
            [points[nearest == center].mean(axis=0) for center in set(nearest)]
        )
    return distances.min(axis=1).sum()


def assert_predicts_with_mean_fallback(predictions, train, truth):
    """Assert that cold-start pairs fall back to a mean and warm-start pairs beat the global mean.

    The fallback is the mean rating of the known ID, or the global mean if both IDs are unknown.
    """
    users, items = (set(ids) for ids in zip(*train))
    warm_pairs = [
        (user, item) for user, item in truth if user in users and item in items
    ]
    for user, item in truth.keys() - warm_pairs:
        related_ratings = [
            rating for (u, i), rating in train.items() if u == user or i == item
        ]
        assert predictions[user, item] == pytest.approx(
            statistics.fmean(related_ratings or train.values())
        )
    baseline = dict.fromkeys(warm_pairs, statistics.fmean(train.values()))
    model_error, baseline_error = (
        statistics.median(abs(estimates[pair] - truth[pair]) for pair in warm_pairs)
        for estimates in (predictions, baseline)
    )
    assert len(warm_pairs) < len(truth) and model_error < baseline_error


def test_large_jobs_get_more_iterations():
    assert [AlsSettings.for_requests(n).iterations for n in (0, 20_256, 20_257)] == [
        12,
        12,
        20,
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_recovers_low_rank_matrix_with_and_without_hot_id(request, session):
    split = make_low_rank_split(request.getfixturevalue(session))
    predictions = collect_by_key(als.train_als(split.train).predict(split.requests))
    truth = collect_by_key(split.truth)
    assert predictions.keys() == truth.keys()
    assert brute_force.rmse(predictions, truth) < 0.3 * statistics.pstdev(
        truth.values()
    )


def test_als_with_hot_id_matches_numpy_after_configured_iterations(strained):
    train_df = make_low_rank_split(strained).train
    initial_df = train_df.select("item_id", seeded_vector("item_id", 5, 42)).distinct()
    ratings = collect_by_key(train_df)
    vectors = {"item": collect_by_key(initial_df, 1)}
    for solved_side, fixed_side, position in [
        ("user", "item", 0),
        ("item", "user", 1),
    ] * 2:
        observations = defaultdict(list)
        for pair, rating in ratings.items():
            observations[pair[position]].append(
                (vectors[fixed_side][pair[1 - position]], rating)
            )
        vectors[solved_side] = {
            id_: ridge_solution(*zip(*rows)) for id_, rows in observations.items()
        }
    factors = collect_by_key(
        als.train_als(train_df, AlsSettings(iterations=2)).factors.drop("n_ratings")
    )
    assert len(factors) == 260
    for (side, id_), features in factors.items():
        assert features == pytest.approx(vectors[side][id_], abs=1e-4)


@pytest.mark.parametrize("outlier", [1e39, -1.7e308])
def test_factors_stay_finite_with_extreme_rating(spark, outlier):
    train_df = make_low_rank_split(spark).train
    outlier_df = spark.createDataFrame([(7, 2**40, outlier)], train_df.schema)
    factors = als.train_als(
        train_df.union(outlier_df), AlsSettings(iterations=2)
    ).factors.collect()
    assert len(factors) == 261
    assert np.isfinite([row.features for row in factors]).all()
