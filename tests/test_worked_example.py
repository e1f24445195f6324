"""Tests on a matrix of 21 ratings whose results can be checked by hand."""

import math

import pytest

from tastemesh.functions.minhash import Banding, HashFamily
from tastemesh.operators import audience, correlation, evaluation, lsh
from tastemesh.operators.holdout import HoldOut
from tastemesh.operators.user_based import predict_user_based
from tastemesh.schema import PAIR_SCHEMA, REQUEST_SCHEMA, USERS
from tests.support import collect_by_key, collect_rows

RATING_MATRIX = {
    1: {10: 5, 20: 3, 30: 4, 40: 4},
    2: {10: 3, 20: 1, 30: 2, 40: 3, 50: 3},
    3: {10: 4, 20: 3, 30: 4, 40: 3, 50: 5},
    4: {10: 1, 20: 5, 30: 5, 40: 2},
    5: {10: 3, 50: 3, 60: 4},
}
REQUESTS = [(2, 40), (3, 50), (4, 10), (5, 60)]
SIMILAR_PAIRS = {
    (20, 30): 1,
    (20, 40): 1,
    (30, 40): 1,
    (10, 20): 0.8,
    (10, 30): 0.8,
    (10, 40): 0.8,
}
SIMILAR_PAIRS |= {(10, 50): 0.6}
RATING_SCHEMA = f"{REQUEST_SCHEMA}, rating double"


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (user, item, float(rating))
        for user in RATING_MATRIX
        for item, rating in RATING_MATRIX[user].items()
    ]
    return spark.createDataFrame(rows, RATING_SCHEMA)


@pytest.fixture(scope="module")
def holdout(spark, ratings):
    return HoldOut.of_requests(ratings, spark.createDataFrame(REQUESTS, REQUEST_SCHEMA))


def assert_predictions_match(predictions, expected, fallbacks):
    actual = collect_by_key(predictions.drop("n_neighbors"))
    assert [actual[request][0] for request in REQUESTS] == pytest.approx(
        expected, abs=1e-6
    )
    assert [request for request in REQUESTS if actual[request][1]] == fallbacks


def test_minhash_search_finds_the_seven_similar_pairs(ratings):
    assert (
        collect_by_key(
            audience.similar_items(ratings).drop("n_intersection", "n_union")
        )
        == SIMILAR_PAIRS
    )


def test_signatures_and_candidates_for_fixed_hash_family(ratings):
    hashes = HashFamily(((1, 1), (3, 1), (2, 4), (4, 2)), modulus=5)
    signatures = lsh.minhash_signatures(ratings, hashes)
    expected = dict.fromkeys((10, 20, 30, 40), [0, 0, 0, 0]) | {
        50: [1, 0, 0, 0],
        60: [1, 1, 4, 2],
    }
    assert collect_by_key(signatures, 1) == expected

    items = range(10, 60, 10)
    candidates = {(a, b): 1 if b == 50 else 2 for a in items for b in items if a < b}
    assert (
        collect_by_key(lsh.lsh_candidates(signatures, Banding(hashes, 2))) == candidates
    )


def test_default_hash_family_is_stable():
    assert HashFamily.seeded().coefficients[0] == (1432885918, 1222348878)


@pytest.mark.parametrize("n_bands", [0, 3, 80])
def test_band_count_must_divide_signature_length(n_bands):
    with pytest.raises(ValueError, match="do not divide"):
        Banding(n_bands=n_bands)


def test_user_correlations_use_means_over_shared_items(holdout):
    actual = collect_by_key(
        correlation.similarities(
            correlation.compute_pair_moments(holdout.train, USERS), USERS
        )
    )
    assert actual[1, 2] == pytest.approx((3, 4.0, 2.0, 1.0))
    assert actual[1, 3] == pytest.approx((4, 4.0, 3.5, math.sqrt(0.5)))
    assert actual[1, 4] == pytest.approx((3, 11 / 3, 4.0, -0.5))
    assert actual[2, 4][-1] == actual[2, 5][-1] == 0
    assert (1, 5) not in actual


def test_user_based_predictions_and_error_report(holdout):
    predictions = predict_user_based(holdout.train, holdout.requests)
    assert_predictions_match(
        predictions, [1.940599, 4.5, 3.666667, 3.0], fallbacks=[(5, 60)]
    )
    errors = evaluation.prediction_errors(predictions, holdout.truth)
    report = evaluation.error_report(errors, holdout.requests).first()
    assert (report.buckets, report.rmse) == ([1, 2, 1, 0, 0], pytest.approx(1.539760))


def test_error_buckets_are_closed_on_the_left(spark):
    truth = spark.createDataFrame([(1, item, 0.1) for item in range(7)], RATING_SCHEMA)
    prediction_rows = [(1, error, 0.1 + error - 1e-13) for error in range(5)] + [
        (1, 5, None),
        (1, 9, 1.0),
    ]
    predictions = spark.createDataFrame(
        prediction_rows, f"{REQUEST_SCHEMA}, prediction double"
    )
    errors = evaluation.prediction_errors(predictions, truth)
    assert collect_rows(evaluation.error_histogram(errors)) == [
        (b, 1) for b in evaluation.ERROR_BUCKETS
    ]
    report = evaluation.error_report(errors, truth).drop("buckets").first()
    assert report == pytest.approx((7, 5, math.sqrt(30 / 5), math.sqrt(30 / 7)))


def test_only_pairs_in_both_sets_are_true_positives(spark):
    predicted_pairs = spark.createDataFrame([(10, 20), (10, 30), (20, 50)], PAIR_SCHEMA)
    true_pairs = spark.createDataFrame(list(SIMILAR_PAIRS), PAIR_SCHEMA)
    report = evaluation.pair_precision_recall(predicted_pairs, true_pairs)
    assert collect_rows(report) == [(3, 7, 2, 1, 5, 2 / 3, 2 / 7)]
