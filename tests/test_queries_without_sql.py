"""Tests splits, sketches, approximate searches and exports against brute force or their guarantees."""

import math
import random
from collections import defaultdict

import pytest

from tastemesh import settings
from tastemesh.operators import audience, holdout, profiling
from tastemesh.operators.recommendation import recommend_user_based
from tastemesh.operators.user_based import predict_user_based
from tastemesh.queries import inputs, neighborhood, preparation, similarity
from tastemesh.schema import RATING_KEY
from tastemesh.sources.csv_files import read_requests
from tests import brute_force
from tests.odd_tables import EVENTS, HISTORY, RATED_PAIRS, REQUESTS
from tests.support import assert_same_rows, collect_by_key, collect_rows

RATINGS = brute_force.latest_ratings(HISTORY)
REQUESTED_PAIRS = {pair for pair in REQUESTS if None not in pair}
TRAIN = {
    pair: rating for pair, rating in RATINGS.items() if pair not in REQUESTED_PAIRS
}


def test_latest_split_holds_out_most_recent_ratings(strained, odd_dir):
    timelines = defaultdict(list)
    for (user, item), (rating, rated_at) in brute_force.latest_ratings_with_timestamps(
        HISTORY
    ).items():
        timelines[user].append((-brute_force.seconds(rated_at), item, rating))
    expected = {
        (user, item): (rating, recency, recency <= len(timeline) // 5)
        for user, timeline in timelines.items()
        for recency, (_, item, rating) in enumerate(sorted(timeline), start=1)
    }
    assert (
        collect_by_key(preparation.holdout_latest_split(strained, odd_dir)) == expected
    )


def test_random_split_keeps_all_ratings_and_writes_test_set(spark, odd_dir, tmp_path):
    split = collect_by_key(
        preparation.holdout_random_split(spark, odd_dir, str(tmp_path))
    )
    assert {pair: rating for pair, (rating, _) in split.items()} == RATINGS
    written = collect_by_key(read_requests(spark, f"{tmp_path}/requests", strict=True))
    assert written == {pair: 1 for pair, (_, is_test) in split.items() if is_test}


def test_random_split_is_uniform_and_independent_of_other_rows(spark):
    ratings = spark.range(30_000).selectExpr(
        "id div 3 user_id", "id % 3 item_id", "3D rating"
    )
    test_set = holdout.random_split(ratings).where("is_test")
    for _, count in collect_rows(test_set.groupBy("item_id").count()):
        assert abs(count - 2000) <= 2 * math.sqrt(10_000)
    assert test_set.select("user_id").distinct().count() == pytest.approx(
        10_000 * (1 - 0.8**3), 0.05
    )
    test_subset = holdout.random_split(
        ratings.where("user_id < 99").repartition(5)
    ).where("is_test")
    assert set(collect_rows(test_subset)) == set(
        collect_rows(test_set.where("user_id < 99"))
    )


def test_small_audiences_are_counted_exactly_per_utc_year(strained, odd_dir):
    raters = defaultdict(list)
    for user, item, _, rated_at in HISTORY:
        if None not in (user, item):
            for period in ["all", str(rated_at.year)] if rated_at else ["all"]:
                raters[item, period].append(user)
    expected = {key: (len(users), len(set(users))) for key, users in raters.items()}
    assert (
        collect_by_key(preparation.approx_audience_sizes(strained, odd_dir)) == expected
    )


def test_large_audience_estimate_is_within_tolerance(spark):
    history = spark.range(200_000).selectExpr(
        "id % 50001 user_id", "1L item_id", "timestamp_seconds(id % 2 * 4e7) rated_at"
    )
    estimates = [
        row[-1] for row in collect_rows(profiling.approx_audience_sizes(history))
    ]
    assert estimates == pytest.approx([50_001] * 3, rel=0.05)


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.6, 1.0])
def test_exact_search_matches_brute_force_across_thresholds(spark, odd_dir, threshold):
    actual = audience.similar_items_exact(
        inputs.load_history(spark, odd_dir), threshold
    )
    expected = brute_force.similar_items(RATED_PAIRS, threshold)
    assert collect_by_key(actual.drop("n_intersection", "n_union")) == expected


def test_new_items_are_matched_only_to_existing_items(strained, odd_dir):
    history_raters = brute_force.raters_by_item(RATED_PAIRS)
    event_raters = brute_force.raters_by_item(
        event[1:3] for event in EVENTS if not event[4]
    )
    expected = {
        (new_item, existing_item): jaccard
        for new_item in event_raters.keys() - history_raters.keys()
        for existing_item in history_raters
        if (
            jaccard := brute_force.jaccard(
                event_raters[new_item], history_raters[existing_item]
            )
        )
        >= 0.5
    }
    assert expected
    assert collect_by_key(similarity.match_new_items(strained, odd_dir)) == expected


def test_user_based_predictions_match_brute_force(strained, odd_dir):
    split = inputs.load_holdout(strained, odd_dir)
    predictions = predict_user_based(split.train, split.requests)
    actual = collect_by_key(predictions.drop("n_neighbors", "is_fallback"))
    assert actual == pytest.approx(
        brute_force.user_based(TRAIN, REQUESTED_PAIRS), abs=1e-8
    )


def test_pruning_hot_neighbor_ratings_preserves_recommendations(spark, strained):
    rng = random.Random(6)
    ratings = {(0, item): rng.randint(1, 10) / 2 for item in range(300)}
    for user in range(1, 30):
        ratings |= {
            (user, item): rng.randint(1, 10) / 2 for item in rng.sample(range(14), 5)
        }
    rows = [(*pair, rating) for pair, rating in ratings.items()]
    unpruned, pruned = (
        collect_rows(
            recommend_user_based(
                session.createDataFrame(rows, [*RATING_KEY, "rating"]), 5, 8
            )
        )
        for session in (spark, strained)
    )
    assert any(item >= 14 for _, item, _, _ in unpruned)
    assert_same_rows(pruned, unpruned)


def test_exported_pairs_round_trip(spark, odd_dir):
    exported = similarity.write_similar_pairs(spark, odd_dir)
    assert collect_by_key(exported) == brute_force.similar_items(RATED_PAIRS)


def test_exported_predictions_round_trip(spark, odd_dir):
    exported = neighborhood.write_predictions(spark, odd_dir)
    assert collect_by_key(exported) == pytest.approx(
        brute_force.user_based(TRAIN, REQUESTED_PAIRS), abs=1e-9
    )
