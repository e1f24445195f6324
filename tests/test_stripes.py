"""Tests that pair sets too large for tiling are aggregated without being shuffled. Uses synthetic data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count

from tastemesh import settings
from tastemesh.operators import correlation
from tastemesh.operators.user_based import predict_user_based
from tastemesh.plans import pairing, tiling
from tastemesh.schema import ITEMS, REQUEST_SCHEMA, USERS
from tests import brute_force
from tests.support import collect_by_key, count_plan_rows, collect_rows
from tests.test_hard_inputs import make_ratings_df
from tests.test_hot_users import OVERLAPS, HOT_USER_RATINGS, assign_random_ratings


@pytest.fixture
def striped(spark, monkeypatch):
    """Return a session with tiling disabled, 30 entries per cell and a hot-key threshold of 60 rows."""
    monkeypatch.setattr(tiling, "MAX_BLOCKS", 0)
    session = spark.newSession()
    session.conf.set(settings.PAIRS_PER_TASK.key, 900)
    session.conf.set(settings.HOT_KEY_ROWS.key, 60)
    session.conf.set(settings.SMALL_INPUT_BYTES.key, 0)
    return session


def test_correlations_shuffle_far_fewer_rows_than_cooccurrences(striped):
    striped.conf.set(settings.PAIRS_PER_TASK.key, 10_000)
    rng = random.Random(1)
    pairs = [
        (user, item) for item in range(30) for user in rng.sample(range(2000), 100)
    ]
    row_counts = count_plan_rows(
        correlation.compute_pair_moments(
            make_ratings_df(striped, assign_random_ratings(pairs)), USERS
        )
    )
    assert row_counts["result"] > 0
    assert row_counts["shuffled"] < 3 * len(pairs)


@pytest.mark.parametrize("hot_ids", [[], [-(2**63)], [-(2**63), 25, 2**63 - 1]])
def test_each_pair_is_counted_once_regardless_of_hot_ids(striped, hot_ids):
    rng = random.Random(2)
    groups = [{*hot_ids, *rng.sample(range(-50, 50), token % 7)} for token in range(80)]
    groups.append(range(-50, 50))
    flagged_groups = [
        sorted((entity_id, rng.random() < 0.4) for entity_id in group)
        for group in groups
    ]
    expected = Counter(
        (a, b)
        for group in flagged_groups
        for (a, passive_a), (b, passive_b) in combinations(group, 2)
        if not (passive_a and passive_b)
    )
    rows = [
        (passive, token, entity_id)
        for token, group in enumerate(flagged_groups)
        for entity_id, passive in group
    ]
    entries = striped.createDataFrame(rows, "idle boolean, token bigint, id bigint")
    assert (
        collect_by_key(
            pairing.aggregate_pairs(entries, [count("*")], passive=col("idle"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("predict", "expected"),
    [(predict_user_based, brute_force.user_based)],
)
def test_striped_predictions_match_brute_force(striped, predict, expected):
    striped.conf.set(settings.PAIRS_PER_WAVE.key, 3000)
    rng = random.Random(3)
    all_pairs = [(user, item) for user in range(80) for item in range(80)]
    rated_pairs = (
        pair for pair in all_pairs if rng.random() < (0.9 if min(pair) < 2 else 0.08)
    )
    ratings = assign_random_ratings(rated_pairs) | {(7, 0): 3.25}
    requests = rng.sample(all_pairs, 500)
    requests_df = striped.createDataFrame(requests, REQUEST_SCHEMA)
    predictions = predict(make_ratings_df(striped, ratings), requests_df).drop(
        "n_neighbors", "is_fallback"
    )
    assert collect_by_key(predictions) == pytest.approx(
        expected(ratings, requests), abs=1e-8
    )


def test_each_wave_shuffles_only_its_own_pairs(striped):
    striped.conf.set(settings.PAIRS_PER_WAVE.key, 4000)
    (stream,) = tiling.pair_streams(
        striped.range(600).selectExpr("id", "id div 25 AS token")
    )
    shuffled_row_counts = []

    def process_wave(wave):
        shuffled_row_counts.append(count_plan_rows(wave.pairs)["shuffled"])
        return wave.pairs.select("id_a", "id_b")

    expected = [(a, b) for a, b in combinations(range(600), 2) if a // 25 == b // 25]
    assert sorted(collect_rows(stream.in_waves(process_wave))) == expected
    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) < 400


def test_striped_pairs_are_not_double_counted_for_hot_users(striped):
    moments = correlation.compute_pair_moments(
        make_ratings_df(striped, HOT_USER_RATINGS), ITEMS, min_shared=1
    )
    expected = {pair: n_shared for pair, (n_shared, _) in OVERLAPS.items()}
    assert collect_by_key(moments.select("id_a", "id_b", "n_shared")) == expected


def test_only_hot_tokens_are_selected_as_anchors(spark):
    token_expr = "explode(array(if(id < 500, -1, id), id % 100)) AS token"
    anchored = pairing.with_anchors(spark.range(1000).selectExpr("id", token_expr))
    assert Counter(collect_rows(anchored.select("anchor"))) == {
        (-1,): 1000,
        (None,): 1000,
    }
