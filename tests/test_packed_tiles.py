"""Tests that packed tiles produce exact pairs without shuffling a row per pair. Data is synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tastemesh import settings
from tastemesh.functions import meetings
from tastemesh.functions.pearson import weigh_arrays
from tastemesh.operators.evidence import find_evidence
from tastemesh.operators.user_based import predict_user_based
from tastemesh.plans.lineage import materialize
from tastemesh.plans.packed_tiles import PackedTiles
from tastemesh.schema import REQUEST_SCHEMA, USERS
from tests import brute_force
from tests.support import collect_by_key, count_plan_rows
from tests.test_hard_inputs import (
    EXTREME_RATING_VECTORS,
    EXTREME_WEIGHTS,
    make_ratings_df,
)
from tests.test_hot_users import assign_random_ratings


def make_packing_session(spark, entries_per_block=400):
    """Create a session that packs input of any size and salts tokens that fill an eighth of a block."""
    session = spark.newSession()
    session.conf.set(settings.PACKED_INPUT_BYTES.key, 0)
    session.conf.set(settings.ENTRIES_PER_BLOCK.key, entries_per_block)
    session.conf.set(settings.HOT_KEY_ROWS.key, 200)
    return session


@pytest.mark.parametrize("is_one_block", [True, False])
def test_each_batch_contains_all_cooccurrences_of_its_pairs(monkeypatch, is_one_block):
    monkeypatch.setattr(meetings, "MEETINGS_PER_STEP", 20)
    rng = np.random.default_rng(1)
    ids, tokens = np.nonzero(rng.random((30, 12)) < 0.5)
    kinds = rng.choice([0, 0, 1, 2, 4, 5], len(ids))
    expected = Counter(
        (ids[a], ids[b])
        for a, b in combinations(range(len(ids)), 2)
        if tokens[a] == tokens[b] and not kinds[a] & kinds[b]
        if is_one_block or (ids[a] + ids[b]) % 2
    )
    sides = np.flatnonzero(ids % 2), np.flatnonzero(ids % 2 == 0)
    sides = (np.arange(len(ids)), None) if is_one_block else sides
    batches = list(
        meetings.find_cooccurrences({"id": ids, "token": tokens, "kind": kinds}, *sides)
    )
    actual = [
        ((a, b), count)
        for batch in batches
        for a, b, count in zip(
            ids[batch.pair_a], ids[batch.pair_b], np.bincount(batch.pair)
        )
    ]
    assert len(batches) > 5 and sorted(actual) == sorted(expected.items())


def test_pearson_weights_are_exact_for_extreme_ratings():
    a, b = (
        np.array(EXTREME_RATING_VECTORS)[list(items)].ravel()
        for items in zip(*EXTREME_WEIGHTS)
    )
    weights = weigh_arrays(np.arange(len(EXTREME_WEIGHTS)).repeat(3), a, b)
    assert weights["similarity"] == pytest.approx(
        list(EXTREME_WEIGHTS.values()), abs=1e-9
    )
    assert weights["mean_b"] == pytest.approx((b / 3).reshape(-1, 3).sum(axis=1))


@pytest.mark.parametrize(
    ("predict", "expected"),
    [(predict_user_based, brute_force.user_based)],
)
def test_requests_are_joined_to_weights_within_packed_tiles(
    spark, monkeypatch, predict, expected
):
    monkeypatch.delattr("tastemesh.operators.evidence.pair_streams")
    session = make_packing_session(spark, 300)
    rng = random.Random(3)
    ids = [0, -(2**63), *range(1, 78), 2**63 - 1]
    all_pairs = [(user, item) for user in ids for item in ids]
    rated_pairs = (
        pair for pair in all_pairs if rng.random() < (0.8 if min(pair) <= 0 else 0.08)
    )
    ratings = assign_random_ratings(rated_pairs) | {(7, 0): 3.25}
    requests = rng.sample(all_pairs, 500)
    requests_df = session.createDataFrame(requests, REQUEST_SCHEMA)
    predictions_df = predict(make_ratings_df(session, ratings), requests_df).drop(
        "n_neighbors", "is_fallback"
    )
    assert collect_by_key(predictions_df) == pytest.approx(
        expected(ratings, requests), abs=1e-8
    )


def test_find_evidence_shuffles_each_rating_row_only_once(spark):
    session = make_packing_session(spark, 2000)
    rng = random.Random(1)
    session.conf.set(settings.PAIRS_PER_TASK.key, 900)
    pairs = [(user, item) for item in range(30) for user in rng.sample(range(400), 130)]
    requests_df = session.createDataFrame(pairs[::5], REQUEST_SCHEMA)
    ratings_df = make_ratings_df(
        session, assign_random_ratings(sorted(set(pairs) - set(pairs[::5])))
    )
    row_counts = count_plan_rows(
        find_evidence(materialize(ratings_df), materialize(requests_df), USERS)
    )
    assert row_counts["result"] > len(pairs) and row_counts["shuffled"] < 1.3 * len(
        pairs
    )


@pytest.mark.parametrize(("n_hot_ids", "is_packed"), [(1, True), (2, False)])
def test_packing_is_skipped_when_id_overlap_exceeds_block_size(
    spark, n_hot_ids, is_packed
):
    id_expr = f"explode(array_append(sequence(-{n_hot_ids}L, -1L), id % 50)) AS id"
    entries_df = (
        make_packing_session(spark).range(1000).selectExpr("id AS token", id_expr)
    )
    assert bool(PackedTiles.plan(entries_df)) == is_packed
