"""Tests that the ALS model is independent of block partitioning and ratings are shuffled only once."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from tastemesh import settings
from tastemesh.functions import ridge
from tastemesh.functions.ridge import GroupContributions, Ridge
from tastemesh.functions.vectors import seeded_vector
from tastemesh.operators import als, rating_blocks
from tastemesh.operators.factor_model import AlsSettings
from tastemesh.operators.rating_blocks import blocked
from tastemesh.schema import REQUEST_SCHEMA
from tests.support import collect_by_key, collect_rows

HOT_USER, HOT_ITEM = -(2**63), 2**63 - 1


def make_skewed_ratings(spark, ratings_per_task):
    """Return random ratings in which one user and one item each account for over 25% of the rows."""
    session = spark.newSession()
    session.conf.set(settings.RATINGS_PER_TASK.key, ratings_per_task)
    session.conf.set(settings.SMALL_INPUT_BYTES.key, 0)
    rng = np.random.default_rng(7)
    pairs = {(HOT_USER, item) for item in [*range(400), HOT_ITEM]}
    pairs |= {(1024 * user, HOT_ITEM) for user in range(400)}
    pairs |= {
        (1024 * int(user), int(item)) for user, item in rng.integers(90, size=(700, 2))
    }
    rows = [(*pair, int(rng.integers(1, 11)) / 2) for pair in sorted(pairs)]
    return session.createDataFrame(rows, f"{REQUEST_SCHEMA}, rating double")


def assert_same_factors(actual, expected):
    assert actual.keys() == expected.keys()
    for key, (n_ratings, features) in expected.items():
        assert actual[key] == (n_ratings, pytest.approx(features, abs=1e-5))


@pytest.fixture(scope="module")
def in_large_blocks(spark):
    return collect_by_key(als.train_als(make_skewed_ratings(spark, 10_000_000)).factors)


@pytest.mark.parametrize(
    ("ratings_per_task", "splits_the_user"), [(60, True), (500, False)]
)
def test_model_is_independent_of_block_size(
    spark, monkeypatch, in_large_blocks, ratings_per_task, splits_the_user
):
    monkeypatch.setattr(rating_blocks, "RATINGS_PER_SHARD", 500)
    with blocked(make_skewed_ratings(spark, ratings_per_task)) as blocks:
        assert bool(blocks.split_blocks) == splits_the_user and blocks.n_shards == 3
        assert_same_factors(
            collect_by_key(als.fit(blocks, AlsSettings()).factors), in_large_blocks
        )


def reference_ridge(vectors, targets, reg):
    penalty = reg * len(targets) * np.eye(vectors.shape[1])
    return np.linalg.solve(vectors.T @ vectors + penalty, vectors.T @ targets)


def reference_als_half_step(ratings, fixed_factors, reg):
    grouped = {}
    for entity_id, fixed_id, rating in ratings:
        grouped.setdefault(entity_id, []).append((fixed_factors[fixed_id], rating))
    return {
        entity_id: reference_ridge(*map(np.array, zip(*samples)), reg)
        for entity_id, samples in grouped.items()
    }


@pytest.mark.parametrize(("rank", "ratings_per_task"), [(1, 500), (5, 500), (40, 200)])
def test_fit_matches_reference_als(spark, rank, ratings_per_task):
    ratings = make_skewed_ratings(spark, ratings_per_task)
    params = AlsSettings(rank, iterations=3)
    initial_factors = ratings.select(
        "item_id", seeded_vector(col("item_id"), rank, params.seed)
    )
    item_factors, by_user = dict(collect_rows(initial_factors)), collect_rows(ratings)
    by_item = [(item, user, rating) for user, item, rating in by_user]
    for _ in range(params.iterations):
        user_factors = reference_als_half_step(by_user, item_factors, params.reg)
        item_factors = reference_als_half_step(by_item, user_factors, params.reg)
    assert collect_by_key(als.train_als(ratings, params).factors.drop("n_ratings")) == {
        (side, entity_id): pytest.approx(vector.tolist(), abs=1e-5)
        for side, vectors in (("user", user_factors), ("item", item_factors))
        for entity_id, vector in vectors.items()
    }


def test_batched_ridge_fit_handles_mixed_observations_and_normal_equations(monkeypatch):
    monkeypatch.setattr(ridge, "ENTRIES_PER_STEP", 50)
    rng = np.random.default_rng(3)
    solver = Ridge(rank=3, reg=0.1)
    groups = np.repeat(np.arange(40), rng.integers(1, 6, 40))
    observations = GroupContributions(groups, rng.normal(size=(4, len(groups))))
    is_aggregated = rng.random(len(groups)) < 0.5
    equations = solver.equations(observations.take(np.flatnonzero(is_aggregated)), 40)
    raw_observations = observations.take(np.flatnonzero(~is_aggregated))
    fitted = solver.fit(
        40, raw_observations, GroupContributions(np.arange(40), equations.T)
    )
    for group, (n_observations, *vector) in enumerate(fitted):
        rows = observations.values.T[groups == group]
        assert n_observations == len(rows)
        assert vector == pytest.approx(
            reference_ridge(rows[:, :3], rows[:, 3], solver.reg)
        )


def test_block_sends_smaller_of_observations_or_normal_equations_per_id():
    step = rating_blocks._Step(Ridge(rank=5, reg=0.1), n_shards=1, publish=False)
    groups = np.repeat([0, 1, 2, 3], [1, 3, 4, 1000])
    messages = step._report(
        "item",
        0,
        np.arange(10, 14),
        GroupContributions(groups, np.ones((6, len(groups)))),
    )
    ids = [
        np.frombuffer(payload, np.int64).tolist()
        for payload in messages["ids"].to_pylist()
    ]
    assert ids == [[10, 11, 11, 11], [12, 13]]
    assert [len(payload) // 8 for payload in messages["values"].to_pylist()] == [
        4 * 6,
        2 * 21,
    ]


def test_hot_user_and_hot_item_are_split_across_blocks(spark):
    ratings = make_skewed_ratings(spark, 60)
    with blocked(ratings) as blocks:
        sizes = [
            size for (size,) in blocks.packed.select(length("ratings") / 8).collect()
        ]
    assert sum(sizes) == ratings.count()
    assert max(sizes) < 150


@pytest.mark.parametrize("ratings_per_task", [500, 10_000_000])
def test_iterations_do_not_reshuffle_ratings(spark, ratings_per_task):
    with blocked(make_skewed_ratings(spark, ratings_per_task)) as blocks:
        vectors = blocks.seeded_items(5, 42)
        for _ in range(4):
            vectors = blocks.iterate(vectors, AlsSettings().ridge, publish=False)
        plan = vectors._jdf.queryExecution().executedPlan().toString().splitlines()
    cogroup_inputs = [
        next_line for line, next_line in pairwise(plan) if "CoGroups" in line
    ]
    assert ["InMemoryTableScan" in line for line in cogroup_inputs] == [True] * 4


def test_iterate_als_matches_train_als_after_cache_eviction(spark, in_large_blocks):
    with blocked(make_skewed_ratings(spark, 500)) as blocks:
        for model in als.iterate_als(blocks, AlsSettings(), [1, 4, 12]):
            factors = collect_by_key(model.factors)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert_same_factors(factors, in_large_blocks)


def test_fit_leaves_session_state_unchanged(spark):
    ratings = make_skewed_ratings(spark, 500)
    session = ratings.sparkSession
    model = als.train_als(ratings, AlsSettings(rank=1, iterations=1))
    assert model.factors.sparkSession is session
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.sql("SHOW VIEWS").isEmpty()
