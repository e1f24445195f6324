"""Large-input plans limit storage and shuffle volume without changing results. Test data is synthetic."""

import random
import uuid
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastemesh import settings
from tastemesh.jobs.prediction import PredictionInputs, run_method
from tastemesh.operators import als, evaluation, neighborhood, user_based
from tastemesh.operators.audience import threshold_sweep
from tastemesh.operators.correlation import compute_pair_moments
from tastemesh.operators.evidence import find_evidence
from tastemesh.operators.factor_model import AlsSettings
from tastemesh.operators.holdout import HoldOut
from tastemesh.operators.rating_blocks import blocked
from tastemesh.operators.recommendation import recommend_item_based
from tastemesh.plans.lineage import materialize
from tastemesh.plans.pairing import pair_counts
from tastemesh.schema import ITEMS, PAIR_SCHEMA, REQUEST_SCHEMA, USERS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    count_intermediate_rows,
)
from tests.test_hard_inputs import make_ratings_df, record_calls
from tests.test_hot_users import assign_random_ratings
from tests.test_packed_tiles import make_packing_session

N_USERS, N_ITEMS = 120, 90
PAIRS = random.Random(5).sample(
    [(u, i) for u in range(N_USERS) for i in range(N_ITEMS)], 3000
)
RATINGS = assign_random_ratings(PAIRS[300:])
REQUESTS = PAIRS[:300]


def input_size_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def test_als_materializes_each_item_vector_once_across_blocks(spark, monkeypatch):
    session = spark.newSession()
    n_items = 6000
    als_settings = AlsSettings(iterations=2)
    session.conf.set(settings.RATINGS_PER_TASK.key, 10_000)
    ratings = session.range(40 * n_items).selectExpr(
        "id % 40 AS user_id", "id div 40 AS item_id", "pmod(hash(id), 10) / 2 AS rating"
    )
    single_query_factors = collect_by_key(als.train_als(ratings, als_settings).factors)
    session.conf.set(settings.RATINGS_PER_QUERY.key, 1)
    sizes = record_calls(
        monkeypatch, als, "materialize", lambda df, *_: input_size_bytes(df)
    )
    assert (
        collect_by_key(als.train_als(ratings, als_settings).factors)
        == single_query_factors
    )
    assert sizes[0] < 2 * n_items * als_settings.rank * 8


def materialize_inputs(session, ratings=RATINGS, requests=REQUESTS):
    requests_df = session.createDataFrame(requests, REQUEST_SCHEMA)
    return materialize(make_ratings_df(session, ratings)), materialize(requests_df)


def test_held_out_ratings_are_not_recomputed(spark):
    held_out = PAIRS[300:320]
    ratings, requests = materialize_inputs(
        spark, requests=[*held_out, *PAIRS[290:310], (None, 1)]
    )
    holdout = HoldOut.of_requests(ratings, requests)
    assert collect_by_key(holdout.truth) == {pair: RATINGS[pair] for pair in held_out}
    assert collect_by_key(holdout.train) == {
        pair: RATINGS[pair] for pair in PAIRS[320:]
    }
    assert not set(holdout.truth.inputFiles()) & set(ratings.inputFiles())


def test_errors_are_aggregated_by_user_without_materialization(spark):
    errors = spark.createDataFrame(
        [
            (1, 1.0, 1.0, False),
            (1, 7.0, 49.0, True),
            (2, 5.0, 25.0, False),
            (3, 2.0, 4.0, True),
        ],
        "user_id bigint, abs_error double, squared_error double, is_fallback boolean",
    )
    train = make_ratings_df(spark, {(1, 1): 3.0, (2, 1): 4.0})
    report = {}

    def collect_report():
        report.update(
            collect_by_key(evaluation.error_by_user_activity(errors, train), 1)
        )

    assert count_intermediate_rows(collect_report) == 0
    assert report == {0: (1, 1, 2.0), 1: (3, 1, 5.0)}


def shuffled(session, action):
    """Run `action` and return its result, shuffle records written and shuffle bytes written."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]
    n_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    return result, n_rows, sum(stage.shuffleWriteBytes() for stage in stages)


def test_shuffle_bytes_do_not_scale_with_block_count(spark):
    def count_pairs(entries_per_block):
        session = make_packing_session(spark, entries_per_block)
        entries = session.range(200_000, numPartitions=1).where("hash(id) % 2 = 0")
        pairs = pair_counts(entries.selectExpr("id % 40 AS id", "id div 40 AS token"))
        return shuffled(session, lambda: collect_by_key(pairs))

    (expected, _, two_block_bytes), (counts, _, eight_block_bytes) = count_pairs(
        60_000
    ), count_pairs(13_000)
    assert len(counts) == 40 * 39 // 2 and counts == expected
    assert 0 < eight_block_bytes < 1.5 * two_block_bytes


def test_pair_counts_handle_id_with_more_entries_than_block_size(spark):
    tokens = [-(2**63), *range(900), 2**63 - 1]
    ids_by_token = {
        token: sorted({-1, token % 7, 7 + token % 11}) for token in tokens
    } | {950: [30, 31]}
    rows = [
        (entity_id, token) for token, ids in ids_by_token.items() for entity_id in ids
    ]
    entries = make_packing_session(spark, 500).createDataFrame(
        rows, "id bigint, token bigint"
    )
    expected = Counter(
        pair for ids in ids_by_token.values() for pair in combinations(ids, 2)
    )
    assert collect_by_key(pair_counts(materialize(entries))) == expected


def test_neighbor_ratings_are_not_shuffled_once_per_tile(spark):
    session = make_packing_session(spark)
    predictions = user_based.predict_user_based(*materialize_inputs(session))
    rows, n_shuffled_rows, _ = shuffled(
        session, lambda: collect_by_key(predictions.select(predictions.columns[:3]))
    )
    assert rows == pytest.approx(brute_force.user_based(RATINGS, REQUESTS), abs=1e-8)
    assert 0 < n_shuffled_rows < 6 * len(REQUESTS)


def assert_ranked_without_a_window(spark, monkeypatch, compute):
    """Assert that the packed-tile plan matches the small-input plan without using `row_number`."""
    baseline_df = compute(*materialize_inputs(spark))
    expected = collect_rows(baseline_df)
    row_number_calls = record_calls(monkeypatch, F, "row_number", lambda *_: None)
    packed_df = compute(*materialize_inputs(make_packing_session(spark, 1000)))
    assert expected and not row_number_calls and packed_df.dtypes == baseline_df.dtypes
    assert_same_rows(collect_rows(packed_df), expected)


def test_user_based_prediction_selects_top_k_without_a_window(spark, monkeypatch):
    assert_ranked_without_a_window(
        spark, monkeypatch, lambda *inputs: user_based.predict_user_based(*inputs, k=3)
    )


def test_all_neighbors_are_ranked_without_a_window(spark, monkeypatch):
    assert_ranked_without_a_window(
        spark,
        monkeypatch,
        lambda ratings, _: neighborhood.rank_neighbors(ratings, USERS),
    )


def test_closest_neighbors_are_selected_without_a_window(spark, monkeypatch):
    assert_ranked_without_a_window(
        spark,
        monkeypatch,
        lambda ratings, _: neighborhood.closest_neighbors(ratings, USERS, 4),
    )


def predict_without_replication(spark, monkeypatch, method, output_dir):
    """Return a job's predictions using packed tiles, with per-tile entry replication disabled."""
    monkeypatch.delattr("tastemesh.plans.packed_tiles._send")
    inputs = PredictionInputs(*materialize_inputs(make_packing_session(spark, 2000)))
    return collect_by_key(
        run_method(method, inputs, str(output_dir)).drop("n_neighbors", "is_fallback")
    )


def test_user_based_job_writes_each_block_once(spark, monkeypatch, tmp_path):
    rows = predict_without_replication(spark, monkeypatch, "user_based", tmp_path)
    assert rows == pytest.approx(brute_force.user_based(RATINGS, REQUESTS), abs=1e-8)


@pytest.mark.parametrize("side", [ITEMS, USERS], ids=["items", "users"])
def test_persisted_model_batches_shuffle_rows_for_many_requests(
    spark, monkeypatch, tmp_path, side
):
    monkeypatch.setattr(neighborhood, "SHORT_LIST", 2, raising=False)
    session = make_packing_session(spark, 2000)
    session.conf.set(settings.HOT_KEY_ROWS.key, 170)
    sparse_ratings = {
        (-1, -1): 1.0,
        (-1, -2): 2.0,
        (-2, -1): 4.0,
        (-2, -2): 5.0,
        (0, -2): 3.0,
        (-2, 0): 2.0,
    }
    ratings, requests = materialize_inputs(
        session, RATINGS | sparse_ratings, [*PAIRS[:900], (0, -1), (-1, 0)]
    )
    model = neighborhood.NeighborhoodModel.build(ratings, side, str(tmp_path))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    evidence = model.evidence(requests)
    rows, n_shuffled_rows, _ = shuffled(session, lambda: collect_rows(evidence))
    assert_same_rows(rows, collect_rows(find_evidence(ratings, requests, side)))
    assert 0 < n_shuffled_rows < len(rows) / 2


def test_item_pair_moments_do_not_shuffle_a_row_per_rating(spark):
    session = make_packing_session(spark, 1000)
    moments = compute_pair_moments(materialize_inputs(session)[0], ITEMS, min_shared=1)
    rows, n_shuffled_rows, _ = shuffled(session, lambda: collect_rows(moments))
    assert_same_rows(
        rows,
        collect_rows(compute_pair_moments(make_ratings_df(spark, RATINGS), ITEMS, 1)),
    )
    assert 0 < n_shuffled_rows < len(RATINGS) / 10


def test_user_factors_are_shuffled_as_vectors_not_normal_equations(spark):
    n_users, als_settings = 3000, AlsSettings()
    ratings = spark.range(10 * n_users).selectExpr(
        "id div 10 AS user_id",
        "id % 10 * 20 + pmod(hash(id), 20) AS item_id",
        "id % 7D AS rating",
    )
    with blocked(ratings) as blocks:
        blocks.packed.count()
        initial_factors = blocks.seeded_items(als_settings.rank, als_settings.seed)
        results = (
            blocks.iterate(initial_factors, als_settings.ridge, emit_users)
            for emit_users in (False, True)
        )
        baseline_bytes, bytes_with_users = (
            shuffled(spark, result.count)[2] for result in results
        )
    assert 0 < bytes_with_users - baseline_bytes < n_users * (als_settings.rank + 2) * 8


@pytest.mark.parametrize("has_hub", [False, True])
def test_anchored_ratings_are_materialized_only_if_hot_keys_dominate_pairs(
    spark, has_hub
):
    session = make_packing_session(spark, 2000)
    session.conf.set(settings.HOT_KEY_ROWS.key, 5000)
    input_ratings = RATINGS | assign_random_ratings(
        (-1, item) for item in range(400 * has_hub)
    )
    (ratings, _), actual = materialize_inputs(session, input_ratings), []
    n_materialized = count_intermediate_rows(
        lambda: actual.extend(collect_rows(neighborhood.neighbors(ratings, ITEMS)))
    )
    assert bool(n_materialized) == has_hub
    assert_same_rows(
        actual,
        collect_rows(
            neighborhood.neighbors(make_ratings_df(spark, input_ratings), ITEMS)
        ),
    )


def test_item_based_recommendation_does_not_rematerialize_ratings(spark):
    session = make_packing_session(spark, 2000)
    session.conf.set(settings.HOT_KEY_ROWS.key, 5000)
    (ratings, _), actual = materialize_inputs(session), []
    assert (
        count_intermediate_rows(
            lambda: actual.extend(collect_rows(recommend_item_based(ratings)))
        )
        <= N_ITEMS
    )
    assert_same_rows(
        actual, collect_rows(recommend_item_based(make_ratings_df(spark, RATINGS)))
    )


def test_item_neighbors_with_min_support_are_selected_without_a_window(
    spark, monkeypatch
):
    assert_ranked_without_a_window(
        spark,
        monkeypatch,
        lambda ratings, _: neighborhood.closest_neighbors(ratings, ITEMS, 4, 5),
    )


def test_als_training_leaves_only_factors_materialized(spark):
    ratings, _ = materialize_inputs(spark)
    n_materialized = count_intermediate_rows(
        lambda: als.train_als(ratings, AlsSettings(iterations=1))
    )
    assert n_materialized == N_USERS + N_ITEMS


def test_item_based_job_writes_each_block_once(spark, monkeypatch, tmp_path):
    rows = predict_without_replication(spark, monkeypatch, "item_based", tmp_path)
    assert rows == pytest.approx(brute_force.item_based(RATINGS, REQUESTS), abs=1e-8)


def test_threshold_sweep_deduplicates_ratings_only_once(spark, monkeypatch):
    monkeypatch.delattr("tastemesh.operators.overlap_classes.interactions")
    interactions = spark.createDataFrame(
        [(1, 7), (1, 7), (2, 7), (1, 8), (3, 9)], REQUEST_SCHEMA
    )
    true_pairs = spark.createDataFrame([(8, 7), (8, 9)], PAIR_SCHEMA)
    assert collect_rows(threshold_sweep(interactions, true_pairs, [50])) == [
        (50, 1, 0, 1, 1.0, 0.5)
    ]


def test_user_based_prediction_supports_32_bit_item_ids(spark):
    int_item_id = col("item_id").cast("int")
    inputs = (
        df.withColumn("item_id", int_item_id)
        for df in materialize_inputs(make_packing_session(spark))
    )
    predictions = user_based.predict_user_based(*inputs).drop(
        "n_neighbors", "is_fallback"
    )
    assert collect_by_key(predictions) == pytest.approx(
        brute_force.user_based(RATINGS, REQUESTS), abs=1e-8
    )
