"""Aggregating neighbor votes in batches does not change recommendations. Test data is synthetic."""

import random

from tastemesh import settings
from tastemesh.operators import recommendation
from tests.support import assert_same_rows, collect_rows
from tests.test_hard_inputs import make_ratings_df, record_calls
from tests.test_hot_users import assign_random_ratings


def test_each_batch_fans_out_only_candidates_for_its_own_users(spark, monkeypatch):
    session = spark.newSession()
    rng = random.Random(4)
    pairs = [(user, item) for user in range(30) for item in rng.sample(range(20), 8)]
    ratings = make_ratings_df(session, assign_random_ratings(pairs))
    fan_out_counts = record_calls(
        monkeypatch, recommendation, "fan_out", lambda df, *_: df.count()
    )
    unbatched_rows = collect_rows(recommendation.recommend_user_based(ratings))
    session.conf.set(settings.PAIRS_PER_WAVE.key, 8 * fan_out_counts[0])
    assert_same_rows(
        collect_rows(recommendation.recommend_user_based(ratings)), unbatched_rows
    )
    n_total, n_first_batch, n_second_batch = fan_out_counts
    assert unbatched_rows and n_first_batch + n_second_batch == n_total > max(
        n_first_batch, n_second_batch
    )
