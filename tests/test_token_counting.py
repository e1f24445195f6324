"""Tests that choosing a correlation plan counts the tokens only once. Uses synthetic data."""

from tastemesh.operators.correlation import CorrelationInputs
from tastemesh.plans.lineage import materialize
from tastemesh.schema import ITEMS
from tests.test_packed_tiles import make_packing_session
from tests.test_traffic import shuffled


def test_planning_counts_ratings_per_user_only_once(spark):
    session = make_packing_session(spark, 100_000)
    n_users = 5000
    ratings = session.range(3 * n_users, numPartitions=1).selectExpr(
        "id div 3 AS user_id", "id % 40 AS item_id", "id % 7D AS rating"
    )
    materialized = materialize(ratings)
    inputs, n_shuffled_rows, _ = shuffled(
        session, lambda: CorrelationInputs.of(materialized, ITEMS, min_shared=5)
    )
    assert inputs.tiles.n_pairs == 3 * n_users
    assert 0 < n_shuffled_rows < 1.5 * n_users
