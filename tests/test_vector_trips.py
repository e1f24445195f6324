"""A vector is replicated once per region, not once per probed cell. Test data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tastemesh import settings
from tastemesh.operators.factor_model import AlsSettings, FactorModel
from tastemesh.plans import nearest
from tastemesh.schema import REQUEST_SCHEMA
from tests.support import collect_by_key
from tests.test_hard_inputs import record_calls

VECTORS = np.random.default_rng(8).normal(size=(250, 5))


@pytest.fixture
def model(spark):
    """Build a model with identical user and item vectors, spanning 64 cells and thus two regions."""
    session = spark.newSession()
    session.conf.set(settings.VECTORS_PER_CELL.key, 4)
    vectors = session.createDataFrame(
        pa.table({"id": range(250), "features": list(VECTORS)})
    )
    factors = vectors.selectExpr("explode(array('user', 'item')) AS side", "*")
    return FactorModel(factors, AlsSettings())


@pytest.fixture
def stored_rows(monkeypatch):
    return record_calls(monkeypatch, nearest, "materialize", lambda df, _: df.count())


def top_k_neighbors(scores, k):
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = np.argsort(-scores, axis=1)[:, :k]
    return {
        (query_id, rank + 1): neighbor_id
        for (query_id, rank), neighbor_id in np.ndenumerate(top_k_ids)
    }


def test_recommend_does_not_materialize_a_row_per_probed_cell(model, stored_rows):
    seen = model.factors.sparkSession.createDataFrame(
        [(n, n) for n in range(250)], REQUEST_SCHEMA
    )
    recommendations = model.recommend(seen, k=3).select("user_id", "rank", "item_id")
    assert collect_by_key(recommendations) == top_k_neighbors(VECTORS @ VECTORS.T, 3)
    assert max(stored_rows) <= 3 * len(VECTORS)


def test_similar_items_does_not_materialize_a_row_per_probed_cell(model, stored_rows):
    unit_vectors = VECTORS / np.linalg.norm(VECTORS, axis=1, keepdims=True)
    neighbors = model.similar_items(k=3).select("item_id", "rank", "neighbor_id")
    assert collect_by_key(neighbors) == top_k_neighbors(
        unit_vectors @ unit_vectors.T, 3
    )
    assert max(stored_rows) <= 3 * len(VECTORS)
