"""Tests for the shuffle and storage cost of refreshing a factor model. Uses synthetic data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tastemesh.functions.vectors import seeded_vector
from tastemesh.operators.factor_model import AlsSettings, FactorModel
from tastemesh.operators.ratings import count_degrees
from tastemesh.plans import lineage
from tastemesh.schema import USERS


@pytest.fixture(scope="module")
def ratings(spark):
    columns = "id % 10 AS user_id", "id div 10 AS item_id", "1D + id % 4 AS rating"
    return lineage.materialize(spark.range(60).selectExpr(*columns))


@pytest.fixture(scope="module")
def model(ratings):
    factors = count_degrees(ratings).withColumn("features", seeded_vector("id", 5, 1))
    return FactorModel(lineage.materialize(factors), AlsSettings())


def test_normal_equations_are_aggregated_only_after_last_shuffle(model, ratings):
    plan = model.solve(USERS, ratings)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_sum") < plan.index("Exchange")


def test_refresh_retains_only_final_factors_table(model, ratings):
    with lineage._track_written_tables() as written_paths:
        refreshed = model.refreshed(ratings, ratings, sweeps=1)
    assert refreshed.factors.count() == 16
    assert sum(Path(urlparse(path).path).exists() for path in written_paths) == 1
