"""Tests that every query with reference SQL returns the same result as that SQL.

The edge-case ("odd") tables use the ``strained`` session, so they also exercise salting, tiling
and range sorts.
"""

import importlib
import importlib.util

import pytest

from tastemesh.queries.catalog import discover_queries
from tests.support import assert_matches_sql, running_ahead


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
        )
    return None


QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def setups(spark, strained, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (strained, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    def run_query(case):
        name, tables = case
        return QUERIES[name](*setups[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with running_ahead(run_query, cases) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, tables, results, setups):
    _, data_dir = setups[tables]
    assert_matches_sql(
        results[name, tables].result(), get_reference_sql(QUERIES[name]), data_dir
    )
