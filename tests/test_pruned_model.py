"""Tests that a model built from given pairs keeps only their items' ratings. Uses synthetic data."""

from tastemesh.operators.evidence import find_evidence
from tastemesh.operators.neighborhood import NeighborhoodModel
from tastemesh.schema import ITEMS, PAIR_SCHEMA
from tests.support import assert_same_rows, collect_by_key, collect_rows
from tests.test_traffic import RATINGS, materialize_inputs


def test_unpaired_items_are_pruned_without_losing_evidence(spark):
    pairs, (ratings, requests) = [
        (1, 2),
        (2, 5),
        (7, 80),
        (7, 1000),
    ], materialize_inputs(spark)
    model = NeighborhoodModel.of_pairs(
        ratings, ITEMS, spark.createDataFrame(pairs, PAIR_SCHEMA)
    )
    paired_items = {item for pair in pairs for item in pair}
    assert collect_by_key(model.ratings) == {
        key: RATINGS[key] for key in RATINGS if key[1] in paired_items
    }

    all_evidence = collect_rows(find_evidence(ratings, requests, ITEMS))
    expected = [row for row in all_evidence if tuple(sorted(row[1:3])) in pairs]
    assert expected
    assert_same_rows(collect_rows(model.evidence(requests)), expected)
