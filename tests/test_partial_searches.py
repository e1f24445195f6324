"""Tests that similarity searches for a subset of items avoid redundant work. Data is synthetic."""

from tastemesh.operators import set_join
from tastemesh.operators.item_index import ItemIndex
from tastemesh.schema import ITEMS, REQUEST_SCHEMA
from tests.support import collect_by_key
from tests.test_hard_inputs import record_calls

# Each pair of these three items shares one of its three raters (Jaccard similarity 1/3).
ROWS = [(user, item) for item in range(3) for user in (-1, item)]


def test_candidate_pair_of_two_query_sets_is_generated_once(spark, monkeypatch):
    candidate_counts = record_calls(
        monkeypatch, set_join, "_prefix_candidates", lambda df, *_: df.count()
    )
    family = set_join.SetFamily.of(spark.createDataFrame(ROWS, REQUEST_SCHEMA), ITEMS)
    assert collect_by_key(family.exact_pairs_of(spark.range(1, 3), 0.3)).keys() == {
        (0, 1),
        (0, 2),
        (1, 2),
    }
    assert sum(candidate_counts) == 3


def test_searching_all_indexed_items_skips_bucket_lookup(spark, tmp_path, monkeypatch):
    index = ItemIndex(spark, str(tmp_path))
    index.add(0, spark.createDataFrame(ROWS, REQUEST_SCHEMA))
    monkeypatch.delattr("tastemesh.operators.item_index.with_buckets")
    pairs_df = index.pairs_of(spark.range(3).toDF("item_id"), 0.3)
    assert collect_by_key(pairs_df) == dict.fromkeys([(0, 1), (0, 2), (1, 2)], 1 / 3)
