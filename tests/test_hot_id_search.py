"""Tests that hot IDs are detected without shuffling a count for every ID. Data is synthetic."""

import pytest

from tastemesh.plans import skew
from tastemesh.plans.lineage import materialize
from tastemesh.plans.packed_tiles import PackedTiles
from tastemesh.plans.skew import SkewedKey
from tests.test_packed_tiles import make_packing_session
from tests.test_traffic import shuffled


def test_tile_planning_avoids_per_id_shuffle(spark):
    session = make_packing_session(spark, 20_000)
    n_ids = 100_000
    ids_df = session.range(n_ids, numPartitions=1)
    entries_df = materialize(ids_df.selectExpr("id", "id div 50 AS token"))
    tiles, n_shuffled_rows, _ = shuffled(session, lambda: PackedTiles.plan(entries_df))
    assert tiles.n_pairs == n_ids * 49 / 2
    assert 0 < n_shuffled_rows < n_ids / 10


@pytest.mark.parametrize(("above", "n_hot"), [(99, 3), (100, 0), (1000, 0)])
def test_sift_finds_same_hot_keys_as_full_count(spark, monkeypatch, above, n_hot):
    monkeypatch.setattr(skew, "SIEVE_GROUPS", 8)
    df = spark.range(1000).selectExpr("if(id < 300, nullif(id % 3, 0), id) AS id")
    actual, expected = (
        detect(df, "id", above=above) for detect in (SkewedKey.sift, SkewedKey.count)
    )
    assert sorted(actual.hot_hashes) == sorted(expected.hot_hashes)
    assert len(actual.hot_hashes) == n_hot
