"""Tests that a large band sweep is exact without tiles and shuffles raters less. Data is synthetic."""

import pytest

from tastemesh import settings
from tastemesh.functions.minhash import DEFAULT_HASHES
from tastemesh.operators import agreements, set_join
from tastemesh.operators.audience import similar_items_exact
from tastemesh.operators.lsh_tuning import lsh_band_sweep
from tastemesh.plans.packed_tiles import PackedTiles
from tastemesh.schema import REQUEST_SCHEMA
from tests.support import collect_by_key
from tests.test_hard_inputs import make_ratings_df, record_calls
from tests.test_lsh_reports import (
    COLLIDING_HASH_FAMILY,
    SKEWED_RATINGS,
    compare_item_pairs,
    is_candidate,
)
from tests.test_packed_tiles import make_packing_session


@pytest.mark.parametrize(
    ("hashes", "band_counts"),
    [(DEFAULT_HASHES, (40, 20, 10, 8, 5)), (COLLIDING_HASH_FAMILY, (12, 4, 1))],
)
def test_small_buckets_are_counted_without_tiles(
    spark, monkeypatch, hashes, band_counts
):
    monkeypatch.delattr(PackedTiles, "plan")
    session = make_packing_session(spark)
    session.conf.set(settings.HOT_KEY_ROWS.key, 60)
    session.conf.set(settings.PAIRS_PER_TASK.key, 1000)
    sweep_df = lsh_band_sweep(
        make_ratings_df(session, SKEWED_RATINGS), band_counts, hashes=hashes
    )
    pairs = list(compare_item_pairs(hashes))
    assert collect_by_key(sweep_df.select("bands", "n_candidates"), 1) == {
        n_bands: sum(is_candidate(matches, n_bands) for _, _, matches in pairs)
        for n_bands in band_counts
    }


def test_oversized_bucket_falls_back_to_tiles(spark, monkeypatch):
    session = make_packing_session(spark)
    session.conf.set(settings.HOT_KEY_ROWS.key, 50_000)
    session.conf.set(settings.PAIRS_PER_TASK.key, 200)
    rows = [(user, item) for item in range(70) for user in (-1, 1000 + item**3)]
    tile_calls = record_calls(monkeypatch, agreements, "_from_tiles", lambda *_: None)
    sweep_row = lsh_band_sweep(
        session.createDataFrame(rows, REQUEST_SCHEMA), [40]
    ).first()
    hash_values = DEFAULT_HASHES.values_of(
        [-1, *(1000 + item**3 for item in range(70))]
    )
    hub_bands = [
        {k for k, row in enumerate(hash_values) if row[0] < row[1 + item]}
        for item in range(70)
    ]
    assert len(tile_calls) == 1
    assert sweep_row.n_candidates == sum(
        bool(hub_bands[a] & hub_bands[b]) for a in range(70) for b in range(a)
    )


@pytest.mark.parametrize(("n_raters", "has_peer"), [(30, True), (31, False)])
def test_hot_set_is_ranked_only_if_a_match_is_possible(
    strained, monkeypatch, n_raters, has_peer
):
    rater_counts = {1: n_raters, 2: 15, 3: 8}
    rows = [(user, item) for item, size in rater_counts.items() for user in range(size)]
    ranking_keys = record_calls(
        monkeypatch, set_join, "row_numbers", lambda _, __, key, *___: key
    )
    pairs_df = similar_items_exact(strained.createDataFrame(rows, REQUEST_SCHEMA))
    assert set(collect_by_key(pairs_df)) == ({(1, 2), (2, 3)} if has_peer else {(2, 3)})
    assert [bool(key.hot_hashes) for key in ranking_keys] == [has_peer]
