"""Tests for versioned tables: upserts, idempotency, failures, and tables derived from the rating store."""

from datetime import timedelta

import pytest
from tastemesh.schema import EVENT_SCHEMA, HISTORY_SCHEMA
from tastemesh.sources import keyed_table
from tests.odd_tables import EVENTS, BASE_TIMESTAMP
from tests.support import collect_by_key, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return keyed_table.KeyedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"]
    )


def rows(spark, keys, value):
    return spark.range(keys.start, keys.stop).selectExpr(
        "id AS key", f"{value} AS value"
    )


def make_events_df(spark, *changes):
    """Build events from ``(event_id, user, item, rating, day)`` tuples. A None rating is a delete."""
    event_rows = [
        (
            event_id,
            user,
            item,
            rating,
            rating is None,
            BASE_TIMESTAMP + timedelta(day),
            BASE_TIMESTAMP,
        )
        for event_id, user, item, rating, day in changes
    ]
    return spark.createDataFrame(event_rows, EVENT_SCHEMA)


def test_all_versions_remain_readable_after_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_DELTAS", 2)
    assert (table.latest_version(), collect_rows(table.read())) == (-1, [])
    expected_states, state = [], {}
    for version in range(5):
        upserted_keys, deleted_keys = range(version, version + 3), range(
            version - 2, version - 1
        )
        table.upsert(
            version, rows(spark, upserted_keys, version), rows(spark, deleted_keys, 0)
        )
        retained = {
            key: value for key, value in state.items() if key not in deleted_keys
        }
        expected_states.append(
            state := retained | dict.fromkeys(upserted_keys, version)
        )
    assert [
        collect_by_key(table.read(version), 1) for version in range(5)
    ] == expected_states
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_compacting_commit_reports_only_upserted_keys(spark, table, tmp_path):
    table.upsert(0, rows(spark, range(1000), 0))
    for version in range(1, 18):
        table.upsert(version, rows(spark, range(version, version + 1), 1))
    assert list(tmp_path.glob("*17-snapshot"))
    assert collect_rows(table.keys_written(16)) == [(17,)]


def test_key_lookup_prunes_buckets(strained, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_DELTAS", 1)
    table = keyed_table.KeyedTable(
        strained, str(tmp_path), "key bigint, value bigint", ["key"]
    )
    table.upsert(0, rows(strained, range(2000), 0))
    table.upsert(
        1, rows(strained, range(7, 8), 5), deleted=rows(strained, range(8, 9), 0)
    )
    table.upsert_newer(2, rows(strained, range(6, 8), 2), ["value"])
    assert len(list(tmp_path.glob("*-snapshot"))) == 2

    lookup_keys = strained.range(6, 9).selectExpr("CAST(id AS int) AS key")
    for version, expected in enumerate(
        [{6: 0, 7: 0, 8: 0}, {6: 0, 7: 5}, {6: 2, 7: 5}]
    ):
        pruned = collect_by_key(table.read(version, lookup_keys), 1)
        full = collect_by_key(table.read(version), 1)
        assert expected.items() <= pruned.items() <= full.items()
        assert len(pruned) < 600 and len(full) == 1997 + len(expected)
    plan = (
        table.read(wanted=lookup_keys)._jdf.queryExecution().executedPlan().toString()
    )
    assert "PartitionFilters: [_bucket" in plan
    assert table.read(wanted=lookup_keys.limit(0)).isEmpty()


def test_table_without_key_supports_full_overwrite(strained, tmp_path):
    table = keyed_table.KeyedTable(
        strained, str(tmp_path), "key bigint, value bigint", []
    )
    table.replace(0, rows(strained, range(2000), 0))
    assert table.read().count() == 2000


def test_commits_are_atomic_and_idempotent(spark, table):
    table.upsert(0, rows(spark, range(2), 0))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(1, rows(spark, range(3), "if(id < 2, 9, raise_error('stopped'))"))
    assert collect_by_key(table.read(), 1) == {0: 0, 1: 0}
    table.upsert(1, rows(spark, range(1, 3), 1))
    table.upsert(1, rows(spark, range(5), 7))
    assert collect_by_key(table.read(), 1) == {0: 0, 1: 1, 2: 1}
