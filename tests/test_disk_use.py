"""Tests that long-running jobs release disk space as they progress. Data is synthetic."""

import threading
import time
from pathlib import Path

import pytest

from tastemesh import settings
from tastemesh.jobs.comparison import compare_methods_job
from tastemesh.operators import als
from tastemesh.operators.factor_model import AlsSettings
from tastemesh.plans import lineage
from tastemesh.plans.branches import map_concurrently_if_small
from tests.support import collect_by_key
from tests.test_hard_inputs import record_calls
from tests.test_rating_blocks import make_skewed_ratings


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_consecutive_long_queries_clean_up_shuffle_files(spark):
    session = spark.newSession()
    existing_files = list_shuffle_files(spark)
    session.conf.set(settings.LONG_QUERY_SECONDS.key, 0)
    for _ in range(4):
        lineage.materialize(session.range(100, numPartitions=1).repartition(2))
    deadline = time.monotonic() + 60
    while (
        len(list_shuffle_files(spark) - existing_files) > 2
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert len(list_shuffle_files(spark) - existing_files) <= 2


def test_large_als_fit_limits_iterations_per_query(spark, monkeypatch):
    ratings_df = make_skewed_ratings(spark, 10_000)
    als_settings = AlsSettings(iterations=4)
    expected_factors = collect_by_key(als.train_als(ratings_df, als_settings).factors)
    ratings_df.sparkSession.conf.set(
        settings.RATINGS_PER_QUERY.key, 2 * ratings_df.count()
    )
    materialize_calls = record_calls(monkeypatch, als, "materialize", lambda *_: None)
    assert (
        collect_by_key(als.train_als(ratings_df, als_settings).factors)
        == expected_factors
    )
    assert len(materialize_calls) == 2


def test_expensive_branches_run_sequentially_unless_input_is_small(spark, strained):
    def get_thread_ids(session):
        return set(
            map_concurrently_if_small(
                session.range(10), lambda _: threading.get_ident(), range(3)
            )
        )

    assert get_thread_ids(strained) == {threading.get_ident()}
    assert threading.get_ident() not in get_thread_ids(spark)


def count_started_branches(monkeypatch, step, job):
    """Patch ``step`` to fail and count how often ``job`` calls it (once if branches run sequentially)."""
    calls = []

    def fail(*args):
        calls.append(args)
        raise InterruptedError

    monkeypatch.setattr(f"tastemesh.{step}", fail)
    with pytest.raises(InterruptedError):
        job()
    return len(calls)


def test_large_comparison_runs_methods_sequentially(strained, tmp_path, monkeypatch):
    (tmp_path / "ratings.csv").write_text("user,item,rating\n1,2,3.5\n")
    (tmp_path / "requests.csv").write_text("user,item\n1,2\n")
    paths = [str(tmp_path / name) for name in ("ratings.csv", "requests.csv", "out")]
    step = "jobs.comparison.run_method"
    assert (
        count_started_branches(
            monkeypatch, step, lambda: compare_methods_job(strained, *paths)
        )
        == 1
    )
