"""Each stream gets three batches, is stopped inside the second, resumes, and must end up right."""

import os
import statistics
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tastemesh.queries import streams, streams_sql
from tastemesh.queries.inputs import load_ratings
from tastemesh.queries.maintenance_sql import MERGE_RATING_EVENTS_SQL
from tastemesh.sources.csv_files import stream_csv
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.tables import stream_table
from tastemesh.streaming.models import AlsRefreshJob, ErrorMonitorJob, ScoreRequestsJob
from tastemesh.streaming.ratings import ItemActivityJob, RatingFilesJob, UserMeansJob
from tastemesh.streaming.similarity import SignaturesJob, SimilarItemsJob
from tests import brute_force, odd_tables
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    running_ahead,
    fetch_sql_rows,
)

INPUT_TABLE_BY_JOB = {
    AlsRefreshJob: "rating_events",
    SimilarItemsJob: "ratings",
    ErrorMonitorJob: "rating_events",
    ScoreRequestsJob: "requests",
    UserMeansJob: "rating_events",
    ItemActivityJob: "rating_events",
    SignaturesJob: "ratings",
}
SQL_BY_JOB = {
    ErrorMonitorJob: streams_sql.STREAM_ERROR_MONITOR_SQL,
    ScoreRequestsJob: streams_sql.STREAM_SCORE_REQUESTS_SQL,
    UserMeansJob: streams_sql.STREAM_USER_MEANS_SQL,
    ItemActivityJob: streams_sql.STREAM_ITEM_ACTIVITY_SQL,
    SignaturesJob: streams_sql.STREAM_MINHASH_SIGNATURES_SQL,
}


@pytest.fixture(scope="module")
def run_with_a_stop():
    """Fails a stream just after a table has committed the second batch, then runs it again."""
    write, doomed = KeyedTable._write, []

    def write_then_stop(table, rows, version, kind):
        write(table, rows, version, kind)
        if version == 2 and table.path.startswith(tuple(doomed)):
            raise RuntimeError("stopped for the test")

    def run(job, stream):
        doomed.append(job.path)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.catch_up(stream)
        doomed.remove(job.path)
        assert not job.result().isEmpty()
        return job.catch_up(stream)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "_write", write_then_stop)
        yield run


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory, run_with_a_stop):
    """Gives the job of a class after it has read its odd table in three batches."""

    def run(job_class):
        folder = root / job_class.__name__
        table = INPUT_TABLE_BY_JOB[job_class]
        for part in range(3):
            rows = odd_tables.TABLES[table][part::3]
            odd_tables.write_rows(
                folder / f"{table}.parquet/{part}.parquet", table, rows
            )
        job = job_class(spark, f"{folder}/job")
        if hasattr(job, "prepare"):
            job.prepare(load_ratings(spark, odd_dir))
        run_with_a_stop(job, stream_table(spark, str(folder), table, files_per_batch=1))
        return job

    root = tmp_path_factory.mktemp("streams")
    with running_ahead(run, INPUT_TABLE_BY_JOB) as futures:
        yield lambda job_class: futures[job_class].result()


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_the_result_is_that_of_the_whole_input(finished, odd_dir, job_class):
    assert_matches_sql(
        finished(job_class).result().toArrow(), SQL_BY_JOB[job_class], odd_dir
    )


def test_similar_pairs_are_added_and_retired(spark, finished):
    job = finished(SimilarItemsJob)
    final = collect_by_key(job.result())
    assert final == brute_force.similar_items(odd_tables.RATED_PAIRS)
    assert (
        collect_by_key(spark.read.parquet(f"{job.path}/pairs/*1-snapshot")).keys()
        - final.keys()
    )


def test_the_factor_model_follows_the_merged_ratings(finished, odd_dir):
    job = finished(AlsRefreshJob)
    factors = collect_by_key(job.result())
    assert job.models.latest_version() == 3

    merged = {
        row[:2]: row[2] for row in fetch_sql_rows(MERGE_RATING_EVENTS_SQL, odd_dir)
    }
    counts = Counter(key for pair in merged for key in zip(("user", "item"), pair))
    assert {key: n_ratings for key, (n_ratings, _) in factors.items()} == counts
    fitted = {
        (u, i): np.dot(factors["user", u][1], factors["item", i][1]) for u, i in merged
    }
    assert brute_force.rmse(fitted, merged) < 0.7 * statistics.pstdev(merged.values())


def test_the_last_line_wins_whatever_the_order_of_arrival(
    spark, tmp_path, run_with_a_stop
):
    (tmp_path / "in").mkdir()
    job = RatingFilesJob(spark, f"{tmp_path}/job")
    files = stream_csv(spark, f"{tmp_path}/in", files_per_batch=1)
    # The corrupt lines are made up for the test.
    (tmp_path / "in/b.csv").write_text("1,1,9\n1,1,1\n1,1,2\n1,1,9\n2,2,1\noops\n")
    assert collect_by_key(job.catch_up(files)) == {
        (1, 1): (2, "b.csv"),
        (2, 2): (1, "b.csv"),
    }

    (tmp_path / "in/a.csv").write_text("user,item,stars\n3,3,3\n\n\n1,1,5\n")
    (tmp_path / "in/c.csv").write_text("user,item,stars\n2,2,4\n")
    expected = {(1, 1): (2, "b.csv"), (2, 2): (4, "c.csv"), (3, 3): (3, "a.csv")}
    assert collect_by_key(run_with_a_stop(job, files)) == expected
    quarantined = collect_by_key(spark.read.parquet(f"{tmp_path}/job/quarantine"))
    assert quarantined.keys() == {("b.csv", 6), ("a.csv", 3), ("a.csv", 4)}


def test_a_file_dated_long_ago_is_read_after_a_resume(spark, odd_dir, tmp_path):
    for part, age_in_days in enumerate((0, 30)):
        path = tmp_path / f"rating_events.parquet/{part}.parquet"
        odd_tables.write_rows(path, "rating_events", odd_tables.EVENTS[part::2])
        os.utime(path, (time.time() - age_in_days * 86_400,) * 2)
        means = streams.stream_user_means(spark, str(tmp_path), f"{tmp_path}/job")
    assert_matches_sql(means.toArrow(), streams_sql.STREAM_USER_MEANS_SQL, odd_dir)


def test_one_batch_ends_as_three_do(spark, odd_dir, finished):
    queries = [streams.stream_similar_items, streams.stream_als_refresh]
    with running_ahead(lambda query: query(spark, odd_dir), queries) as futures:
        pairs, factors = (future.result() for future in futures.values())
    assert collect_by_key(pairs) == collect_by_key(finished(SimilarItemsJob).result())
    in_three = finished(AlsRefreshJob).result()
    assert collect_by_key(factors.drop("features")) == collect_by_key(
        in_three.drop("features")
    )


@pytest.mark.parametrize(
    "query", [streams.stream_similar_items, streams.stream_als_refresh]
)
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
