"""Test helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq

from tastemesh.plans import lineage
from tastemesh.plans.lineage import scala_seq_to_list


@contextmanager
def running_ahead(run, cases):
    """Submit ``run(case)`` for each case to a thread pool and yield the futures keyed by case.

    Cases run concurrently because a single Spark job on tiny tables leaves most cores idle.
    """
    pool = ThreadPoolExecutor(5)
    try:
        yield {case: pool.submit(run, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_rows(df):
    """Collect a DataFrame's rows as tuples of plain Python values."""
    return _to_tuples(df.toArrow())


def collect_by_key(df, n_key_columns=2):
    """Collect a DataFrame into a dict mapping its leading columns to the rest. Keys must be unique."""
    rows = collect_rows(df)
    values_by_key = {
        _unwrap(row[:n_key_columns]): _unwrap(row[n_key_columns:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(table, sql, data_dir):
    """Assert that an Arrow table has the same column names and rows as the SQL query result."""
    expected = run_sql(sql, data_dir)
    assert table.column_names == expected.column_names
    assert_same_rows(_to_tuples(table), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Floats may differ by one unit in the ninth decimal place."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_is_close, *pair))
    ]
    assert mismatches == []


def count_intermediate_rows(action):
    """Call ``action`` and return the total row count of the intermediate tables it writes."""
    with lineage._track_written_tables() as written_paths:
        action()
    files = [
        file
        for path in written_paths
        for file in Path(urlparse(path).path).glob("part-*")
    ]
    return sum(pq.read_metadata(file).num_rows for file in files)


def count_plan_rows(df):
    """Execute a DataFrame and return its ``result``, ``aggregated`` and ``shuffled`` row counts."""
    execution = df._jdf.queryExecution()
    row_counts = {"aggregated": 0, "shuffled": 0}
    row_counts["result"] = execution.toRdd().count()
    stack = [execution.executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        stack += (
            [node.plan()]
            if name.endswith("QueryStage")
            else scala_seq_to_list(node.children())
        )
        if name.endswith("Aggregate"):
            row_counts["aggregated"] += node.metrics().apply("numOutputRows").value()
        elif name == "Exchange":
            row_counts["shuffled"] += (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
    return row_counts


def read_output_lines(output_dir):
    """Read the lines of all part files in ``output_dir``, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _unwrap(values):
    return values[0] if len(values) == 1 else values


def _is_close(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1.5e-9)
    return left == right


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
