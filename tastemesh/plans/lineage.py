"""Materialization of intermediate tables in the cluster's shared directory.

A result that several stages read is written once as Parquet under ``spark.checkpoint.dir``. The
table survives executor loss, supports column pruning, and gives the optimizer size statistics.
"""

import tempfile
import time
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tastemesh.filesystem import resolve_hadoop_path
from tastemesh.settings import LONG_QUERY_SECONDS

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark chooses broadcast joins by file size. Snappy alone compresses at most about 20x, so a small
# file implies a small table, whereas dictionary encoding can hide any number of repetitive rows.
SCRATCH_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    # Each task that reads or writes a table buffers a whole row group outside Spark-managed memory.
    "parquet.block.size": str(16 * 1024 * 1024),
}

# Spark's listeners briefly retain references to a finished query, and therefore to its shuffles.
LISTENER_WAIT_SECONDS = 0.4

_materialized_frames: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_dir(spark))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_dir(spark: SparkSession) -> str:
    """Create a local temporary directory that is deleted when the application exits."""
    temp_dir = "file://" + tempfile.mkdtemp(prefix="tastemesh-")
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    filesystem.deleteOnExit(hadoop_path)
    return temp_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tastemesh/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and return a scan of the result, truncating its lineage.

    The scan belongs to ``spark``, which defaults to the DataFrame's session. An already materialized
    DataFrame is returned unchanged. The table is deleted by ``release_tables``, when the enclosing
    ``scratch_scope`` or ``tidy`` function exits, or otherwise when the application exits.
    """
    if is_materialized(frame):
        return frame
    spark = spark or frame.sparkSession
    path = make_unique_path(spark, "scratch")
    start_time = time.monotonic()
    frame.write.options(**SCRATCH_WRITE_OPTIONS).parquet(path)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    _register_with_scope([path])
    scan = as_stored(spark.read.schema(frame.schema).parquet(path))
    _materialized_paths[scan] = path
    if time.monotonic() - start_time >= LONG_QUERY_SECONDS.get(spark):
        _trigger_shuffle_cleanup(spark)
    return scan


def as_stored(scan: DataFrame) -> DataFrame:
    """Mark a DataFrame as a plain file scan so that ``materialize`` does not copy it."""
    _materialized_frames.add(scan)
    return scan


def is_materialized(frame: DataFrame) -> bool:
    """Return whether a DataFrame is marked as a plain file scan."""
    return frame in _materialized_frames


def release_tables(*scans: DataFrame) -> None:
    """Delete the tables that ``materialize`` wrote for these scans. Other DataFrames are ignored."""
    for scan in scans:
        if scan in _materialized_paths:
            _delete_paths(scan.sparkSession, [_materialized_paths.pop(scan)])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block."""
    with _track_written_tables() as written_paths:
        try:
            yield
        finally:
            _delete_paths(spark, written_paths)


def tidy[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to delete the tables it materializes, except those its result reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with _track_written_tables() as written_paths:
            result = job(*args, **kwargs)
        scanned_names = _get_scanned_names(result) if written_paths else set()
        referenced_paths = {
            path for path in written_paths if path.rpartition("/")[2] in scanned_names
        }
        _register_with_scope(referenced_paths)
        _delete_paths(result.sparkSession, set(written_paths) - referenced_paths)
        return result

    return wrapper


@contextmanager
def _track_written_tables() -> Iterator[list[str]]:
    written_paths: list[str] = []
    token = _scoped_tables.set(written_paths)
    try:
        yield written_paths
    finally:
        _scoped_tables.reset(token)


def _trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Trigger a driver GC so that Spark removes unreferenced shuffle files.

    Spark only detects them when the driver runs garbage collection, by default every 30 minutes.
    """
    time.sleep(LISTENER_WAIT_SECONDS)
    spark._jvm.System.gc()


def _register_with_scope(paths: Iterable[str]) -> None:
    if (scoped_paths := _scoped_tables.get()) is not None:
        scoped_paths.extend(paths)


def _delete_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    for path in paths:
        filesystem, hadoop_path = resolve_hadoop_path(spark, path)
        filesystem.cancelDeleteOnExit(hadoop_path)
        filesystem.delete(hadoop_path, True)


def _get_scanned_names(frame: DataFrame) -> set[str]:
    """Return the base names of the files and directories that a DataFrame's plan scans."""
    analyzed_plan = frame._jdf.queryExecution().analyzed()
    names = set()
    plans = [analyzed_plan, *scala_seq_to_list(analyzed_plan.subqueriesAll())]
    for leaf in (
        leaf for plan in plans for leaf in scala_seq_to_list(plan.collectLeaves())
    ):
        if leaf.nodeName() == "LogicalRelation" and _is_file_relation(leaf.relation()):
            root_paths = scala_seq_to_list(leaf.relation().location().rootPaths())
            names.update(path.getName() for path in root_paths)
    return names


def _is_file_relation(relation: JavaObject) -> bool:
    return relation.getClass().getSimpleName() == "HadoopFsRelation"


def scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    """Convert a Scala sequence to a Python list."""
    return [sequence.apply(index) for index in range(sequence.size())]
