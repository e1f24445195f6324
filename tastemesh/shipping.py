"""Distribute this package to the executors and initialize their Python workers."""

import gc
import io
import threading
import weakref
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tastemesh.filesystem import resolve_hadoop_path
from tastemesh.plans.lineage import make_unique_path

PACKAGE_DIR = Path(__file__).parent

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    context = spark.sparkContext
    with _ship_lock:
        if context not in _shipped_contexts and PACKAGE_DIR.is_dir():
            context.addPyFile(_upload_source_archive(spark))
            _shipped_contexts.add(context)


def _upload_source_archive(spark: SparkSession) -> str:
    filesystem, archive_path = resolve_hadoop_path(
        spark, f"{make_unique_path(spark, 'sources')}.zip"
    )
    stream = filesystem.create(archive_path)
    try:
        stream.write(_zip_sources())
    finally:
        stream.close()
    filesystem.deleteOnExit(archive_path)
    return filesystem.makeQualified(archive_path).toString()


@cache
def settle_worker() -> None:
    """Exclude already loaded modules from garbage collection, once per Python worker.

    Spark runs a full collection after every task. Traversing numpy, pandas and Arrow objects takes
    longer than a short task itself and delays the next stage.
    """
    gc.collect()
    gc.freeze()


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
