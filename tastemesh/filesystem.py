"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this file last, once all of a directory's part files are in place.
COMMIT_MARKER = "_SUCCESS"
WRITE_COMMIT_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

SPARK_OUTPUT_NAMES = "{part-*,_*,.*.crc,.spark-staging-*}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def fixed_depth(spark: SparkSession, path: str) -> int:
    """Count the components of the absolute path, stopping before the first glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    absolute_path = fs.makeQualified(hadoop_path).toUri().getPath()
    return re.split(r"[*?\[{]", f"{absolute_path.rstrip('/')}/")[0].count("/") - 1


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether Spark finished writing the directory."""
    fs, marker = resolve_hadoop_path(spark, f"{directory}/{COMMIT_MARKER}")
    return fs.exists(marker)


def list_committed_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the subdirectories that Spark finished writing."""
    fs, pattern = resolve_hadoop_path(spark, f"{directory}/*/{COMMIT_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists and contains anything but Spark output."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    n_entries = len(fs.listStatus(hadoop_path))
    n_spark_entries = len(
        fs.globStatus(hadoop_path.suffix(f"/{SPARK_OUTPUT_NAMES}")) or []
    )
    if n_entries > n_spark_entries:
        raise FileExistsError(
            f"{path} is not replaced: it holds files that Spark did not write"
        )
