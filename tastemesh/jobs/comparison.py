"""A restartable job that runs every prediction method on the same input files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tastemesh.filesystem import is_committed
from tastemesh.jobs.prediction import (
    METHODS,
    PredictionInputs,
    read_reports,
    run_method,
)
from tastemesh.plans.branches import map_concurrently_if_small
from tastemesh.plans.lineage import tidy
from tastemesh.sources.tables import publish_table, create_single_row_df


@tidy
def compare_methods_job(
    spark: SparkSession,
    ratings: str,
    requests: str,
    output: str,
    strict: bool = False,
    iterations: int | None = None,
) -> DataFrame:
    """Run all four prediction methods and compare their errors.

    Returns the table written to ``<output>/report``, with one row per method. Each completed method
    saves a fingerprint of its input and output files to ``<output>/<method>/receipt``. A rerun
    skips methods whose fingerprint still matches, so only interrupted or stale ones are recomputed.
    """
    input_fingerprint = _fingerprint_files(spark, ratings) + _fingerprint_files(
        spark, requests
    )

    def fingerprint(method: str) -> str:
        options = f"iterations={iterations}" if method == "model_based" else ""
        output_fingerprint = _fingerprint_files(
            spark, f"{output}/{method}/{{predictions,report}}"
        )
        return input_fingerprint + output_fingerprint + options

    def is_up_to_date(method: str) -> bool:
        paths = (
            f"{output}/{method}/{name}" for name in ("predictions", "report", "receipt")
        )
        if not all(is_committed(spark, path) for path in paths):
            return False
        return spark.read.parquet(
            f"{output}/{method}/receipt"
        ).first().files == fingerprint(method)

    def run(method: str) -> None:
        run_method(method, replace(inputs, iterations=iterations), output)
        publish_table(
            create_single_row_df(spark, {"files": fingerprint(method)}),
            f"{output}/{method}/receipt",
        )

    pending_methods = [method for method in METHODS if not is_up_to_date(method)]
    if pending_methods or strict:
        inputs = PredictionInputs.read(spark, ratings, requests, output, strict)
        map_concurrently_if_small(inputs.ratings, run, pending_methods)
    return publish_table(read_reports(spark, output, list(METHODS)), f"{output}/report")


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of files without reading their contents."""
    files = spark.read.format("binaryFile").load(path)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, checksum = files.agg(count("*"), digest).first()
    return f"{n_files}:{checksum};"
