"""A job that validates input files before a run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import tidy
from tastemesh.sources.csv_files import PAIRS_CSV, RATINGS_CSV, USER_ITEM_CSV, scan_csv
from tastemesh.sources.lines import build_file_report
from tastemesh.sources.tables import publish_table


@tidy
def validate_files_job(
    spark: SparkSession,
    ratings: str,
    output: str,
    requests: str | None = None,
    expected_pairs: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the valid, header and malformed lines in each input file.

    Returns the table written to ``<output>/report``, with one row per file.
    """
    inputs = {
        "ratings": (ratings, RATINGS_CSV),
        "requests": (requests, USER_ITEM_CSV),
        "expected_pairs": (expected_pairs, PAIRS_CSV),
    }
    sources = {
        name: scan_csv(spark, path, layout)
        for name, (path, layout) in inputs.items()
        if path
    }
    return publish_table(validate_sources(sources, strict), f"{output}/report")


def validate_sources(
    sources: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Union the file reports of each source's classified lines, adding its name as ``source``."""
    return union_all(
        build_file_report(lines, strict).select(lit(source).alias("source"), "*")
        for source, lines in sources.items()
    )
