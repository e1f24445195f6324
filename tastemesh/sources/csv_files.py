"""Readers for CSV files of ratings, requests, item pairs and results.

``path`` may be a file, a directory or a glob. Malformed lines are dropped. If ``quarantine`` is
set, they are written there as a table; with ``strict``, the first raises ``MalformedLineError``.
``file_name`` includes any directories matched by a glob, such as ``2023/ratings.csv``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tastemesh.operators.ratings import normalize_pairs
from tastemesh.schema import RATING_KEY
from tastemesh.sources.lines import (
    CsvLayout,
    classify_scan,
    filter_valid_rows,
    parse_scan,
    with_file_metadata,
)
from tastemesh.sources.tables import FILES_PER_BATCH, file_stream

RATINGS_CSV = CsvLayout(
    (("user_id", "bigint"), ("item_id", "bigint"), ("rating", "double"))
)
USER_ITEM_CSV = CsvLayout((("user_id", "bigint"), ("item_id", "bigint")))
PAIRS_CSV = CsvLayout((("item_a", "bigint"), ("item_b", "bigint")), has_header=False)
SIMILAR_PAIRS_CSV = CsvLayout(
    (*PAIRS_CSV.schema, ("jaccard", "double")), has_header=False
)
PREDICTIONS_CSV = CsvLayout(
    (*USER_ITEM_CSV.schema, ("prediction", "double")), has_header=False
)


def read_ratings(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    strict: bool = False,
    header: bool = True,
) -> DataFrame:
    """Read ``(user_id, item_id, rating)`` from every valid line, keeping duplicates."""
    layout = replace(RATINGS_CSV, has_header=header)
    return read_csv(spark, path, layout, quarantine, strict).select(*layout.columns)


def read_latest_ratings(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the latest ``(user_id, item_id, rating)`` per pair, by file name and line number."""
    df = read_csv(spark, path, RATINGS_CSV, quarantine, strict)
    return keep_last_line_per_key(df).select(*RATINGS_CSV.columns)


def read_requests(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    strict: bool = False,
    header: bool = True,
) -> DataFrame:
    """Read the distinct ``(user_id, item_id)`` pairs, with each one's line count as ``n_lines``."""
    df = read_csv(
        spark, path, replace(USER_ITEM_CSV, has_header=header), quarantine, strict
    )
    return df.groupBy(*RATING_KEY).agg(count("*").alias("n_lines"))


def read_truth_pairs(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read distinct item pairs from headerless files: ``item_a < item_b``, self-pairs dropped."""
    return normalize_pairs(read_csv(spark, path, PAIRS_CSV, quarantine, strict))


def read_results(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read ``sources.sinks`` output. It is well formed, so Spark's CSV reader is sufficient."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in layout.schema)
    return spark.read.csv(path, schema, ignoreLeadingWhiteSpace=True, mode="FAILFAST")


def keep_last_line_per_key(df: DataFrame) -> DataFrame:
    """Deduplicate by user and item, keeping the highest ``file_name``, then ``line_no``."""
    last_line = F.max(struct("file_name", "line_no", "rating")).alias("last")
    return df.groupBy(*RATING_KEY).agg(last_line).select(*RATING_KEY, "last.*")


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the layout's columns from every valid line, plus ``file_name`` and ``line_no``."""
    return filter_valid_rows(scan_csv(spark, path, layout), quarantine, strict)


def scan_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read and classify every line, including headers and malformed lines."""
    raw_lines = with_file_metadata(spark.read.text(path, lineSep="\n"), path)
    return classify_scan(parse_scan(raw_lines, layout), layout)


def stream_csv(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw lines from files arriving in a directory. Pass each batch to ``parse_scan``."""
    return with_file_metadata(
        file_stream(spark, files_per_batch).text(directory, lineSep="\n"), directory
    )
