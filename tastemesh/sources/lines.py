"""Line-level parsing, validation and numbering for positional CSV files.

Fields are split on every comma, with no quoting support, and fields beyond the layout's schema are
ignored. If the layout has a header, a file's first line and any repeats of it in that file are
treated as headers.

Files are read as text because Spark's CSV reader skips empty lines, treats repeated headers as
data, and does not expose line numbers. Large files are still split across tasks.

*Classified lines* have ``file_name``, ``line_no``, the layout's columns, a ``status`` from
``STATUSES``, and ``line_text`` for lines that failed to parse.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    format_string,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    when,
    xxhash64,
)

from tastemesh.filesystem import fixed_depth
from tastemesh.functions.parsing import parse_id, parse_rating
from tastemesh.plans.lineage import materialize
from tastemesh.plans.skew import salted_lookup_join
from tastemesh.sources.tables import publish_table

ERROR_STATUSES = ("short", "bad_id", "bad_rating")

# In order of precedence: a line gets the first status that applies.
STATUSES = ("header", *ERROR_STATUSES, "good")

# Maps each column type to its parser and the error status assigned when parsing fails.
FIELD_PARSERS = {"bigint": (parse_id, "bad_id"), "double": (parse_rating, "bad_rating")}


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a file's leading fields, and whether the file has a header."""

    schema: tuple[tuple[str, str], ...]
    has_header: bool = True

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.schema]


class MalformedLineError(ValueError):
    """Raised in strict mode for a line that is neither a header nor a valid record."""

    def __init__(self, file_name: str, line_no: int, status: str) -> None:
        super().__init__(f"{file_name}, line {line_no}: {status.replace('_', ' ')}")
        self.file_name = file_name
        self.line_no = line_no


def with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Add the source file and split offset to each line of a batch or streaming text read."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        lit(fixed_depth(text_df.sparkSession, path)).alias("fixed_depth"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def parse_scan(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse ``with_file_metadata`` output, numbering the lines in read order within each task."""
    return _parse(lines.withColumn("serial", monotonically_increasing_id()), layout)


def classify_scan(parsed: DataFrame, layout: CsvLayout) -> DataFrame:
    """Convert ``parse_scan`` output to classified lines.

    A summary table holds each split's line offset and the hash of its file's first line, so no
    task has to process an entire file.
    """
    split_key = ["file_path", "fixed_depth", "split_start"]
    parsed = materialize(parsed)
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    splits = materialize(
        parsed.groupBy(*split_key)
        .agg(
            count("*").alias("n_lines"),
            F.max("serial").alias("last_serial"),
            min_by("line_hash", "serial").alias("opening_hash"),
        )
        .select(
            *split_key,
            _file_name().alias("file_name"),
            (F.sum("n_lines").over(file_window) - col("last_serial")).alias("shift"),
            first("opening_hash").over(file_window).alias("header_hash"),
        )
    )
    numbered = parsed.join(splits, split_key).withColumn(
        "line_no", expr("serial + shift")
    )
    return _classify(numbered, layout)


def classify_table(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Convert a table of ``(file_name, line_no, line_text)`` to classified lines."""
    headers = lines.where("line_no = 1").selectExpr(
        "file_name", "xxhash64(line_text) header_hash"
    )
    return _classify(
        _parse(salted_lookup_join(lines, headers, "file_name", "left"), layout), layout
    )


def filter_valid_rows(
    classified: DataFrame, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the valid rows, optionally quarantining malformed lines or raising on the first."""
    if quarantine:
        malformed = classified.where(_is_malformed())
        publish_table(
            malformed.select("file_name", "line_no", "line_text", "status"), quarantine
        )
    if strict:
        require_well_formed(classified)
    return classified.where("status = 'good'").drop("status", "line_text")


def require_well_formed(classified: DataFrame) -> None:
    """Raise ``MalformedLineError`` for the first malformed line, if there is one."""
    malformed = classified.where(_is_malformed()).select(
        "file_name", "line_no", "status"
    )
    if first_error := malformed.orderBy("file_name", "line_no").first():
        raise MalformedLineError(*first_error)


def build_file_report(classified: DataFrame, strict: bool = False) -> DataFrame:
    """Report each file's line counts by status, first malformed line, and whether it is valid."""
    if strict:
        require_well_formed(classified)
    report = classified.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ),
        F.min(when(_is_malformed(), col("line_no"))).alias("first_bad_line"),
    )
    return report.withColumn("passes", col("first_bad_line").isNull())


def _parse(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add typed columns and the ``fault`` error status. Valid lines keep only their text's hash."""
    n_columns = len(layout.schema)
    parse_error = when(size("fields") < n_columns, "short")
    parsed_cols = {"line_hash": xxhash64("line_text")}
    for position, (name, data_type) in enumerate(layout.schema):
        parser, error_status = FIELD_PARSERS[data_type]
        parsed_cols[name] = parser(get("fields", position))
        parse_error = parse_error.when(col(name).isNull(), error_status)
    return (
        lines.withColumn("fields", split("line_text", ",", n_columns + 1))
        .withColumns(parsed_cols)
        .withColumn("fault", parse_error)
        .withColumn("line_text", expr("if(fault IS NULL, NULL, line_text)"))
        .drop("fields")
    )


def _classify(parsed: DataFrame, layout: CsvLayout) -> DataFrame:
    is_header = lit(layout.has_header) & (col("line_hash") == col("header_hash"))
    status = coalesce(when(is_header, "header"), "fault", lit("good")).alias("status")
    return parsed.select(*layout.columns, "file_name", "line_no", status, "line_text")


def _file_name() -> Column:
    """Strip the base directory from the ``file_path`` URI and decode it, preserving plus signs."""
    prefix_pattern = format_string("^[^:/]+:(//[^/]*)?/([^/]+/){0,%d}", "fixed_depth")
    relative_path = regexp_replace("file_path", prefix_pattern, "")
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def _is_malformed() -> Column:
    return col("status").isin(*ERROR_STATUSES)
