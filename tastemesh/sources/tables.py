"""Fixed-schema readers for the Parquet tables in a data directory, and output helpers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from tastemesh import schema
from tastemesh.filesystem import WRITE_COMMIT_MARKER, require_replaceable
from tastemesh.plans.lineage import as_stored

TABLE_SCHEMAS = {
    "ratings": schema.HISTORY_SCHEMA,
    "requests": schema.REQUEST_SCHEMA,
    "judged_pairs": schema.PAIR_SCHEMA,
    "rating_events": schema.EVENT_SCHEMA,
    "rating_lines": schema.LINE_SCHEMA,
    "request_lines": schema.LINE_SCHEMA,
    "pair_lines": schema.LINE_SCHEMA,
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return as_stored(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a streaming file source."""
    reader = file_stream(spark, files_per_batch).schema(TABLE_SCHEMAS[name])
    # The file source accepts a single file only through a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, accepts files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def create_empty_table(spark: SparkSession, table_schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return as_stored(spark.createDataFrame([], table_schema).limit(0))


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame with a literal column for each entry in ``values``."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def overwrite_output(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: list[str] | None = None,
    **options: str | bool,
) -> None:
    """Write to ``path``, overwriting only the complete or partial output of a previous run."""
    require_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option(WRITE_COMMIT_MARKER, True)
    writer.save(path, file_format, partitionBy=partition_by, **options)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and return a DataFrame that reads it."""
    overwrite_output(df, path, "parquet")
    return as_stored(df.sparkSession.read.schema(df.schema).parquet(path))
