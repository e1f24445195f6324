"""Helpers for reading corpus tables and selecting operator input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the vectorized functions expect."""
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )
