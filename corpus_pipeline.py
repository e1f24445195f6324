"""Turn raw documents into packed training windows: filter, deduplicate, tokenize and pack.

Each stage reads the full output of the previous one. All but the last preserve their input
columns, although the second recomputes ``n_chars``. The first filters rows by id, including those
with null or blank text; rows with a null id pass through. Later stages keep blank texts. Texts may
have any length, and empty input gives empty output. See the operators' docstrings for how ties and
duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tastemesh.llm.classify.quality import drop_low_quality
from tastemesh.llm.common.joins import materialize_and_cleanup
from tastemesh.llm.common.tables import read_corpus_table
from tastemesh.llm.dedup.documents import drop_near_duplicates
from tastemesh.llm.dedup.lines import drop_repeated_lines
from tastemesh.llm.queries import SITE_COLUMNS, training_pieces
from tastemesh.llm.tokens.packing import pack_pieces
from tastemesh.plans.lineage import release_tables, tidy


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``labels`` and drop the documents it rejects."""
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), **SITE_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates of earlier lines, and any documents this leaves without words."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its window and offset in that window."""
    return pack_pieces(training_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
        release_tables(previous)
    return docs
