"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tastemesh.llm.classify.importance import HashedNgrams, resample
from tastemesh.llm.classify.licenses import scan_licenses, train_license_model
from tastemesh.llm.classify.quality import score_quality
from tastemesh.llm.common.tables import read_corpus_table
from tastemesh.llm.dedup.documents import near_duplicates
from tastemesh.llm.dedup.lines import dedup_lines
from tastemesh.llm.dedup.passages import dedup_passages
from tastemesh.llm.tokens.bpe import ByteLevelBpe, encode_and_decode
from tastemesh.llm.tokens.chunks import LibraryEncoder, resolve_tokenizer_path
from tastemesh.llm.tokens.packing import tokenize_and_split, pack_pieces
from tastemesh.llm.vectors.duplicates import embedding_duplicates
from tastemesh.llm.vectors.neighbors import nearest_neighbors

BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Documents have no URL, so use the source as the host and the language as the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}

# Vectors whose id is a multiple of this are used as nearest-neighbor queries.
QUERY_STRIDE = 20


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from each document."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training windows and return each one's position and checksum."""
    pieces = training_pieces(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents with the training vocabulary and split them to fit training windows."""
    encoder = LibraryEncoder(resolve_tokenizer_path(PACKING_VOCABULARY))
    return tokenize_and_split(documents, encoder, END_OF_DOCUMENT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(documents, train_license_model(documents))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = ByteLevelBpe(resolve_tokenizer_path(BYTE_VOCABULARY))
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), codec
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of each query vector among all embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings, embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(*tables, **SITE_COLUMNS)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram similarity to the benchmark and its rank in a 10% sample."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(*tables, share=0.1, features=HashedNgrams(max_words=1)).drop(
        "n_words"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in an earlier document.

    Returns per-document removal statistics and a digest of the remaining bytes.
    """
    return dedup_passages(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


DEDUPLICATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT doc_id, unnest(range(octet_length(bytes))) AS start,
        unnest(list_transform(range(octet_length(bytes)), lambda i: bytes[i + 1:i + 50])) AS bytes
    FROM texts
), judged AS (
    SELECT doc_id, start, hex(bytes[1:1]) AS byte,
        octet_length(bytes) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY bytes) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_text ROWS 49 PRECEDING) AS goes,
        bool_or(is_repeat) OVER (in_text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS previous_goes
    FROM judged WINDOW in_text AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, count(start) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (goes AND previous_goes IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY start) FILTER (NOT goes), ''))) kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 2, 2)),
        lambda first: array_to_string(words[first:first + 3], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable GROUP BY doc_id
"""
