"""Remove near-duplicate lines using an exact set-similarity join.

1. Sort the words of each line by corpus frequency, rarest first.
2. Deduplicate lines with identical word sets, keeping the first.
3. Index the remaining lines by each word of their prefix. Lines in the same posting list are
   candidates if they pass the length, positional and bitmap filters.
4. One match is enough to remove a line, so verify only its most likely candidates first.
   This resolves a large cluster of near-duplicates with a few pairs per member.
5. Verify any unresolved lines against all of their candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    every,
    isnotnull,
    isnull,
    lit,
    posexplode,
    rank,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemesh.llm.common.batches import Columns, to_numpy_arrays, derive, map_slices
from tastemesh.llm.common.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    materialize_and_cleanup,
)
from tastemesh.llm.common.ragged import RaggedArray, run_starts
from tastemesh.llm.common.tables import select_texts
from tastemesh.llm.common.words import split_lines, split_words
from tastemesh.llm.dedup.filters import (
    DIGEST,
    SUMMARY_SCHEMA,
    JaccardThreshold,
    summarize_sets,
)
from tastemesh.llm.dedup.prefix_lists import (
    OTHER_LINE_KEY,
    LINE_KEY,
    PrefixIndex,
    rank_line_keys,
)
from tastemesh.llm.dedup.rarity import WordFrequencySketch
from tastemesh.plans.lineage import tidy
from tastemesh.plans.skew import join_stored

WORD = r"[^\x20\x09-\x0D]"

# Keep sketches small because each one is copied to every posting list that contains its line.
SKETCH_BITS_PER_WORD = 1
MAX_SKETCH_WORDS = 64

# The full-text hash distinguishes documents that share an id.
LINE = ["doc_id", "text_hash", "line_no"]

LINE_SCHEMA = f"""doc_id long, text_hash long, line_no int, {SUMMARY_SCHEMA}, prefix binary,
    prefix_size int, n_unique int, has_frequent_token boolean, is_repeat boolean"""


def dedup_lines(
    documents: DataFrame, threshold: float = 0.8, lines_per_cell: int = 4096
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least ``threshold`` with any
    earlier line, even if that earlier line is itself removed.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``, and
    the zero-based ``removed_lines``. Lines are split on line feeds and ordered by ``doc_id``, then
    by position. Words are split on ASCII whitespace, and A to Z are lowercased.
    ``lines_per_cell`` bounds the work per task and does not affect the result.

    Lines without words are kept. A null text stays null and has no lines. Rows with a null id are
    excluded from matching and returned unchanged. Rows that share an id are tied at the same line
    number, so duplicate rows get identical results. Lines and texts may have any length. Other
    columns are dropped, and empty input produces empty output.
    """
    cleaned = _rebuild_texts(select_texts(documents), threshold, lines_per_cell)
    return cleaned.select("doc_id", "text", "n_lines", "removed_lines")


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, lines_per_cell: int = 4096
) -> DataFrame:
    """Apply ``dedup_lines``, preserving all columns and dropping documents that lose all their words."""
    other_columns = struct(
        *(documents[_quote_identifier(name)] for name in documents.drop("text").columns)
    )
    texts = select_texts(documents, other_columns.alias("others"))
    cleaned = _rebuild_texts(texts, threshold, lines_per_cell).where("NOT is_emptied")
    return cleaned.select("others.*", "text").select(
        *map(_quote_identifier, documents.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@tidy
def _rebuild_texts(
    texts: DataFrame, threshold: float, lines_per_cell: int
) -> DataFrame:
    """Rebuild the texts without duplicate lines. Only this step may shuffle the full corpus."""
    texts = texts.withColumn("text_hash", xxhash64("text"))
    texts_with_id = texts.select("doc_id", "text_hash", "text").where(
        "doc_id IS NOT NULL"
    )
    duplicates = _find_duplicate_lines(
        texts_with_id, PrefixIndex(JaccardThreshold.of(threshold), lines_per_cell)
    )
    removals = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set("line_no").alias("removed")
    )
    lines = split("text", "\n")
    # Bind the lines to a lambda argument so the split is evaluated once, not once per retained line.
    remaining_text = transform(array(lines), _join_remaining_lines)[0]
    return (
        texts.join(
            broadcast_if_small(materialize_and_cleanup(removals)),
            ["doc_id", "text_hash"],
            "left",
        )
        .withColumn("n_lines", coalesce(array_size(lines), lit(0)))
        .withColumn(
            "text", when(isnull("removed"), col("text")).otherwise(remaining_text)
        )
        .withColumn("removed_lines", sort_array(coalesce("removed", array())))
        .withColumn("is_emptied", isnotnull("removed") & ~col("text").rlike(WORD))
    )


def _join_remaining_lines(lines: Column) -> Column:
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "removed")
    return array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )


def _find_duplicate_lines(texts: DataFrame, lists: PrefixIndex) -> DataFrame:
    """Return the lines that match an earlier line. A line may be returned more than once."""
    lines = materialize_and_cleanup(_build_line_summaries(texts, lists))
    distinct_lines = lines.where("NOT is_repeat AND prefix_size > 0")
    candidates = materialize_and_cleanup(lists.first_search(distinct_lines))
    first_pass = materialize_and_cleanup(
        _verify(candidates.dropna(subset=OTHER_LINE_KEY), texts, lists.threshold)
    )
    matches = (
        lines.where("is_repeat")
        .select(LINE)
        .union(first_pass.where("matched").select(LINE))
    )

    resolved = (
        first_pass.groupBy(LINE_KEY)
        .agg(every("matched").alias("is_settled"))
        .where("is_settled")
    )
    unresolved = materialize_and_cleanup(
        join_stored(
            candidates.where("is_open"),
            materialize_and_cleanup(resolved),
            LINE_KEY,
            "left_anti",
        )
    )
    if unresolved.isEmpty():
        return matches
    second_pass = materialize_and_cleanup(
        _verify(lists.full_search(unresolved, distinct_lines), texts, lists.threshold)
    )
    return matches.union(second_pass.where("matched").select(LINE))


def _build_line_summaries(texts: DataFrame, lists: PrefixIndex) -> DataFrame:
    """Summarize each line and flag those whose word set duplicates an earlier line's.

    Duplicates within a slice are flagged before the shuffle, so they are salted to avoid skew.
    """
    rarity = texts.sparkSession.sparkContext.broadcast(WordFrequencySketch.count(texts))
    lines = map_slices(texts, partial(_summarize_slice, rarity, lists), LINE_SCHEMA)
    salt = when(col("is_repeat"), F.hash(*LINE_KEY))
    digest_window = Window.partitionBy(*DIGEST, salt).orderBy(*LINE_KEY)
    is_repeat = col("is_repeat") | (rank().over(digest_window) > 1)
    return lines.withColumn("is_repeat", is_repeat).drop(*DIGEST)


def _verify(
    candidates: DataFrame, texts: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return whether the later line of each pair ``matched`` any candidate, one row per line.

    Lines are re-read from the texts so that their actual words are compared, not their hashes.
    """
    pairs = materialize_and_cleanup(
        candidates.select(*LINE_KEY, *OTHER_LINE_KEY).distinct()
    )
    line_keys = pairs.select(LINE_KEY).union(pairs.select(OTHER_LINE_KEY))
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = prefilter_by_keys(texts, line_keys.select("doc_id")).select(
        "doc_id", "text_hash", exploded_lines
    )
    lines = materialize_and_cleanup(
        prefilter_by_keys(lines, line_keys).withColumn(
            "line", col("line").cast("binary")
        )
    )
    other_lines = lines.select(*LINE_KEY, "line").toDF(*OTHER_LINE_KEY, "other_line")
    return (
        join_stored(pairs, other_lines, OTHER_LINE_KEY)
        .transform(join_stored, lines, LINE_KEY)
        .select(*LINE, struct("line", "other_line").alias("both"))
        .transform(derive, "both", partial(_verify_pairs, threshold), "matched boolean")
        .groupBy(*LINE)
        .agg(bool_or("matched").alias("matched"))
    )


def _verify_pairs(threshold: JaccardThreshold, both: pa.StructArray) -> Columns:
    word_sets = (
        (set(line.lower().split()) for line in field.to_pylist())
        for field in both.flatten()
    )
    counts = (
        (len(left & right), len(left) + len(right)) for left, right in zip(*word_sets)
    )
    return {"matched": [threshold.is_reached(*pair) for pair in counts]}


def _summarize_slice(
    rarity: Broadcast, lists: PrefixIndex, rows: pa.RecordBatch
) -> Columns:
    """Summarize the non-blank lines. Prefixes omit words that occur only once in the corpus."""
    lines, line_nos = split_lines(RaggedArray.of_binary(rows["text"]))
    word_sets = rarity.value.rarest_first(split_words(lines).hashes)
    non_empty = np.flatnonzero(word_sets.lengths)
    word_sets = word_sets.merge(np.append(non_empty, len(word_sets)))
    summary = summarize_sets(word_sets, SKETCH_BITS_PER_WORD, MAX_SKETCH_WORDS)

    full_prefixes = word_sets.heads(lists.threshold.prefix_length(word_sets.lengths))
    frequency_levels = rarity.value.levels(full_prefixes.values)
    prefixes = RaggedArray(
        full_prefixes.values.astype(np.int32), full_prefixes.offsets
    ).where(frequency_levels > 0)

    doc_ids, text_hashes = (
        ids[line_nos.rows[non_empty]]
        for ids in to_numpy_arrays(rows, "doc_id", "text_hash")
    )
    ranks = rank_line_keys(doc_ids, line_nos.values[non_empty])
    return {
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "line_no": line_nos.values[non_empty],
        **summary,
        "prefix": prefixes.to_binary(),
        "prefix_size": prefixes.lengths,
        "n_unique": full_prefixes.lengths - prefixes.lengths,
        "has_frequent_token": full_prefixes.sum(lists.may_be_long(frequency_levels))
        > 0,
        "is_repeat": _is_duplicate(ranks, *(summary[name] for name in DIGEST)),
    }


def _is_duplicate(ranks: np.ndarray, *digest: np.ndarray) -> np.ndarray:
    order = np.lexsort((ranks, *digest))
    is_first = run_starts(*(part[order] for part in digest))
    first_ranks = np.empty_like(ranks)
    first_ranks[order] = ranks[order][is_first][np.cumsum(is_first) - 1]
    return ranks > first_ranks
