"""Incremental token counting that avoids re-encoding whole documents after edits.

``count_tokens`` returns a DataFrame that can be persisted. The output of ``apply_edits`` includes
the same columns, so it can be used as the input for the next batch of edits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, xxhash64

from tastemesh.llm.common.batches import SLICE_BYTES, Columns, derive, map_partitions
from tastemesh.llm.common.joins import prefilter_by_keys, materialize_and_cleanup
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.tokens.chunks import ChunkEncoder, sanitize_texts, split_chunks
from tastemesh.llm.tokens.segment_tree import (
    CountedText,
    build_sum_trees,
    recount_tokens,
)

COUNTED_COLUMNS = ["doc_id", "text", "n_tokens", "char_sums", "token_sums"]
TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"
EDITED_SCHEMA = f"""doc_id long, text string, {TREE_SCHEMA},
    n_tokens_before long, n_edits long, reencoded_chars long"""

# Approximate memory overhead per row in bytes, excluding the text.
ROW_OVERHEAD = 512


def count_tokens(documents_df: DataFrame, encoder: ChunkEncoder) -> DataFrame:
    """Count the tokens in each document and build its segment trees.

    Returns ``doc_id``, ``text``, ``n_tokens``, ``char_sums`` and ``token_sums`` for each input row.
    Null text becomes an empty string with zero tokens. IDs may be null or duplicated, and texts may
    have any length. Other columns are dropped. Empty input produces empty output.
    """
    count_fn = partial(_count_slice_tokens, encoder.shared(documents_df.sparkSession))
    return derive(
        sanitize_texts(documents_df), "text", count_fn, TREE_SCHEMA, keep_source=True
    )


def apply_edits(
    counts_df: DataFrame, edits_df: DataFrame, encoder: ChunkEncoder
) -> DataFrame:
    """Apply text edits and update token counts, re-encoding only the affected segments.

    An edit ``(doc_id, edit_no, start, length, replacement)`` replaces ``length`` code points at
    offset ``start``, after all lower-numbered edits have been applied. The result has the columns
    of ``count_tokens`` plus ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``.

    Edits are ordered by ``edit_no``, nulls first, with ties broken by the remaining columns. They
    are not deduplicated. Ranges are clamped to the text bounds. A null length is treated as 0 and a
    null replacement as an empty string. Edits with a null start or no matching document are
    ignored. Rows with the same ID each receive all of its edits; rows with a null ID receive none.

    Unedited rows stay in the JVM and are not shuffled. Both inputs are scanned more than once.
    """
    edited_ids_df = materialize_and_cleanup(
        edits_df.selectExpr("CAST(doc_id AS long)").distinct()
    )
    unedited_df = prefilter_by_keys(counts_df, edited_ids_df, "left_anti").selectExpr(
        *COUNTED_COLUMNS,
        "n_tokens AS n_tokens_before",
        "0L AS n_edits",
        "0L AS reencoded_chars",
    )
    return replay_edits(
        prefilter_by_keys(counts_df, edited_ids_df), edits_df, encoder
    ).unionByName(unedited_df)


def replay_edits(
    counts_df: DataFrame, edits_df: DataFrame, encoder: ChunkEncoder
) -> DataFrame:
    """Apply edits like ``apply_edits``, but in a single pass that shuffles all rows.

    Use this when nearly every document has edits.
    """
    broadcast_encoder = encoder.shared(counts_df.sparkSession)
    valid_edits_df = edits_df.where(
        "doc_id IS NOT NULL AND start IS NOT NULL"
    ).selectExpr(
        "CAST(doc_id AS long)",
        "CAST(edit_no AS long)",
        "CAST(start AS long)",
        "coalesce(CAST(length AS long), 0) AS length",
        "make_valid_utf8(coalesce(CAST(replacement AS string), '')) AS replacement",
    )
    texts_df = counts_df.select("doc_id", "text", "char_sums", "token_sums")
    sorted_df = (
        texts_df.unionByName(valid_edits_df, allowMissingColumns=True)
        .withColumn("key", coalesce("doc_id", xxhash64("text")))
        .repartition("key")
        .sortWithinPartitions(
            "key", "doc_id", isnull("text"), *valid_edits_df.columns[1:]
        )
    )
    return map_partitions(
        sorted_df, partial(_replay_partition, broadcast_encoder), EDITED_SCHEMA
    )


def _count_slice_tokens(encoder: Broadcast, texts: pa.Array) -> Columns:
    chunks, chunk_offsets = split_chunks(RaggedArray.of_binary(texts))
    token_ids, distinct_indices = encoder.value.encode_distinct(chunks)
    n_chars = pc.utf8_length(chunks.to_binary().view(pa.large_string())).to_numpy()
    token_sums = build_sum_trees(token_ids.lengths[distinct_indices], chunk_offsets)
    return {
        "n_tokens": token_sums.values[token_sums.offsets[:-1] + 1],
        "char_sums": build_sum_trees(n_chars, chunk_offsets).to_lists(),
        "token_sums": token_sums.to_lists(),
    }


@dataclass
class _DocumentEditState:
    doc_id: int | None
    counted: CountedText
    n_tokens_before: int
    n_edits: int = 0


def _replay_partition(
    encoder: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Apply edits without buffering them. Each document must be sorted directly before its edits."""
    rows = (row for batch in slices for row in _iter_rows(batch))
    states, buffered_size = [], 0
    for _, group in groupby(rows, itemgetter("key", "doc_id")):
        for state in _apply_row_edits(group):
            states.append(state)
            buffered_size += len(state.counted.text) + ROW_OVERHEAD
            if buffered_size > SLICE_BYTES:
                yield _recount_edited_documents(states, encoder.value)
                states, buffered_size = [], 0
    if states:
        yield _recount_edited_documents(states, encoder.value)


def _apply_row_edits(rows: Iterator[dict]) -> list[_DocumentEditState]:
    states = []
    for row in rows:
        if row["text"] is not None:
            text = CountedText(
                row["text"], row["char_sums"].tolist(), row["token_sums"].tolist()
            )
            states.append(_DocumentEditState(row["doc_id"], text, text.n_tokens))
            continue
        for state in states:
            state.counted.edit(row["start"], row["length"], row["replacement"])
            state.n_edits += 1
    return states


def _recount_edited_documents(
    states: list[_DocumentEditState], encoder: ChunkEncoder
) -> Columns:
    texts = [state.counted for state in states]
    return {
        "reencoded_chars": recount_tokens(texts, encoder),
        **_to_columns(states, "doc_id", "n_tokens_before", "n_edits"),
        **_to_columns(texts, "text", "n_tokens", "char_sums", "token_sums"),
    }


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = (
        (
            RaggedArray.of_lists(column)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in batch.columns
    )
    names = batch.column_names
    return (dict(zip(names, values)) for values in zip(*columns))


def _to_columns(items: list, *attributes: str) -> Columns:
    return {name: [getattr(item, name) for item in items] for name in attributes}
