"""Exact substring deduplication: remove byte ranges that also occur in an earlier document.

A suffix array of the whole corpus would not fit in one task. The texts are instead partitioned
across many small suffix arrays so that identical windows are colocated (see ``minimizers``), and
each is searched using its Burrows-Wheeler transform.

Copies of a very common passage are split across several *cells*. Each cell marks all but its
earliest copy as duplicates. The remaining copies are repartitioned by full-window hash and compared
in the next pass. Each pass shrinks a group about 100x, and no task sees more than one cell of it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_set,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tastemesh.llm.common.batches import Columns, to_numpy_arrays, map_cells, map_slices
from tastemesh.llm.common.joins import materialize_and_cleanup
from tastemesh.llm.common.ragged import (
    RaggedArray,
    lengths_to_offsets,
    split_by_weight,
    run_starts,
)
from tastemesh.llm.common.tables import select_texts
from tastemesh.llm.dedup.burrows_wheeler import min_over_equal_windows
from tastemesh.llm.dedup.minimizers import (
    FRAGMENT_KEY,
    FRAGMENT_SCHEMA,
    slice_fragments,
    find_shared_fragments,
)
from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import release_tables, tidy
from tastemesh.plans.skew import join_stored

TEXT_KEY = ["doc_id", "text_hash"]
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start long, length long>>, kept binary"
)

# Fragments are sized so that a cell can hold this many copies of any one fragment.
COPIES_PER_CELL = 128

# Small cells are batched into one suffix array of about this many bytes.
SUFFIX_ARRAY_BYTES = 1 << 18


@tidy
def dedup_passages(
    documents: DataFrame, min_bytes: int = 50, cell_bytes: int = 256 * 1024
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the text's UTF-8 size ``n_bytes``, ``n_removed``, the
    maximal removed ``spans`` as byte offsets and lengths, and the ``kept`` bytes, which may end
    mid-character. Substrings are matched against the original input and never cross documents.
    ``cell_bytes`` bounds the text size per suffix array and does not affect the result.

    A null text is treated as empty, and texts may have any length. Repeats within one text are
    kept. Rows with the same id are not deduplicated against each other. Rows with a null id are
    excluded from matching and kept in full. Other columns are dropped, and empty input produces
    empty output.
    """
    if min_bytes < 1 or cell_bytes < 8 * min_bytes:
        raise ValueError(
            "min_bytes must be positive, and a cell must hold eight times as many"
        )
    texts = select_texts(documents).selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "binary(text) AS text"
    )
    fragments = _split_into_fragments(
        texts, min_bytes, cell_bytes // max(COPIES_PER_CELL, 2 * min_bytes) + 1
    )
    duplicate_spans = union_all(_find_duplicate_spans(fragments, min_bytes, cell_bytes))
    repeats = collect_set(struct("start", "n_repeated")).alias("repeats")
    removals = duplicate_spans.groupBy(*TEXT_KEY).agg(repeats)
    return map_slices(
        texts.join(removals, TEXT_KEY, "left"), _remove_spans, RESULT_SCHEMA
    )


def _split_into_fragments(texts: DataFrame, window: int, n_windows: int) -> DataFrame:
    """Split texts into overlapping fragments so that each window is in exactly one fragment."""
    starts = f"explode(sequence(0L, length(text) - {window}, {n_windows})) AS start"
    return (
        texts.where(f"doc_id IS NOT NULL AND length(text) >= {window}")
        .selectExpr("*", starts)
        .selectExpr(
            *FRAGMENT_KEY,
            f"substr(text, int(start) + 1, {n_windows + window - 1}) bytes",
        )
    )


def _find_duplicate_spans(
    fragments: DataFrame, window: int, cell_bytes: int
) -> Iterator[DataFrame]:
    """Yield the duplicate spans found in each pass. Spans are ``n_repeated`` bytes and may overlap."""
    for pass_no in count():
        ngram_size = window if pass_no else (window + 1) // 2
        shared = materialize_and_cleanup(
            find_shared_fragments(fragments, window, ngram_size, seed=pass_no)
        )
        n_cells = ceil(F.sum(length("bytes")) / cell_bytes).alias("n_cells")
        skewed_owners = materialize_and_cleanup(
            shared.groupBy("owner").agg(n_cells).where("n_cells > 1")
        )
        salt = pmod(xxhash64(lit(pass_no), *FRAGMENT_KEY), "n_cells")
        salted = join_stored(shared, skewed_owners, ["owner"], "left").withColumns(
            {"cell": xxhash64("owner", salt), "is_split": isnotnull("n_cells")}
        )
        search = partial(_search_cells, window)
        schema = f"{FRAGMENT_SCHEMA}, n_repeated long"
        results = materialize_and_cleanup(
            map_cells(salted.drop("owner", "n_cells"), search, schema)
        )
        yield results.where("bytes IS NULL").drop("bytes")
        if skewed_owners.isEmpty():
            return
        release_tables(shared, skewed_owners)
        fragments = results.where("bytes IS NOT NULL").drop("n_repeated")


def _search_cells(window: int, cells: pa.RecordBatch) -> Iterator[Columns]:
    (cell_ids,) = to_numpy_arrays(cells, "cell")
    bounds = np.append(np.flatnonzero(run_starts(cell_ids)), len(cell_ids))
    sizes = np.diff(RaggedArray.of_binary(cells["bytes"]).offsets[bounds])
    for chunk in split_by_weight(sizes, SUFFIX_ARRAY_BYTES):
        yield from _search_cell_batch(
            window, cells[bounds[chunk.start] : bounds[chunk.stop]]
        )


def _search_cell_batch(window: int, fragments: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the duplicate spans, then the fragments that may have an earlier copy in another cell."""
    texts = RaggedArray.of_binary(fragments["bytes"])
    doc_ids, is_split = to_numpy_arrays(fragments, "doc_id", "is_split")
    is_window = np.arange(len(texts.values)) <= texts.spread(texts.offsets[1:] - window)
    doc_ranks = texts.spread(
        np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    )
    min_ranks = min_over_equal_windows(
        texts.values, np.where(is_window, doc_ranks, len(texts)), window
    )

    def extract_spans(mask: np.ndarray) -> tuple[dict[str, pa.Array], np.ndarray]:
        is_run_start = run_starts(mask, texts.rows)
        starts = np.flatnonzero(mask & is_run_start)
        ends = np.flatnonzero(mask & np.roll(is_run_start, -1))
        ends += window
        return (
            slice_fragments(fragments, texts, texts.rows[starts], starts, ends),
            ends - starts,
        )

    duplicates, lengths = extract_spans(is_window & (min_ranks < doc_ranks))
    yield duplicates | {
        "bytes": pa.nulls(len(lengths), pa.binary()),
        "n_repeated": lengths,
    }
    if is_split.any():
        unresolved, lengths = extract_spans(
            is_window & (min_ranks == doc_ranks) & texts.spread(is_split)
        )
        yield unresolved | {"n_repeated": np.zeros_like(lengths)}


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    texts = RaggedArray.of_binary(rows["text"])
    repeats = rows["repeats"]
    starts, lengths = (field.to_numpy() for field in repeats.flatten().flatten())
    row_ids = np.repeat(
        np.arange(len(texts)), repeats.value_lengths().fill_null(0).to_numpy()
    )
    starts = starts + texts.offsets[row_ids]
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_span_start = run_starts(row_ids) | (starts > np.roll(ends, 1))
    row_ids = row_ids[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    bounds = np.column_stack([starts, ends]).ravel()
    segment_lengths = np.diff(bounds, prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    spans = RaggedArray(
        ends - starts, np.searchsorted(row_ids, np.arange(len(texts) + 1))
    )
    fields = pa.record_batch(
        {"start": starts - texts.offsets[row_ids], "length": spans.values}
    )
    n_removed = spans.sum(spans.values)
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(spans.offsets, fields.to_struct_array()),
        "kept": RaggedArray(
            texts.values[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
        ).to_binary(),
    }
