"""Detect and collapse periodic runs in texts: words or phrases that repeat consecutively."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemesh.llm.common.batches import Columns, derive
from tastemesh.llm.common.ragged import RaggedArray, run_starts
from tastemesh.llm.common.tables import select_texts
from tastemesh.llm.common.words import GOLDEN_GAMMA, shingles, split_words
from tastemesh.llm.dedup.suffix_automaton import Run, find_runs

RUNS_SCHEMA = (
    "n_words long, n_dropped long, "
    "runs array<struct<start long, length long, period long>>, collapsed binary"
)


def periodic_runs(
    documents: DataFrame, min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Find the runs of at least ``min_length`` words and ``min_exponent`` periods in each text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span: no
    adjacent word extends its smallest period. Runs may overlap and nest. Returns one row per input
    row, without a shuffle: ``doc_id``, ``n_words``, ``runs`` sorted by start (a zero-based word
    index) and then period, ``n_dropped`` (the number of words in a run after its first period), and
    ``collapsed`` (the remaining words joined by spaces).

    A null or blank text has no words and collapses to an empty string. Ids may be null or
    duplicated. Texts may have any length; the search uses up to 1 KB of memory per word of the
    longest repetitive span. Other columns are dropped, and empty input produces empty output.
    """
    if min_exponent < 2:
        raise ValueError(f"a run has at least two periods, not {min_exponent}")
    scanned = derive(
        select_texts(documents),
        "text",
        RunSearch(min_length, min_exponent),
        RUNS_SCHEMA,
    )
    return scanned.withColumn("collapsed", col("collapsed").cast("string"))


@dataclass(frozen=True)
class RunSearch:
    """Finds runs by applying the suffix automaton to every word span that could contain one."""

    min_length: int
    min_exponent: int

    def __call__(self, texts: pa.Array) -> Columns:
        texts, spans_by_row = RaggedArray.of_binary(texts), defaultdict(list)
        for row, start, stop in self.repetitive_stretches(split_words(texts).hashes):
            spans_by_row[row].append((start, stop))
        rows = (
            self._scan(bytes(text).split(), spans_by_row[row])
            for row, text in enumerate(texts)
        )
        return dict(zip(["n_words", "n_dropped", "runs", "collapsed"], zip(*rows)))

    def repetitive_stretches(
        self, words: RaggedArray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, stop)`` for each span whose n-grams are all frequent in their row.

        Each n-gram of a run occurs nearly once per period, so every run lies within a single span.
        Hash collisions can only make a span longer.
        """
        ngram_size = min(self.min_exponent - 1, 3)
        periods = range(1, max(self.min_length, ngram_size) + 1)
        min_count = min(
            (self._shortest(period) - ngram_size + 1) // period for period in periods
        )

        ngrams = shingles(words, ngram_size)
        counts = _occurrence_counts(
            ngrams.values + ngrams.rows.view(np.uint64) * GOLDEN_GAMMA
        )
        is_frequent = counts >= min_count
        is_span_start = run_starts(is_frequent, ngrams.rows)
        starts = np.flatnonzero(is_frequent & is_span_start)
        stops = np.flatnonzero(is_frequent & np.roll(is_span_start, -1)) + ngram_size
        is_long_enough = stops - starts >= self._shortest(1)
        rows = ngrams.rows[starts[is_long_enough]]
        starts, stops = (
            bounds[is_long_enough] - ngrams.offsets[rows] for bounds in (starts, stops)
        )
        return zip(rows.tolist(), starts.tolist(), stops.tolist())

    def _shortest(self, period: int) -> int:
        return max(self.min_length, self.min_exponent * period)

    def _scan(
        self, words: list[bytes], spans: list[tuple[int, int]]
    ) -> tuple[int, int, list[Run], bytes]:
        runs = [
            run._replace(start=start + run.start)
            for start, stop in spans
            for run in find_runs(words[start:stop], self.min_length, self.min_exponent)
        ]
        keep_mask = bytearray([True]) * len(words)
        for start, length, period in runs:
            keep_mask[start + period : start + length] = bytes(length - period)
        return (
            len(words),
            keep_mask.count(False),
            runs,
            b" ".join(compress(words, keep_mask)),
        )


def _occurrence_counts(hashes: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in ``hashes``."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse]
