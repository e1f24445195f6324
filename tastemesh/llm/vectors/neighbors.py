"""Approximate nearest neighbor search by inner product, using multi-index hashing.

Each vector is quantized to a binary code, and vectors are stored in *pages* sorted by code.
A search first joins the query codes to the multi-index to get the positions within a Hamming
radius. Each query vector is then sent only to the pages with candidates, which are scored exactly.
The radius is calibrated by measuring recall against a brute-force search.
"""

import math
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    hypot,
    least,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tastemesh.llm.common.batches import Columns, derive, map_each_cell, map_slices
from tastemesh.llm.common.joins import (
    bounded_sample,
    broadcast_if_small,
    count_and_tile_groups,
    materialize_and_cleanup,
)
from tastemesh.llm.vectors.binary_codes import (
    CODE_BITS,
    BinaryQuantizer,
    codes_from_column,
    hamming_distance,
    codes_to_column,
)
from tastemesh.llm.vectors.matrices import as_matrix, is_valid_embedding
from tastemesh.llm.vectors.multi_index import MultiIndex
from tastemesh.plans.branches import union_all
from tastemesh.plans.lineage import tidy
from tastemesh.plans.ranking import range_partitioned_row_numbers

HIT_SCHEMA = "query_id long, vec_id long, score double, distance int"

# Small tables are split into one page per core, subject to this minimum page size.
MIN_PAGE_ROWS = 1024

# Queries with too few results are retried with 1.5 times the radius plus this many bits.
WIDENING_BITS = 8


@tidy
def nearest_neighbors(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id. A query never
    matches its own id, and gets fewer than ``k`` results only if no more vectors exist.

    Rows are ignored if their id or vector is null, or if the vector is zero or has null or
    non-finite components. Shorter vectors are zero-padded. Duplicate ids keep the lexicographically
    smallest vector. Other columns are dropped, and empty input produces empty output.
    """
    index = HashIndex.build(embeddings, k)
    encoded_queries = index.encode_queries(queries)
    radius = index.calibrate(encoded_queries, recall).radius
    return index.search(encoded_queries, radius).select(
        "query_id", "rank", "vec_id", "score"
    )


class RadiusCalibration(NamedTuple):
    """A Hamming radius and the recall it achieves on the sampled queries."""

    radius: int
    recall: float


@dataclass(frozen=True)
class HashIndex:
    """A materialized index that can be reused for top-``k`` searches at any radius.

    Attributes:
        entries: All valid vectors, with their ``code`` and 0-based ``position``.
        postings: The positions as indexed by ``tables``. Identical vectors tie, so only the
            first ``k + 1`` duplicates are indexed; the rest could never be returned.
        rows_per_page: The page size, which does not affect results.
    """

    k: int
    quantizer: BinaryQuantizer
    tables: MultiIndex
    entries: DataFrame
    postings: DataFrame
    rows_per_page: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int,
        max_training_rows: int = 10_000,
        max_page_rows: int = 8192,
        seed: int = 42,
    ) -> Self:
        """Fit the quantizer on a sample of at most ``max_training_rows``, then index all rows."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        vectors = materialize_and_cleanup(_clean_embeddings(embeddings))
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        n_vectors, width, max_norm = vectors.select(
            F.count("*"), F.max(size("embedding")), F.max(norm)
        ).first()
        sample = bounded_sample(vectors, max_training_rows, "vec_id").toArrow()[
            "embedding"
        ]
        quantizer = BinaryQuantizer.fit(
            as_matrix(sample.combine_chunks(), width or 1),
            min(max_norm or 1.0, sys.float_info.max),
            seed,
        )
        encoded = _encode_vectors(vectors, quantizer.vector_codes, quantizer.width)
        entries = materialize_and_cleanup(_assign_positions_by_code(encoded))
        tables = MultiIndex.for_size(n_vectors, 2 * max_page_rows)
        postings = materialize_and_cleanup(
            tables.postings(_limit_duplicates(entries, k + 1))
        )
        n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
        rows_per_page = min(
            max(math.ceil(n_vectors / n_cores), MIN_PAGE_ROWS), max_page_rows
        )
        return cls(
            k, quantizer, tables, entries.drop("digest"), postings, rows_per_page
        )

    def encode_queries(self, queries: DataFrame) -> DataFrame:
        """Clean and encode queries for ``calibrate``, ``search`` and ``candidates``."""
        return materialize_and_cleanup(
            _encode_vectors(
                _clean_embeddings(queries),
                self.quantizer.query_codes,
                self.quantizer.width,
            )
        )

    def calibrate(
        self, queries: DataFrame, recall: float, max_queries: int = 256
    ) -> RadiusCalibration:
        """Find the smallest radius that reaches ``recall`` for a query sample against all rows.

        A margin of two standard errors is required, as a query tends to miss many neighbors or none.
        The sample is shipped to the tasks that scan the entries, so no vectors are shuffled.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        sample = (
            bounded_sample(queries, max_queries, "vec_id").toArrow().combine_chunks()
        )
        radii, recalls = np.arange(CODE_BITS + 1), []
        for query_batch in filter(len, sample.to_batches()):
            hits = map_slices(
                self.entries, partial(_rank_all, self.k, query_batch), HIT_SCHEMA
            )
            ground_truth = (
                self._best(hits)
                .groupBy("query_id")
                .agg(collect_list("distance"))
                .collect()
            )
            recalls += [
                (distances <= radii[:, None]).mean(axis=1)
                for _, distances in ground_truth
            ]
        if not recalls:
            return RadiusCalibration(CODE_BITS, 1.0)
        means = np.mean(recalls, axis=0)
        std_errors = np.std(recalls, axis=0) / math.sqrt(len(recalls))
        radius = int(np.argmax(means - 2 * std_errors >= recall))
        return RadiusCalibration(radius, float(means[radius]))

    def search(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return the top ``k`` within the radius, widening it for queries with fewer results."""
        results = []
        while True:
            hits = materialize_and_cleanup(self._best_within(queries, radius))
            completed_ids = hits.where(col("rank") == self.k).select(
                col("query_id").alias("vec_id")
            )
            queries = materialize_and_cleanup(
                queries.join(completed_ids, "vec_id", "left_anti")
            )
            if radius >= CODE_BITS or queries.isEmpty():
                return union_all([*results, hits])
            results.append(
                hits.join(queries.selectExpr("vec_id query_id"), "query_id", "anti")
            )
            radius = min(radius + radius // 2 + WIDENING_BITS, CODE_BITS)

    def candidates(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return the ``slots`` within the radius for each query ``vec_id`` and ``page``."""
        probes = queries.withColumnRenamed("vec_id", "id")
        matches = self.tables.within_radius(
            self.postings, probes, radius, self.rows_per_page
        )
        slots = flatten(collect_list("slots")).alias("slots")
        return matches.groupBy(col("id").alias("vec_id"), "page").agg(slots)

    def _best_within(self, queries: DataFrame, radius: int) -> DataFrame:
        probes = materialize_and_cleanup(self.candidates(queries, radius)).join(
            broadcast_if_small(queries), "vec_id"
        )
        paged_entries = self.entries.withColumn(
            "page", expr(f"position div {self.rows_per_page}")
        )
        cells = count_and_tile_groups(
            probes, paged_entries, "page", ["vec_id"], self.rows_per_page
        )
        return self._best(map_each_cell(cells, partial(_rank_page, self.k), HIT_SCHEMA))

    def _best(self, hits: DataFrame) -> DataFrame:
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = hits.withColumn("rank", row_number().over(score_window))
        return ranked.where(col("rank") <= self.k)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.select(col("vec_id").cast("long"), "embedding").where(
        is_valid_embedding()
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _encode_vectors(
    vectors: DataFrame, encode: Callable[[np.ndarray], np.ndarray], width: int
) -> DataFrame:
    return derive(
        vectors,
        "embedding",
        lambda embeddings: {
            "code": codes_to_column(encode(as_matrix(embeddings, width)))
        },
        "code array<long>",
        keep_source=True,
    )


def _assign_positions_by_code(encoded: DataFrame) -> DataFrame:
    """Assign positions in code order. Duplicates share a ``digest`` and are adjacent, in id order."""
    with_digest = encoded.withColumn("digest", xxhash64("embedding"))
    numbered = range_partitioned_row_numbers(
        with_digest, [], ["code", "digest", "vec_id"], "position"
    )
    return numbered.withColumn("position", col("position").cast("long") - 1)


def _limit_duplicates(entries: DataFrame, limit: int) -> DataFrame:
    """Return the position (as ``id``) and ``code`` of the first ``limit`` copies of each vector."""
    start = F.min("position")
    count = least(F.count("*"), lit(limit))
    position_ranges = entries.groupBy("code", "digest").agg(
        sequence(start, start + count - 1).alias("id")
    )
    return position_ranges.withColumn("id", explode("id"))


def _rank_all(k: int, queries: pa.RecordBatch, entries: pa.RecordBatch) -> Columns:
    return _rank_candidates(k, queries, entries, repeat(np.arange(len(entries))))


def _rank_page(k: int, cell: pa.RecordBatch) -> Columns:
    """Rank a cell, which holds one whole page and a subset of the queries with candidates in it."""
    queries = cell.filter(cell["is_probe"])
    page = cell.filter(pc.invert(cell["is_probe"])).sort_by("position")
    return _rank_candidates(
        k, queries, page, queries["slots"].to_numpy(zero_copy_only=False)
    )


def _rank_candidates(
    k: int,
    queries: pa.RecordBatch,
    entries: pa.RecordBatch,
    candidates: Iterable[np.ndarray],
) -> Columns:
    """Return each query's top ``k`` candidates. Candidates are row indices into ``entries``."""
    query_ids, entry_ids = (batch["vec_id"].to_numpy() for batch in (queries, entries))
    vectors = as_matrix(entries["embedding"])
    query_vectors = as_matrix(queries["embedding"], vectors.shape[1])[
        :, : vectors.shape[1]
    ]

    hits = np.full((len(queries), min(k, len(entries))), -1)
    scores = np.zeros(hits.shape)
    for i, indices in zip(range(len(queries)), candidates):
        indices = indices[entry_ids[indices] != query_ids[i]]
        # Unlike matmul, einsum gives identical vectors the same score regardless of row position.
        products = np.einsum("ij,j->i", vectors.take(indices, axis=0), query_vectors[i])
        top_k = _top_k_indices(products, entry_ids[indices], k)
        hits[i, : len(top_k)], scores[i, : len(top_k)] = indices[top_k], products[top_k]
    query_idx = np.nonzero(hits >= 0)[0]
    entry_idx = hits[hits >= 0]
    codes = (
        codes_from_column(queries["code"])[query_idx],
        codes_from_column(entries["code"])[entry_idx],
    )
    return {
        "query_id": query_ids[query_idx],
        "vec_id": entry_ids[entry_idx],
        "score": scores[hits >= 0],
        "distance": hamming_distance(*codes),
    }


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest scores, breaking ties by smaller id."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(~(scores < cutoff))
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
