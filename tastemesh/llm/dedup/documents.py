"""Near-duplicate document detection using MinHash LSH with exact Jaccard verification.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each member of an LSH bucket is compared only with the member with the smallest id. The
   resulting star graphs have fewer edges than the buckets have members, and they connect nearly
   every group.
3. A star misses similar members that both differ from its center. In buckets that still span
   several groups, members of different groups are therefore compared too, filtered by sketch first.
4. Pages generated from one template create hot buckets, and sketches cannot distinguish them from
   near duplicates. In these buckets, the shingles unique to each page are counted first. The count
   bounds its overlap with any other page, so the positional filter prunes such pages before pairs
   are generated.
5. The remaining candidate pairs in hot buckets are not materialized either. They only connect
   documents into candidate components (the ``tangle`` column). Each component's full shingle sets
   are compared in cells, which emit at most one edge per group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    struct,
)

from tastemesh.llm.common.batches import (
    Columns,
    to_numpy_arrays,
    derive,
    map_cells,
    map_each_cell,
)
from tastemesh.llm.common.groups import LINK_SCHEMA, spanning_links
from tastemesh.llm.common.joins import (
    prefilter_by_keys,
    materialize_and_cleanup,
    tiles,
    anti_join,
)
from tastemesh.llm.common.ragged import RaggedArray, run_starts
from tastemesh.llm.common.tables import select_texts
from tastemesh.llm.common.words import shingles, split_words
from tastemesh.llm.dedup.filters import (
    DIGEST,
    SUMMARY_SCHEMA,
    SetSummaries,
    JaccardThreshold,
    summarize_sets,
)
from tastemesh.llm.dedup.one_permutation import Banding
from tastemesh.llm.dedup.overlaps import overlap_matrix
from tastemesh.plans.components import connected_components
from tastemesh.plans.lineage import tidy
from tastemesh.plans.sizing import is_small
from tastemesh.plans.skew import join_stored

SKETCH_BITS_PER_SHINGLE = 2
MAX_SKETCH_WORDS = 256

# A bucket is hot if more than this many members are outside its largest group.
MAX_ROOMY_PROBES = 32

# When sizing cells of full shingle sets, a document gets one unit of weight per this many shingles.
SHINGLES_PER_SEAT = 256

SPOKE = ["center AS id_a", "doc_id AS id_b"]


@tidy
def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
    documents_per_cell: int = 2048,
) -> DataFrame:
    """Group documents into connected components, with an edge wherever two word shingle sets
    have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``kept`` (whether ``doc_id`` equals ``component_id``). Words are split on ASCII
    whitespace, and A-Z are lowercased. Every edge is verified on the full sets of 64-bit shingle
    hashes, and no similar pair that shares a bucket is missed. ``documents_per_cell`` does not
    affect the result.

    A text with fewer than ``shingle_words`` words produces one shingle. Null or blank texts
    produce none, match nothing and are kept. Rows with a null id also match nothing and are kept,
    with a null ``component_id``. Rows that share an id form one node with the edges of all their
    texts. Texts may have any length. Other columns are dropped, and empty input gives an empty
    result.
    """
    texts = select_texts(documents)
    signatures = materialize_and_cleanup(
        derive(
            texts,
            "text",
            partial(_compute_signatures, shingle_words, banding),
            f"{SUMMARY_SCHEMA}, buckets array<long>",
        )
    )
    search = _NearDuplicateSearch(
        texts, shingle_words, JaccardThreshold.of(threshold), documents_per_cell
    )
    groups = search.groups(signatures.where("doc_id IS NOT NULL AND size > 0"))
    return _with_groups(signatures.select("doc_id", "size"), groups).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        col("root").alias("component_id"),
        col("root").eqNullSafe(col("doc_id")).alias("kept"),
    )


@tidy
def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns."""
    groups = near_duplicates(documents, shingle_words, threshold)
    return anti_join(documents, groups.where("NOT kept").select("doc_id"))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    texts: DataFrame
    shingle_words: int
    threshold: JaccardThreshold
    documents_per_cell: int

    def groups(self, signatures: DataFrame) -> DataFrame:
        """Return ``(id, root)`` for each document that is not the root of its group."""
        exact_duplicates = _build_star_edges(
            signatures.select("doc_id", *DIGEST), *DIGEST
        ).where("doc_id != center")
        distinct_docs = anti_join(
            signatures, exact_duplicates.select("doc_id", *DIGEST)
        )
        members = _build_star_edges(
            distinct_docs.select("doc_id", explode("buckets").alias("bucket")), "bucket"
        )
        sets = materialize_and_cleanup(
            derive(
                prefilter_by_keys(self.texts, members.select("doc_id")),
                "text",
                partial(_list_shingles, self.shingle_words),
                "shingles array<long>",
            )
        )
        star_edges = materialize_and_cleanup(
            members.where("doc_id != center").selectExpr(*SPOKE).distinct()
        )
        edges = exact_duplicates.selectExpr(*SPOKE).union(
            self._confirmed(star_edges, sets)
        )
        groups = connected_components(edges)

        entries = _filter_multi_group_buckets(
            materialize_and_cleanup(_with_groups(members.drop("center"), groups)),
            signatures,
        )
        is_hot_bucket = col("n_probes") > MAX_ROOMY_PROBES
        regular_entries = entries.where(~is_hot_bucket)
        hot_entries = entries.where(is_hot_bucket)
        cells = self._cells(regular_entries.withColumn("n_private", lit(0)), "bucket")
        candidate_pairs = map_cells(
            cells, partial(_list_candidates, self.threshold), LINK_SCHEMA
        )
        cross_group_edges = self._confirmed(
            materialize_and_cleanup(candidate_pairs.subtract(star_edges)), sets
        )
        if not hot_entries.isEmpty():
            cross_group_edges = cross_group_edges.union(
                self._crowded_bridges(hot_entries, groups, sets)
            )
        if cross_group_edges.isEmpty():
            return groups
        return connected_components(cross_group_edges.union(groups))

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        n_shared = F.size(array_intersect("set_a", "set_b")).cast("long")
        size_sum = F.size("set_a").cast("long") + F.size("set_b")
        return materialize_and_cleanup(
            join_stored(pairs, sets.toDF("id_a", "set_a"), ["id_a"])
            .transform(join_stored, sets.toDF("id_b", "set_b"), ["id_b"])
            .where(self.threshold.is_reached(n_shared, size_sum))
            .select("id_a", "id_b")
        )

    def _crowded_bridges(
        self, hot_entries: DataFrame, groups: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Return a reduced set of verified edges that preserves connectivity in hot buckets."""
        cells = self._cells(self._within_reach(hot_entries, sets), "bucket")
        candidate_edges = materialize_and_cleanup(
            map_cells(cells, partial(_link_candidates, self.threshold), LINK_SCHEMA)
        )
        if candidate_edges.isEmpty():
            return candidate_edges
        endpoints = explode(array("id", "root")).alias("doc_id")
        components = connected_components(candidate_edges).select(
            endpoints, col("root").alias("tangle")
        )
        components = materialize_and_cleanup(
            _with_groups(components.distinct(), groups)
        )
        component_sets = materialize_and_cleanup(
            join_stored(sets, components, ["doc_id"])
        )
        weight = ceil(F.size("shingles") / SHINGLES_PER_SEAT)
        members = _filter_multi_group_keys(
            component_sets, "tangle", least(weight, lit(self.documents_per_cell))
        )
        cells = self._cells(members, "tangle")
        return materialize_and_cleanup(
            map_each_cell(
                cells, partial(_link_verified_groups, self.threshold), LINK_SCHEMA
            )
        )

    def _within_reach(self, entries: DataFrame, sets: DataFrame) -> DataFrame:
        """Add ``n_private`` and prune entries that cannot match even their bucket's smallest set."""
        min_sizes = materialize_and_cleanup(
            entries.groupBy("bucket").agg(F.min("size").alias("smallest"))
        )
        entry_sets = join_stored(
            sets,
            materialize_and_cleanup(entries.select("doc_id").distinct()),
            ["doc_id"],
        )
        entries_with_counts = join_stored(
            entries, _count_unique_shingles(entry_sets), ["doc_id"]
        )
        size = col("size").cast("long")
        can_match = self.threshold.is_reached(
            size - col("n_private"), size + col("smallest")
        )
        return (
            join_stored(entries_with_counts, min_sizes, ["bucket"])
            .where(can_match)
            .drop("smallest")
        )

    def _cells(self, members: DataFrame, key: str) -> DataFrame:
        """Assign members to cells, using those outside each key's ``largest`` group as probes."""
        probes = members.where("root != largest")
        return tiles(probes, members, key, ["doc_id"], self.documents_per_cell).drop(
            "largest"
        )


def _filter_multi_group_keys(members: DataFrame, key: str, weight: Column) -> DataFrame:
    """Keep members whose key spans several groups, adding its ``largest`` group and weighted sizes."""
    multi_group_keys = materialize_and_cleanup(
        members.groupBy(key, "root")
        .agg(F.sum(weight).alias("count"))
        .groupBy(key)
        .agg(
            max_by("root", struct("count", "root")).alias("largest"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_probes"),
        )
        .where("n_probes > 0")
    )
    return join_stored(members, multi_group_keys, [key])


def _filter_multi_group_buckets(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Keep members of buckets that span several groups, adding their ``size`` and ``sketch``."""
    entries = _filter_multi_group_keys(members, "bucket", lit(1))
    summaries = prefilter_by_keys(
        signatures.select("doc_id", "size", "sketch"), entries.select("doc_id")
    )
    return materialize_and_cleanup(
        join_stored(entries, materialize_and_cleanup(summaries), ["doc_id"])
    )


def _count_unique_shingles(sets: DataFrame) -> DataFrame:
    """Count each document's shingles found in no other row as ``n_private`` (0 for duplicate ids)."""
    unique_shingles = (
        sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_sets"))
        .where("n_sets = 1")
    )
    tagged_ids = sets.selectExpr("doc_id", "true is_set").union(
        unique_shingles.selectExpr("doc_id", "false")
    )
    n_private = expr("if(count_if(is_set) = 1, count_if(NOT is_set), 0) AS n_private")
    return materialize_and_cleanup(tagged_ids.groupBy("doc_id").agg(n_private))


def _build_star_edges(rows: DataFrame, *key: str) -> DataFrame:
    """Keep rows that share a key with another document, adding the smallest id as ``center``."""
    centers = materialize_and_cleanup(
        rows.groupBy(*key)
        .agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("last"))
        .where("center < last")
        .drop("last")
    )
    if not is_small(centers):
        rows = materialize_and_cleanup(prefilter_by_keys(rows, centers.select(*key)))
    return materialize_and_cleanup(join_stored(rows, centers, list(key)))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = join_stored(
        rows, groups.withColumnRenamed("id", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("root", coalesce("root", "doc_id"))


def _shingle_sets(shingle_words: int, texts: pa.Array) -> RaggedArray:
    hashes = shingles(split_words(RaggedArray.of_binary(texts)).hashes, shingle_words)
    for row in hashes:
        row.sort()
    return hashes.where(run_starts(hashes.values, hashes.rows))


def _compute_signatures(
    shingle_words: int, banding: Banding, texts: pa.Array
) -> Columns:
    sets = _shingle_sets(shingle_words, texts)
    summary = summarize_sets(sets, SKETCH_BITS_PER_SHINGLE, MAX_SKETCH_WORDS)
    return {**summary, "buckets": banding.buckets(sets).to_lists()}


def _list_shingles(shingle_words: int, texts: pa.Array) -> Columns:
    sets = _shingle_sets(shingle_words, texts)
    return {
        "shingles": RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()
    }


def _candidates(
    threshold: JaccardThreshold, rows: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the probe-member index pairs from different groups that pass the sketch filter."""
    roots, is_probe, n_private = to_numpy_arrays(rows, "root", "is_probe", "n_private")
    candidates = SetSummaries.of(rows, threshold, position=n_private).candidates(
        is_probe, ~is_probe, lambda probe, member: roots[probe] != roots[member]
    )
    return ((probe, member) for probe, member, _ in candidates)


def _list_candidates(
    threshold: JaccardThreshold, rows: pa.RecordBatch
) -> Iterator[Columns]:
    (ids,) = to_numpy_arrays(rows, "doc_id")
    for probe, member in _candidates(threshold, rows):
        endpoints = ids[probe], ids[member]
        yield {"id_a": np.minimum(*endpoints), "id_b": np.maximum(*endpoints)}


def _link_candidates(
    threshold: JaccardThreshold, rows: pa.RecordBatch
) -> Iterator[Columns]:
    yield spanning_links(*to_numpy_arrays(rows, "doc_id"), _candidates(threshold, rows))


def _link_verified_groups(threshold: JaccardThreshold, cell: pa.RecordBatch) -> Columns:
    """Return edges between group roots, verified on the full shingle sets of one cell."""
    roots, is_probe = to_numpy_arrays(cell, "root", "is_probe")
    sets = RaggedArray.of_lists(cell["shingles"])
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    n_shared = overlap_matrix(sets.take(probes), sets.take(members)).astype(np.int64)
    size_sum = sets.lengths[probes, None] + sets.lengths[members]
    probe, member = np.nonzero(threshold.is_reached(n_shared, size_sum))
    return spanning_links(roots, [(probes[probe], members[member])])
