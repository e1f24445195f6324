"""Near-duplicate clustering of embeddings by collision counting on one-dimensional projections.

Identical vectors are deduplicated before the search. Each label's distinct vectors are
hash-partitioned into blocks, and each pair of blocks is compared in one cell. A cell emits a link
count and a local component per vector instead of the matching pairs, so large clusters of
near-duplicates do not cause a row explosion.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tastemesh.llm.common.batches import Columns, to_numpy_arrays, map_each_cell
from tastemesh.llm.common.groups import union_groups
from tastemesh.llm.common.joins import materialize_and_cleanup
from tastemesh.llm.vectors.collisions import CollisionTest
from tastemesh.llm.vectors.matrices import as_matrix, is_valid_embedding, normalize_rows
from tastemesh.plans.components import connected_components
from tastemesh.plans.lineage import tidy
from tastemesh.plans.skew import explode_salts, join_stored, hash_salt

# A 128-bit hash of the label and vector, used as a join key. Null for rows that cannot be linked.
DIGEST_COLUMNS = ["digest_a", "digest_b"]

DUPLICATE_LINK_SCHEMA = (
    "digest_a long, digest_b long, n_links long, id_a long, id_b long"
)


@tidy
def embedding_duplicates(
    embeddings: DataFrame,
    test: CollisionTest = CollisionTest(),
    vectors_per_block: int = 8192,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity meets the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other directly linked
    rows), ``component_id`` (the smallest ID in the connected component) and ``kept`` (whether that
    is the row's own ID). Similarity is verified in double precision, so there are no false
    positives, and each true link is found with probability at least ``test.recall``.
    ``vectors_per_block`` does not affect the result. Runtime is quadratic in the number of distinct
    vectors per label, so use cluster IDs as labels for very large inputs.

    A row is never linked if its ID, label or vector is null, or if the vector is all zeros or has
    null or non-finite components. Shorter vectors are zero-padded. Duplicate rows are linked to
    each other. Different vectors with the same ID are linked separately, but may merge two
    components. Other columns are dropped. Empty input produces empty output.
    """
    is_linkable = is_valid_embedding() & isnotnull("label")
    hashes = {
        name: xxhash64(lit(name), "label", "embedding") for name in DIGEST_COLUMNS
    }
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumns(
        {name: when(is_linkable, value) for name, value in hashes.items()}
    )
    distinct_df = materialize_and_cleanup(
        rows.where("digest_a IS NOT NULL")
        .groupBy(*DIGEST_COLUMNS, "label", "embedding")
        .agg(F.min("vec_id").alias("id"), count("*").alias("n_copies"))
    )
    cells_df = _replicate_to_block_pairs(distinct_df, vectors_per_block)
    links_df = materialize_and_cleanup(
        map_each_cell(
            cells_df, partial(_find_duplicates_in_cell, test), DUPLICATE_LINK_SCHEMA
        )
    )
    components_df = materialize_and_cleanup(
        distinct_df.select(*DIGEST_COLUMNS, "id", "n_copies")
        .join(
            links_df.groupBy(*DIGEST_COLUMNS).agg(F.sum("n_links").alias("n_others")),
            DIGEST_COLUMNS,
            "left",
        )
        .withColumn("n_links", expr("n_copies - 1 + coalesce(n_others, 0)"))
        .where("n_links > 0")
        .join(connected_components(links_df.select("id_a", "id_b")), "id", "left")
        .select(*DIGEST_COLUMNS, "n_links", coalesce("root", "id").alias("root"))
    )
    ids_df = materialize_and_cleanup(rows.select("vec_id", *DIGEST_COLUMNS))
    return join_stored(ids_df, components_df, DIGEST_COLUMNS, "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


def _replicate_to_block_pairs(
    distinct_df: DataFrame, vectors_per_block: int
) -> DataFrame:
    """Replicate each vector to every cell that pairs its block with a block of the same label."""
    n_blocks = ceil(count("*") / vectors_per_block).alias("n_blocks")
    block_counts_df = materialize_and_cleanup(
        distinct_df.groupBy("label").agg(n_blocks)
    )
    return (
        join_stored(distinct_df, block_counts_df, ["label"])
        .withColumn("block", hash_salt(col("n_blocks"), *DIGEST_COLUMNS))
        .withColumn("other", explode_salts(col("n_blocks")))
        .withColumn(
            "cell", expr("xxhash64(label, least(block, other), greatest(block, other))")
        )
        .drop("label", "n_blocks")
    )


def _find_duplicates_in_cell(test: CollisionTest, rows: pa.RecordBatch) -> Columns:
    rows = rows.sort_by("id")
    ids, n_copies, block, other_block = to_numpy_arrays(
        rows, "id", "n_copies", "block", "other"
    )
    vectors = normalize_rows(as_matrix(rows["embedding"]))
    left = np.flatnonzero(block <= other_block)
    right = np.flatnonzero(block >= other_block)
    is_self_join = block[0] == other_block[0]

    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for query_idx, match_idx in test.links(
        vectors[left], None if is_self_join else vectors[right]
    ):
        query_idx = left[query_idx]
        match_idx = right[match_idx]
        np.add.at(n_links, query_idx, n_copies[match_idx])
        np.add.at(n_links, match_idx, n_copies[query_idx])
        roots = union_groups(roots, query_idx, match_idx)
    linked_idx = np.flatnonzero(n_links)
    return {
        **{name: rows[name].take(linked_idx) for name in DIGEST_COLUMNS},
        "n_links": n_links[linked_idx],
        "id_a": ids[roots[linked_idx]],
        "id_b": ids[linked_idx],
    }
