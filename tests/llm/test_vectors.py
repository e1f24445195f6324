from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastemesh.llm import queries
from tastemesh.llm.vectors.binary_codes import CODE_BITS
from tastemesh.llm.vectors.collisions import CollisionTest
from tastemesh.llm.vectors.duplicates import embedding_duplicates
from tastemesh.llm.vectors.matrices import normalize_rows
from tastemesh.llm.vectors.multi_index import MultiIndex
from tastemesh.llm.vectors.neighbors import HashIndex, nearest_neighbors
from tests.llm.corpus import connected_components, make_df
from tests.support import (
    assert_same_rows,
    collect_by_key,
    count_plan_rows,
    collect_rows,
)

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_clustered_vectors(seed, n_vectors, noise_std):
    """Generate vectors of varying norm around a few centers, with many exact duplicates."""
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((8, 24))[rng.integers(0, 8, n_vectors)]
    vectors = rng.normal(centers, noise_std) * rng.uniform(1, 3, (n_vectors, 1))
    vectors[::9] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


def reference_vector_dedup(ids, vectors, labels):
    unit_vectors = normalize_rows(vectors)
    labels = np.array(labels)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = connected_components(
        ids, ((ids[left], ids[right]) for left, right in np.argwhere(adjacency))
    )
    return {
        vec_id: (degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    }


def compute_recall(result_df, vectors, query_ids, k):
    """Check each query's scores and ranking, then return recall@k against brute-force search."""
    hits_by_query_rank = collect_by_key(result_df)
    n_true_positives = 0
    assert set(hits_by_query_rank) == {
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    }
    for query_id in query_ids:
        scores = {
            vec_id: (vector * vectors[query_id]).sum()
            for vec_id, vector in vectors.items()
        }
        del scores[query_id]
        hits = [hits_by_query_rank[query_id, rank] for rank in range(1, k + 1)]
        assert hits == sorted(hits, key=lambda hit: (-hit[1], hit[0]))
        assert dict(hits) == pytest.approx(
            {vec_id: scores[vec_id] for vec_id, _ in hits}, 1e-12
        )
        n_true_positives += len(
            dict(hits).keys()
            & sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        )
    return n_true_positives / (k * len(query_ids))


@pytest.mark.parametrize(
    ("session", "vectors_per_block"), [("spark", 8192), ("strained", 70)]
)
def test_duplicates_match_brute_force(request, session, vectors_per_block):
    vectors = generate_clustered_vectors(1, 600, 0.35)
    ids = list(range(900, 300, -1))
    labels = [0, 0, 1] * 200
    singletons = [(vector, 0) for vector in INVALID_VECTORS * 2] + [
        (vectors[0].tolist(), None)
    ] * 2
    rows = [
        *zip(ids, vectors.tolist(), labels),
        *((n, *row) for n, row in enumerate(singletons)),
    ]
    embeddings_df = make_df(request.getfixturevalue(session), rows, SCHEMA)
    expected = reference_vector_dedup(ids, vectors, labels)
    expected |= {vec_id: (0, vec_id, True) for vec_id in range(len(singletons))}
    result_df = embedding_duplicates(embeddings_df, vectors_per_block=vectors_per_block)
    assert collect_by_key(result_df, 1) == expected


def test_collision_threshold_is_calibrated_to_target_recall():
    rng, cosine = np.random.default_rng(2), 0.9301
    left, orthogonal = (
        normalize_rows(rng.standard_normal((3000, 256))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = cosine * left + np.sqrt(1 - cosine**2) * orthogonal

    def measure_recall(collision_test):
        return sum(
            len(matches) for matches, _ in collision_test.links(left, right)
        ) / len(left)

    assert 0.78 < measure_recall(CollisionTest(recall=0.8)) < 0.95
    assert measure_recall(CollisionTest()) == 1


def test_dedup_handles_duplicate_rows_and_ragged_vectors(spark):
    rows = [
        (None, [1.0], 0),
        (1, [1.0], 0),
        (1, [1.0], 0),
        (2, [3e38, 0.0], 0),
        (3, [0.0, 1.0], 0),
    ]
    assert Counter(
        collect_rows(embedding_duplicates(make_df(spark, rows, SCHEMA)))
    ) == {
        (None, 0, None, True): 1,
        (1, 2, 1, True): 2,
        (2, 2, 1, False): 1,
        (3, 0, 3, True): 1,
    }


def make_embeddings_df(spark, vectors):
    return make_df(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        SCHEMA,
    )


@pytest.mark.parametrize(
    ("radius", "width", "shard_bits"),
    [
        (0, 32, 9),
        (1, 8, 8),
        (7, 16, 5),
        (20, 32, 6),
        (29, 16, 0),
        (55, 8, 2),
        (CODE_BITS, 16, 1),
    ],
)
def test_probing_finds_each_code_within_hamming_radius_once(
    spark, radius, width, shard_bits
):
    rng = np.random.default_rng(radius)
    bits = rng.random((600, CODE_BITS)) < rng.random((600, 1)) ** 2
    bits ^= rng.random(CODE_BITS) < 0.5
    packed_codes = np.packbits(bits, axis=1).view(np.int64).tolist()
    codes_df = make_df(
        spark, list(enumerate(packed_codes)), "id long, code array<long>"
    )
    index = MultiIndex(width, shard_bits, rows_per_cell=40)
    matches_df = index.within_radius(
        index.postings(codes_df), codes_df.where("id < 60"), radius, 50
    )
    pairs = [
        [query_id, 50 * page + slot]
        for query_id, page, slots in matches_df.collect()
        for slot in slots
    ]
    assert (
        sorted(pairs)
        == np.argwhere((bits[:60, None] != bits).sum(axis=2) <= radius).tolist()
    )


def test_inner_product_neighbors_are_independent_of_page_size(spark, strained):
    vectors = generate_clustered_vectors(3, 1500, 1.0)

    def search(session, max_page_rows):
        embeddings_df = make_embeddings_df(session, vectors)
        index = HashIndex.build(embeddings_df, 10, 500, max_page_rows)
        encoded_queries_df = index.encode_queries(
            embeddings_df.where("vec_id % 10 = 0")
        )
        calibration = index.calibrate(encoded_queries_df, 0.95, max_queries=60)
        assert calibration.recall >= 0.95 and calibration.radius < CODE_BITS / 2
        return index.search(encoded_queries_df, calibration.radius).select(
            "query_id", "rank", "vec_id", "score"
        )

    result_df = search(spark, 8192)
    assert (
        compute_recall(result_df, dict(enumerate(vectors)), range(0, 1500, 10), 10)
        >= 0.9
    )
    assert collect_by_key(search(strained, 100)) == collect_by_key(result_df)


def test_caps_postings_for_duplicate_vectors_and_expands_small_radius(spark):
    vectors = np.float32([[9, 9]] * 500 + [[1, 0], [0, 1], [-1, -2]])
    index = HashIndex.build(make_embeddings_df(spark, vectors), 3)
    assert index.postings.count() == (4 + 3) * index.tables.n_tables
    encoded_queries_df = index.encode_queries(
        make_embeddings_df(spark, vectors).where("vec_id IN (1, 400, 502)")
    )
    result_df = index.search(encoded_queries_df, 56).select(
        "query_id", "rank", "vec_id", "score"
    )
    assert compute_recall(result_df, dict(enumerate(vectors)), [1, 400, 502], 3) == 1


def test_shuffle_scales_about_linearly_for_clustered_vectors_at_fixed_radius(spark):
    def count_shuffled_rows(n_clusters):
        rng = np.random.default_rng(n_clusters)
        centers = normalize_rows(rng.standard_normal((n_clusters, 64))).repeat(
            40, axis=0
        )
        embeddings_df = make_embeddings_df(
            spark, normalize_rows(rng.normal(centers, 0.01))
        )
        index = HashIndex.build(embeddings_df, 10, max_page_rows=64)
        encoded_queries_df = index.encode_queries(
            embeddings_df.where("vec_id % 20 = 0")
        )
        row_counts = count_plan_rows(index.candidates(encoded_queries_df, radius=5))
        assert row_counts["result"] < 3 * encoded_queries_df.count()
        return row_counts["shuffled"]

    assert count_shuffled_rows(400) < 5 * count_shuffled_rows(100)


def test_neighbors_handle_duplicate_ragged_and_invalid_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [9.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
    ]
    rows += [(1, [-1.0, 0.0, 4.0]), *enumerate(INVALID_VECTORS, start=20)]
    embeddings_df = make_df(spark, [(*row, None) for row in rows], SCHEMA)
    result_df = nearest_neighbors(embeddings_df, embeddings_df.where("vec_id % 20 = 0"))
    assert_same_rows(
        collect_rows(result_df), [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    )


def test_empty_tables(spark):
    empty_df = make_df(spark, [], SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0, 2.0], 0)], SCHEMA)
    assert embedding_duplicates(empty_df).count() == 0
    assert (
        nearest_neighbors(empty_df, single_row_df).count()
        == nearest_neighbors(single_row_df, empty_df).count()
        == 0
    )


def test_queries_against_brute_force(spark, larger_dir):
    table = pq.read_table(f"{larger_dir}/embeddings.parquet").to_pydict()
    ids = table["vec_id"]
    vectors = np.array(table["embedding"])
    duplicates_df = queries.near_duplicate_embeddings(spark, larger_dir)
    assert collect_by_key(duplicates_df, 1) == reference_vector_dedup(
        ids, vectors, table["label"]
    )
    neighbors_df = queries.embedding_neighbors(spark, larger_dir)
    query_ids = [vec_id for vec_id in ids if vec_id % 20 == 0]
    assert compute_recall(neighbors_df, dict(zip(ids, vectors)), query_ids, 20) >= 0.9


def test_duplicates_query_finds_injected_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(9)
    vectors = np.tile(rng.normal(size=(100, 32)), (3, 1)) + rng.normal(
        0, 0.08, (300, 32)
    )
    ids = list(range(300))
    labels = [vec_id % 2 for vec_id in range(300)]
    embeddings_df = make_df(spark, list(zip(ids, vectors.tolist(), labels)), SCHEMA)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    duplicates_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert collect_by_key(duplicates_df, 1) == {
        vec_id: (2, vec_id % 100, vec_id < 100) for vec_id in ids
    }
