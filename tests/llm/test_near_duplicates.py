import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from tastemesh.llm import queries
from tastemesh.llm.common import batches, joins
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.words import shingles, split_words
from tastemesh.llm.dedup import documents as near_dedup
from tastemesh.llm.dedup import overlaps
from tastemesh.llm.dedup.documents import (
    _NearDuplicateSearch,
    drop_near_duplicates,
    near_duplicates,
)
from tastemesh.llm.dedup.one_permutation import Banding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    are_similar,
    connected_components,
    documents,
    generate_words,
    words_of,
)
from tests.support import assert_matches_sql, collect_by_key, collect_rows
from tests.test_hard_inputs import record_calls


def shingle_set(text, width):
    words = words_of(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_near_duplicates(rows, width, is_candidate=lambda left, right: True):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    edges = (
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if is_candidate(left, right)
        and are_similar(shingle_sets[left], shingle_sets[right], 0.8)
    )
    roots = connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def generate_near_duplicate_chains(seed):
    """Generate chains of mutated copies, with many pairs close to the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_words(rng, size) for size in (2, 5, 30, 60, 60, 100, 200, 5000)]
    for _ in range(170):
        source = rng.choice(texts)
        texts.append(mutate_words(rng, source, rng.randrange(3 + len(source) // 40)))
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-1000, 2**40), len(texts)), texts))


def test_matches_brute_force(spark):
    rows = generate_near_duplicate_chains(1)
    assert collect_by_key(
        near_duplicates(documents(spark, rows)), 1
    ) == reference_near_duplicates(rows, 5)


def test_star_edges_do_not_miss_pairs_within_a_bucket(strained):
    rows = generate_near_duplicate_chains(2)
    banding = Banding(bands=1, rows_per_band=1)
    texts = RaggedArray.of_bytes([(text or "").encode() for _, text in rows])
    buckets = dict(
        zip(dict(rows), banding.buckets(shingles(split_words(texts).hashes, 4)).values)
    )
    result_df = near_duplicates(
        documents(strained, rows), 4, banding=banding, documents_per_cell=8
    )
    assert collect_by_key(result_df, 1) == reference_near_duplicates(
        rows, 4, lambda a, b: buckets[a] == buckets[b]
    )


def test_templated_pages_produce_few_candidate_pairs(spark, monkeypatch):
    def make_page(page_id, n_unique=26):
        unique_words = (f"p{page_id}w{i}" for i in range(n_unique))
        return " ".join([*(f"common{i}" for i in range(200)), *unique_words])

    pair_counts = record_calls(
        monkeypatch, _NearDuplicateSearch, "_confirmed", lambda *args: args[2].count()
    )
    rows = [(page_id, make_page(page_id)) for page_id in range(1000)] + [
        (1000, make_page(700, 27))
    ]
    components = collect_by_key(
        near_duplicates(documents(spark, rows), 4).select("doc_id", "component_id"), 1
    )
    assert components == {doc_id: doc_id for doc_id in range(1000)} | {1000: 700}
    assert pair_counts[1] < 3 * len(rows)


def test_cell_output_is_linear_when_non_template_words_recur(spark, monkeypatch):
    def make_page(page_id):
        body_words = (f"p{page_id // 2}w{i}" for i in range(26 + page_id % 2))
        return " ".join([*(f"common{i}" for i in range(200)), *body_words])

    def count_emitted_rows(n_pages):
        row_counts = []
        with monkeypatch.context() as patch:
            for name in ("map_cells", "map_each_cell"):
                patch.setattr(
                    near_dedup,
                    name,
                    partial(mapper_spy, getattr(batches, name), row_counts),
                )
            result_df = near_duplicates(
                documents(spark, [(n, make_page(n)) for n in range(n_pages)]), 4
            )
        components = collect_by_key(result_df.select("doc_id", "component_id"), 1)
        assert components == {
            page_id: page_id - page_id % 2 for page_id in range(n_pages)
        }
        return sum(row_counts)

    def mapper_spy(mapper, row_counts, *args):
        mapped_df = joins.materialize_and_cleanup(mapper(*args))
        row_counts.append(mapped_df.count())
        return mapped_df

    assert count_emitted_rows(500) < 10 * 500 and count_emitted_rows(1000) < 10 * 1000


@pytest.mark.parametrize(("n_left", "n_right"), [(0, 3), (3, 0), (1, 1), (70, 90)])
def test_overlap_matrix_counts_common_and_rare_elements(monkeypatch, n_left, n_right):
    monkeypatch.setattr(overlaps, "ENTRIES_PER_STEP", 500)
    rng = random.Random(n_left)
    sides = [
        [
            {int(5000 ** rng.random()) - 9 for _ in range(rng.randrange(80))}
            for _ in range(n_sets)
        ]
        for n_sets in (n_left, n_right)
    ]
    arrays = (
        [np.array([*elements], np.int64).tobytes() for elements in side]
        for side in sides
    )
    actual = overlaps.overlap_matrix(
        *(RaggedArray.of_bytes(side, np.int64) for side in arrays)
    )
    assert actual.tolist() == [
        [len(left & right) for right in sides[1]] for left in sides[0]
    ]


def test_materialized_documents_are_selected_by_position_with_saturated_bitmap(
    strained, monkeypatch
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    rows = generate_near_duplicate_chains(4)
    deduped_df = drop_near_duplicates(
        joins.materialize_and_cleanup(documents(strained, rows))
    ).select("doc_id", "text")
    components = reference_near_duplicates(rows, 5)
    assert collect_by_key(deduped_df, 1) == {
        doc_id: text for doc_id, text in rows if components[doc_id][2]
    }


def test_matches_brute_force_when_all_buckets_are_treated_as_oversized(
    spark, monkeypatch
):
    monkeypatch.setattr("tastemesh.llm.dedup.documents.MAX_ROOMY_PROBES", 0)
    rows = generate_near_duplicate_chains(3)
    banding = Banding(bands=8, rows_per_band=1)
    result_df = near_duplicates(documents(spark, rows), banding=banding)
    assert collect_by_key(result_df, 1) == reference_near_duplicates(rows, 5)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (200, size), np.uint64)
    left, right = (
        Banding().signatures(
            RaggedArray.of_lengths(subset.ravel(), np.full(200, subset.shape[1]))
        )
        for subset in (hashes[:, : 3 * size // 4], hashes[:, size // 4 :])
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.02)


def test_query_matches_sql(spark, sample_dir):
    result = queries.near_duplicate_documents(spark, sample_dir).toArrow()
    assert_matches_sql(result, queries.NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir)


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (1, "A b"),
        (1, "A b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (3, None),
        (4, None),
    ]
    input_df = documents(spark, rows)
    result_df = drop_near_duplicates(input_df.select(*reversed(input_df.columns)))
    assert result_df.columns == input_df.columns[::-1]
    assert Counter(collect_rows(result_df.select("doc_id"))) == {
        (None,): 1,
        (1,): 2,
        (3,): 1,
        (4,): 1,
    }


def test_anti_join_is_exact_with_saturated_bitmap(strained, monkeypatch):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    input_df = documents(strained, [(doc_id, "text") for doc_id in [None, *range(200)]])
    result_df = joins.anti_join(input_df, strained.range(0, 200, 4).toDF("doc_id"))
    assert result_df.columns == input_df.columns
    assert collect_by_key(result_df, 1).keys() == {
        None,
        *(doc_id for doc_id in range(200) if doc_id % 4),
    }


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
