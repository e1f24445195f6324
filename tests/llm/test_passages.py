"""Test passage deduplication against a brute-force index of all windows, using synthetic texts."""

import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm import queries
from tastemesh.llm.dedup import minimizers, passages
from tastemesh.llm.dedup.burrows_wheeler import (
    compute_lcp_array,
    min_over_equal_windows,
    suffix_array,
)
from tastemesh.llm.dedup.passages import dedup_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_words, documents, generate_prose
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def reference_passage_dedup(rows, window=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window, results = {}, []
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(text) - window + 1):
            min_doc_id_by_window.setdefault(text[pos : pos + window], doc_id)
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for pos in range(len(text) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[text[pos : pos + window]] < doc_id:
                removal_mask[pos : pos + window] = [True] * window
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "length": len(run)} for run in runs]
        deduped_text = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), sum(removal_mask), spans, deduped_text))
    return results


def generate_overlapping_texts(rng, n_texts):
    """Generate texts from overlapping excerpts of a few sources, some slightly mutated."""
    sources = [generate_prose(rng, 12) + " é日本" for _ in range(4)]

    def sample_excerpt():
        start = rng.randrange(300)
        excerpt = rng.choice(sources)[start : start + rng.randint(30, 400)]
        return " ".join(mutate_words(rng, excerpt.split(" "), rng.randrange(2)))

    return [
        sample_excerpt() + generate_prose(rng, rng.randrange(3)) + sample_excerpt()
        for _ in range(n_texts)
    ]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90), st.integers(1, 30)
)
def test_lcp_array_matches_common_prefixes_up_to_limit(symbols, limit):
    text = np.array(symbols * 2 + symbols[:7], np.uint8)
    suffix_order = suffix_array(text, limit)
    windows = [bytes(np.resize(np.roll(text, -pos), limit)) for pos in suffix_order]
    assert windows == sorted(windows)
    expected = [-1, *(len(commonprefix(pair)) for pair in pairwise(windows))]
    assert compute_lcp_array(text[suffix_order - 1], limit).tolist() == expected


def test_handles_block_too_large_for_tagged_keys():
    half = np.random.default_rng(0).integers(256, size=1_100_000, dtype=np.uint8)
    positions = np.arange(2 * len(half))
    assert (
        min_over_equal_windows(np.tile(half, 2), positions, 10) == positions % len(half)
    ).all()


@pytest.mark.parametrize("window", [1, 7, 50, 120])
def test_overlapping_passages_match_reference(spark, window):
    rng = random.Random(window)
    texts = generate_overlapping_texts(rng, 120) + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = dedup_passages(documents(spark, rows), window)
    assert_same_rows(collect_rows(result_df), reference_passage_dedup(rows, window))


def test_frequent_passages_are_deduplicated_in_multiple_passes_with_bounded_cell_size(
    strained, monkeypatch
):
    rng, max_cell_sizes = random.Random(2), []
    footer = generate_prose(rng, 2)
    texts = generate_overlapping_texts(rng, 60) + [
        generate_prose(rng, 1) + footer for _ in range(300)
    ]
    texts += ["ab" * 2000, "ba" * 2000, *[texts[0]] * 100]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    def map_cells_spy(cells_df, *args, original_map_cells=passages.map_cells):
        sizes_df = (
            cells_df.selectExpr("cell", "length(bytes) AS n").groupBy("cell").sum("n")
        )
        max_cell_sizes.append(max((size for _, size in sizes_df.collect()), default=0))
        return original_map_cells(cells_df, *args)

    monkeypatch.setattr(passages, "map_cells", map_cells_spy)
    monkeypatch.setattr(minimizers, "ANCHORS_PER_BLOCK", 2000)
    result_df = dedup_passages(documents(strained, rows), cell_bytes=4000)
    assert_same_rows(collect_rows(result_df), reference_passage_dedup(rows))
    assert len(max_cell_sizes) > 1 and max(max_cell_sizes) < 8000


def test_window_boundary_and_doc_id_edge_cases(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (0, passage[:25]),
        (1, passage[25:]),
        (2, f"{passage}-{passage}"),
        (3, f"{passage[:49]}!"),
    ]
    rows += [
        (2, passage),
        (None, passage),
        (None, None),
        (4, f"<{passage}{passage}>"),
        (4, f"{passage}?"),
    ]
    rows += [(2**63 - 1, passage)] * 2 + [
        (-(2**63), "é" * 25 + "è"),
        (5, "é" * 25 + "ê"),
    ]
    actual = collect_rows(dedup_passages(documents(spark, rows)))
    assert_same_rows(actual, reference_passage_dedup(rows))
    assert (4, 102, 100, [{"start": 1, "length": 100}], b"<>") in actual


def test_very_long_texts(spark):
    text = random.Random(3).randbytes(3_000_000).hex()
    rows = [(1, text), (2, f"<{text[5_000_000:]}|{text[:70]}>"), (3, "z" * 4_000_000)]
    result_df = dedup_passages(documents(spark, rows)).selectExpr(
        "doc_id", "spans.length"
    )
    assert sorted(collect_rows(result_df)) == [(1, []), (2, [1_000_000, 70]), (3, [])]


def test_empty_table(spark):
    assert dedup_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.deduplicated_passages(spark, sample_dir).toArrow()
    assert any(actual["n_removed"].to_pylist())
    assert_matches_sql(actual, queries.DEDUPLICATED_PASSAGES_SQL, sample_dir)
