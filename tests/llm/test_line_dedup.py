import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm import queries
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.words import split_lines, split_words
from tastemesh.llm.dedup import lines as line_dedup
from tastemesh.llm.dedup.lines import dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    are_similar,
    documents,
    generate_words,
    words_of,
)
from tests.support import collect_by_key, collect_rows, fetch_sql_rows


def reference_line_dedup(rows, threshold):
    seen, result = [], {}
    for doc_id, text in sorted(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            words = set(words_of(line))
            if any(are_similar(words, seen_words, threshold) for seen_words in seen):
                removed.append(line_no)
            seen.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = (None if text is None else deduped_text, len(lines), removed)
    return result


def generate_docs_with_shared_lines(seed):
    rng = random.Random(seed)
    base_lines = [
        generate_words(rng, rng.choice([1, 3, 5, 9, 14, 40, 300])) for _ in range(50)
    ]
    base_lines.append([f"long{i}" for i in range(6000)])

    def generate_line():
        words = rng.choice(base_lines)
        return " ".join(mutate_words(rng, words, rng.randrange(2 + len(words) // 6)))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@given(st.lists(st.text("aAbÉé \n\t\x00\x1c", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    lines, line_numbers = split_lines(
        RaggedArray.of_bytes([text.encode() for text in texts])
    )
    expected = [words_of(line) for text in texts for line in text.split("\n")]
    hashes = split_words(lines).hashes
    assert line_numbers.lengths.tolist() == [text.count("\n") + 1 for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    words = [word for line in expected for word in line]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(np.unique(hashes.values))
    )


@pytest.mark.parametrize(
    ("session", "threshold", "lines_per_cell"),
    [("spark", 0.8, 4096), ("strained", 0.6, 16)],
)
def test_matches_brute_force(request, session, threshold, lines_per_cell):
    rows = generate_docs_with_shared_lines(lines_per_cell)
    input_df = documents(request.getfixturevalue(session), rows)
    result_df = dedup_lines(input_df, threshold, lines_per_cell)
    assert collect_by_key(result_df, 1) == reference_line_dedup(rows, threshold)


def test_near_duplicates_produce_few_candidate_pairs_per_line(spark, monkeypatch):
    words = [f"shared{i}" for i in range(30)]
    rows = [(doc_id, " ".join([*words, f"own{doc_id}"])) for doc_id in range(3000)]
    candidate_counts = []
    original_verify = line_dedup._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    result_df = dedup_lines(documents(spark, rows), lines_per_cell=1024)
    assert collect_rows(result_df.where("text != ''").select("doc_id")) == [(0,)]
    assert sum(candidate_counts) < 10 * len(rows)


def test_handles_null_and_duplicate_ids_and_preserves_schema(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c\n\nA  B\tc"),
        (1, "a b c\n\nA  B\tc"),
        (1, "d e f g\nx"),
        (2, "c b a\n"),
        (3, "d e f g h\ny"),
        (4, None),
        (5, " "),
    ]
    input_df = documents(spark, rows).selectExpr("*", "7 AS `odd.name`")
    result_df = drop_repeated_lines(input_df)
    assert result_df.schema.simpleString() == input_df.schema.simpleString()
    assert Counter(collect_rows(result_df.select("doc_id", "text"))) == {
        (None, "a b c"): 1,
        (1, "a b c\n"): 2,
        (1, "d e f g\nx"): 1,
        (3, "y"): 1,
        (4, None): 1,
        (5, " "): 1,
    }


def test_rebuilds_long_document_in_linear_time(spark):
    text = "\n".join(f"word{i}" for i in range(150_000))
    assert (
        drop_repeated_lines(documents(spark, [(1, f"{text}\nword7")])).first().text
        == text
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        dedup_lines(documents(spark, []), threshold=0)


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_line_dedup(
        fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir), 0.8
    )
    assert any(removed for *_, removed in expected.values())
    assert collect_by_key(queries.deduplicated_lines(spark, sample_dir), 1) == expected
