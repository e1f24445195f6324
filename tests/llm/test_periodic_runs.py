"""Test periodic run detection against a brute-force search of all periods, using synthetic texts."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm.dedup.periodic import periodic_runs
from tastemesh.llm.dedup.suffix_automaton import SuffixAutomaton, find_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, collect_rows


def reference_periodic_runs(words, min_length, min_exponent):
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        match_mask = np.concatenate([[0], word_ids[period:] == word_ids[:-period], [0]])
        for start, stop in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if (length := stop - start + period) >= max(
                min_length, min_exponent * period
            ):
                period_by_span.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def expected_row(doc_id, text, limits=(6, 4)):
    words = (text or "").encode().split()
    runs = reference_periodic_runs(words, *limits)
    collapsed_words = collapse_runs(words, runs)
    run_structs = [dict(zip(["start", "length", "period"], run)) for run in runs]
    return (
        doc_id,
        len(words),
        len(words) - len(collapsed_words),
        run_structs,
        b" ".join(collapsed_words).decode(),
    )


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices(
            ["a", "A", "b", "é", *generate_words(rng, 2)], k=rng.randint(1, 2)
        )
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[: rng.randint(1, 6 * len(unit))]


@given(st.text("abc", max_size=60) | st.text("ab", max_size=200))
def test_find_runs_matches_reference(text):
    assert find_runs(text) == reference_periodic_runs(text, 2, 2)


def test_finds_all_runs_in_fibonacci_word():
    previous_word, word = "a", "ab"
    while len(word) < 1500:
        previous_word, word = word, word + previous_word
    assert find_runs(word) == reference_periodic_runs(word, 2, 2)


def test_long_suffix_link_chain_is_recolored_in_one_segment():
    automaton = SuffixAutomaton()
    assert (
        max(
            len(automaton.tree.access(automaton.append("a"), end))
            for end in range(5000)
        )
        == 1
    )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (3, 3), (4, 4), (20, 5)])
def test_nested_and_overlapping_runs(spark, limits):
    rng = random.Random(1)
    texts = [
        "".join(
            word + rng.choice([" ", "\n", "\t \r", "\v\f"])
            for word in generate_nested_repeats(rng)
        )
        for _ in range(300)
    ]
    texts += ["x " * 5, "x " * 6, "x y " * 3 + "x", "x y " * 4]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    expected = [expected_row(*row, limits) for row in rows]
    assert any(
        b["start"] < a["start"] + a["length"]
        for row in expected
        for a, b in pairwise(row[3])
    )
    assert_same_rows(
        collect_rows(periodic_runs(documents(spark, rows), *limits)), expected
    )


def test_runs_do_not_span_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "go go go go"),
        (1, "go go go go"),
        (None, "go " * 9),
        (None, None),
        (2, ""),
    ]
    result_df = periodic_runs(documents(spark, rows).coalesce(1))
    assert_same_rows(collect_rows(result_df), [expected_row(*row) for row in rows])


def test_very_long_text(spark):
    prose = " ".join(f"w{i}" for i in range(400_000))
    row = periodic_runs(
        documents(spark, [(1, f"{prose} {'to and fro ' * 30_000}end")])
    ).first()
    assert row.runs == [(400_000, 90_000, 3)]
    assert row.collapsed == f"{prose} to and fro end"


def test_empty_table_and_null_text(spark):
    assert periodic_runs(documents(spark, [])).count() == 0
    assert collect_rows(periodic_runs(documents(spark, [(1, None)]))) == [
        (1, 0, 0, [], "")
    ]
