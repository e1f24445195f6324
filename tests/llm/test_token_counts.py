import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm.common.joins import materialize_and_cleanup
from tastemesh.llm.queries import BYTE_VOCABULARY
from tastemesh.llm.tokens.chunks import LibraryEncoder, resolve_tokenizer_path
from tastemesh.llm.tokens.counting import apply_edits, count_tokens
from tastemesh.llm.tokens.segment_tree import CountedText, recount_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    encode_text,
    generate_prose,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    count_plan_rows,
    collect_rows,
)

EDIT_SCHEMA = "doc_id long, edit_no long, start long, length long, replacement string"
REPLACEMENTS = [
    "",
    " ",
    "\n",
    "  ",
    " ",
    "'s",
    "x",
    "é🙂",
    "<|endoftext|>",
    "a b " * 70,
]


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(resolve_tokenizer_path(BYTE_VOCABULARY))


@given(
    st.lists(
        st.tuples(
            st.integers(0, 400), st.integers(0, 150), st.sampled_from(REPLACEMENTS)
        )
    )
)
def test_counts_remain_exact_after_arbitrary_edits(encoder, byte_tokenizer, edits):
    counted_text = CountedText("", [0, 0], [0, 0])
    text = ""
    for start, length, replacement in [(0, 0, "a \n" * 150), *edits]:
        counted_text.edit(start, length, replacement)
        recount_tokens([counted_text], encoder)
        text = text[:start] + replacement + text[start + length :]
        assert (counted_text.text, counted_text.char_sums[1]) == (text, len(text))
        assert counted_text.n_tokens == len(encode_text(byte_tokenizer, text))


@pytest.mark.parametrize("replacement", ["", "\n", " ", "ing", "."])
def test_edits_at_chunk_boundaries(encoder, byte_tokenizer, replacement):
    for start in range(250):
        counted_text = CountedText("", [0, 0], [0, 0])
        counted_text.edit(0, 0, "go\n\nto... " * 50)
        recount_tokens([counted_text], encoder)
        counted_text.edit(start, start % 2, replacement)
        recount_tokens([counted_text], encoder)
        assert counted_text.n_tokens == len(
            encode_text(byte_tokenizer, counted_text.text)
        )


def test_persisted_counts_are_updated_across_two_edit_batches(
    spark, encoder, byte_tokenizer, tmp_path
):
    rng = random.Random(1)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_prose(rng, n) for n in range(1, 60))])
    )
    counts_df = count_tokens(documents(spark, list(texts.items())), encoder)
    texts = {doc_id: text or "" for doc_id, text in texts.items()}
    for batch in ("first", "second"):
        counts_df.write.parquet(str(tmp_path / batch))
        previous_texts, edits = dict(texts), []
        for edit_no, doc_id in enumerate(rng.choices([*texts, *[20] * 30], k=500)):
            text, length, replacement = (
                texts[doc_id],
                rng.choice([0, 1, 5, 400]),
                rng.choice(REPLACEMENTS),
            )
            start = rng.randrange(len(text) + 1)
            texts[doc_id] = text[:start] + replacement + text[start + length :]
            edits.append((doc_id, edit_no, start, length, replacement))
        saved_df = spark.read.parquet(str(tmp_path / batch))
        counts_df = apply_edits(saved_df, make_df(spark, edits, EDIT_SCHEMA), encoder)
        assert collect_by_key(
            counts_df.select("doc_id", "text", "n_tokens_before", "n_tokens"), 1
        ) == {
            key: (
                text,
                *(
                    len(encode_text(byte_tokenizer, version))
                    for version in (previous_texts[key], text)
                ),
            )
            for key, text in texts.items()
        }


def test_small_edit_reencodes_only_small_part_of_long_text(spark, encoder):
    counts_df = count_tokens(
        documents(spark, [(1, "one more word " * 200_000)]), encoder
    )
    edits_df = make_df(spark, [(1, 1, 1_400_000, 0, "two ")], EDIT_SCHEMA)
    edited_row = apply_edits(counts_df, edits_df, encoder).drop("text").first()
    assert edited_row.n_tokens == edited_row.n_tokens_before + 1
    assert edited_row.reencoded_chars < 400


def test_single_edit_shuffles_only_edited_document(spark, encoder):
    counts_df = materialize_and_cleanup(
        count_tokens(documents(spark, [(n, "a word") for n in range(500)]), encoder)
    )
    edits_df = materialize_and_cleanup(
        make_df(spark, [(7, 1, 0, 1, "Just a")], EDIT_SCHEMA)
    )
    row_counts = count_plan_rows(apply_edits(counts_df, edits_df, encoder))
    assert (row_counts["result"], row_counts["shuffled"]) == (500, 2)


def test_handles_nulls_duplicates_and_out_of_range_edits(spark, encoder):
    counts_df = count_tokens(
        documents(spark, [(None, "z"), (1, "a"), (1, "a"), (2, "abc")]), encoder
    )
    edits = [
        (None, 1, 0, 1, "no document"),
        (9, 1, 0, 1, "unknown document"),
        (1, 1, None, 1, "no start"),
        (1, 1, 99, None, "y"),
        (1, 1, 99, None, "x"),
        (1, 1, 99, None, "x"),
        (1, None, 0, 1, None),
        (2, 1, -1, 2, ""),
        (2, 2, 1, -5, "-"),
    ]
    edited_df = apply_edits(counts_df, make_df(spark, edits, EDIT_SCHEMA), encoder)
    expected = [(None, "z", 0), (1, "xxy", 4), (1, "xxy", 4), (2, "b-c", 2)]
    assert_same_rows(
        collect_rows(edited_df.select("doc_id", "text", "n_edits")), expected
    )


def test_empty_tables(spark, encoder):
    counts_df = count_tokens(documents(spark, []), encoder)
    assert apply_edits(counts_df, make_df(spark, [], EDIT_SCHEMA), encoder).count() == 0
