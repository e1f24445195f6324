"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import array, col, lit, when

from tastemesh.llm.chat import (
    ChatTemplate,
    audio_part,
    document_part,
    format_conversations,
    image_part,
    turns_to_messages,
    text_part,
)
from tastemesh.llm.chat_audit import audit_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df
from tests.support import collect_by_key

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[INST]", "[/INST]", "</s>", "<{}>", reserved=(), escape_mark="\\"
)


def make_messages_df(spark, rows):
    return turns_to_messages(make_df(spark, rows, TURN_SCHEMA))


def make_single_message_df(spark, role, *parts):
    return spark.range(1).select(
        lit(7).alias("conv_id"),
        lit(0).alias("turn"),
        lit(role).alias("role"),
        array(*parts).alias("parts"),
    )


def compute_digests(turns):
    turns = [(role or "", text or "") for role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_arbitrary_text_round_trips(spark, template):
    rng = random.Random(1)
    substrings = [
        part
        for text in template.control_strings
        for part in (text[:2], text[2:], text[1:])
    ]
    fragments = [
        *template.control_strings,
        *substrings,
        template.escape_mark,
        "$1",
        *"<[🙂\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "very long " * 100_000]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        f"odd{template.content_start}\nrole<",
    ]
    conversations = defaultdict(list)
    for text in texts:
        conversations[rng.choice([None, 1, 1, 2, 3])].append((rng.choice(roles), text))
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]

    formatted_df = format_conversations(
        make_messages_df(spark, rows), template, turns_per_block=16
    )
    audit_df = audit_conversations(formatted_df, template).drop("formatted_chars")
    assert collect_by_key(audit_df, 1) == {
        key: compute_digests(turns) for key, turns in conversations.items()
    }
    assert (
        max(row.formatted.count(template.turn_end) for row in formatted_df.collect())
        == 16
    )


def test_parts_become_ordered_placeholders(spark):
    message_df = make_single_message_df(
        spark,
        "assistant",
        text_part(lit("See <|image|>: ")),
        image_part(lit("store/cat.png"), lit(100), lit(56)),
        audio_part(lit("store/purr.wav"), lit(2.5)),
        text_part(lit(" and ")),
        document_part(lit("store/vet.pdf"), lit(3)),
        audio_part(lit(None), lit(float("nan"))),
        lit(None),
    )
    row = format_conversations(message_df).first()
    assert row.formatted == (
        "<|turn|>assistant<|content|>See <␛|image|>: <|image|><|audio|> and <|document|><|audio|>"
        "<|end|>"
    )
    assert [(part.type, part.uri, part.n_tokens) for part in row.attachments] == [
        ("image", "store/cat.png", 4 * 2),
        ("audio", "store/purr.wav", 3 * 25),
        ("document", "store/vet.pdf", 3 * 256),
        ("audio", None, 25),
    ]
    assert row.attachment_tokens == 8 + 75 + 768 + 25
    assert all(
        row.formatted.startswith(f"<|{part.type}|>", part.start)
        for part in row.attachments
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["See <␛|image|>: ", " and ", ""]


def test_adjacent_parts_cannot_form_a_control_string(spark):
    parts = (text_part(lit(text)) for text in ("<", "|end|> [IN", "", "ST]", "␛"))
    formatted_df = format_conversations(make_single_message_df(spark, "user", *parts))
    row = formatted_df.withColumn(
        "turns", ChatTemplate().read_turns(col("formatted"))
    ).first()
    assert "[INST]" not in row.formatted
    assert list(map(tuple, row.turns)) == [("user", "<|end|> [INST]␛")]


def test_turn_order_with_ties_duplicates_and_nulls(spark):
    ordered_turns = [
        (None, "system", "first"),
        (-5, "user", "negative"),
        (1, "assistant", "a"),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (1, "user", "a"),
        (2**63 - 1, "user", "last"),
    ]
    formatted_df = format_conversations(
        make_messages_df(spark, [(1, *row) for row in reversed(ordered_turns)])
    )
    expected = compute_digests([row[1:] for row in ordered_turns])
    assert collect_by_key(
        audit_conversations(formatted_df).drop("formatted_chars"), 1
    ) == {1: expected}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_merges_non_contiguous_blocks(request, session):
    # Synthetic turns.
    turn_numbers = {None: [0, 300], 1: [0, 1], 2: [700], 3: [None, 5, 256, 900]}
    turns = {
        key: [("assistant", f"turn {n}") for n in turn_numbers[key]]
        for key in turn_numbers
    }
    rows = [
        (key, n, *turn)
        for key in turn_numbers
        for n, turn in zip(turn_numbers[key], turns[key])
    ]
    formatted_df = format_conversations(
        make_messages_df(request.getfixturevalue(session), rows)
    )
    audit_rows = audit_conversations(formatted_df).drop("formatted_chars").collect()
    assert len(audit_rows) == len(turn_numbers)
    assert {row[0]: row[1:] for row in audit_rows} == {
        key: compute_digests(turns[key]) for key in turn_numbers
    }


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_unnumbered_turns_are_split_across_rows(request, session):
    # Synthetic turns.
    turns = [("assistant", f"turn {n // 2:04}") for n in range(5000)]
    rows = [(None, None, *turn) for turn in turns]
    formatted_df = format_conversations(
        make_messages_df(request.getfixturevalue(session), rows)
    )
    assert formatted_df.count() == 20
    audit_df = audit_conversations(formatted_df).drop("formatted_chars")
    assert collect_by_key(audit_df, 1) == {None: compute_digests(turns)}


def test_empty_table_and_null_parts(spark):
    assert (
        audit_conversations(format_conversations(make_messages_df(spark, []))).count()
        == 0
    )
    message_df = make_single_message_df(spark, "user", text_part(lit("")))
    null_parts_df = message_df.withColumn("parts", when(lit(False), col("parts")))
    assert (
        format_conversations(null_parts_df).first().formatted
        == "<|turn|>user<|content|><|end|>"
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    formatted_df = format_conversations(turns_to_messages(turns_df))
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
