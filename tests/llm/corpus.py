"""Synthetic corpora and pure Python reference implementations for the operator tests."""

import random
import re
import string
from fractions import Fraction

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases for tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  a test,\tisn't it?\r\n  Yes:\n\n 'll 'S 12345 x² ½",
    "trailing spaces   ",
    "wide    spaces 　\u0085  x \x1c \x1fy\x0b\x0cz",
    "Ünïcödé ΟΔΟΣ İstanbul é ́x 日本語のテキスト 🙂👍🏽 \x00 nul",
    "before<|endoftext|>after\n\n<|endoftext|> <|startoftext|><|endoftext",
    "new letters a՘b \U000323b0c \U00011de0d",
    "a" * 300 + " " + "ab" * 200 + "=" * 257 + " " * 70 + "0" * 99,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """cell size sketch id root rows screen word bits others removed lines text_hash
    shard piece ids n_tokens count score kept evidence host path features block parts key code
    digest_a center line rank notices start""".split()
)


def make_df(spark, rows, schema, n_partitions=3):
    """Build a repartitioned DataFrame with extra columns to expose column name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    ]
    return (
        spark.createDataFrame(table, struct_type)
        .repartition(n_partitions)
        .selectExpr("*", *extra_columns)
    )


def documents(spark, rows):
    return make_df(spark, rows, "doc_id long, text string")


def generate_words(rng, count, vocab_size=400):
    """Generate words of varying length with a skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [f"w{word_id}" + "x" * (word_id % 19) for word_id in word_ids]


def mutate_words(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"n{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def generate_prose(rng: random.Random, n_sentences):
    """Generate sentences of synthetic words with realistic stop words and punctuation."""
    syllables = "er an on re in th ing tion ble st ou ly".split()

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "is", "a", "to", "in", "by", "this"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(rng.randint(5, 15)))
        for _ in range(n_sentences)
    )
    return "".join(
        f"{text.capitalize()}.{rng.choice('  \n')}" for text in sentences
    ).strip()


def generate_low_quality_text(rng):
    """Generate a navigation menu, all-caps text, symbol noise or a single repeated word."""
    words = generate_prose(rng, rng.randint(4, 20)).split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            f"{words[1]} " * 80,
        ]
    )


def words_of(text):
    return re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))


def are_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids
