"""Test importance resampling against a reference implementation. Texts built here are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tastemesh.llm import queries
from tastemesh.llm.classify.importance import HashedNgrams, resample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ASCII_LOWERCASE_TABLE,
    documents,
    generate_prose,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def reference_resampling(rows, targets, percent, max_words, n_buckets, min_words=20):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(1, max_words + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source = source_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    ratios = {
        key: (target_counts[key] + 1) * n_source / ((n + 1) * n_target)
        for key, n in source_counts.items()
    }
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        ]
        digest = sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append(
            [
                doc_id,
                len(tokenize(text)),
                len(log_ratios),
                sum(log_ratios),
                sum(log_ratios) + gumbel_noise,
                None,
            ]
        )
    eligible = [row for row in scored if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0], row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[5] = rank
    return scored


@pytest.mark.parametrize(
    ("max_words", "n_buckets", "percent"), [(1, 10_000, 10), (3, 97, 100)]
)
def test_weights_scores_and_ranks(strained, max_words, n_buckets, percent):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, rng.randrange(6)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), *enumerate(texts[:30])]
    rows += [
        (None, generate_prose(rng, 9)),
        (None, None),
        (-(2**63), "Word, " * 500_000),
    ]
    targets = [generate_prose(rng, 3) for _ in range(20)] + EDGE_CASE_TEXTS
    target_df = documents(strained, [(None, text) for text in targets])
    features = HashedNgrams(max_words, n_buckets)
    result_df = resample(documents(strained, rows), target_df, percent / 100, features)
    assert_same_rows(
        collect_rows(result_df),
        reference_resampling(rows, targets, percent, max_words, n_buckets),
    )


def test_breaks_score_ties_by_id(spark):
    rows = [(doc_id, "the same text") for doc_id in range(1000)]
    actual = collect_rows(
        resample(documents(spark, rows), documents(spark, []), 0.29, min_words=0)
    )
    assert len({row[4] for row in actual if row[5]}) < 290
    assert_same_rows(actual, reference_resampling(rows, [], 29, 2, 10_000, min_words=0))


def test_samples_documents_similar_to_target(spark):
    rng = random.Random(2)
    similar_texts = [generate_prose(rng, 6) for _ in range(240)]
    rows = list(
        enumerate(
            similar_texts[:40] + [" ".join(generate_words(rng, 60)) for _ in range(360)]
        )
    )
    result_df = resample(
        documents(spark, rows), documents(spark, list(enumerate(similar_texts[40:])))
    )
    assert {row.doc_id for row in result_df.collect() if row.rank} == set(range(40))


def test_empty_table(spark):
    assert (
        resample(documents(spark, []), documents(spark, [(1, "a target")])).count() == 0
    )


def test_query_matches_reference(spark, larger_dir):
    rows = fetch_sql_rows("SELECT doc_id, text FROM documents", larger_dir)
    targets = [
        text for (text,) in fetch_sql_rows("SELECT text FROM benchmark", larger_dir)
    ]
    expected = [
        row[:1] + row[2:] for row in reference_resampling(rows, targets, 10, 1, 10_000)
    ]
    assert_same_rows(
        collect_rows(queries.resampled_documents(spark, larger_dir)), expected
    )
