import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm import queries
from tastemesh.llm.common.batches import BATCH_BYTES, BATCH_BYTES_SETTING
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.tokens.backtracking import BacktrackingEncoder
from tastemesh.llm.tokens.bpe import ByteLevelBpe, decode_documents, encode_documents
from tastemesh.llm.tokens.chunk_cache import ChunkCache
from tastemesh.llm.tokens.chunks import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, encode_text
from tests.support import assert_same_rows, collect_by_key, collect_rows

FRAGMENTS = [" ", "  ", "\n", "\t", " ", "\x1c", "'s", "'", "the", "ing", *"0=.-é語"]
TEXTS = st.text() | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map(
    "".join
)


@pytest.fixture(scope="module")
def codec():
    return ByteLevelBpe(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


def merge_by_rank(word, merges):
    parts = list(word)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(parts)) if pair in ranks
    ]:
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_merge_by_rank_for_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    encoder = BacktrackingEncoder(
        {token: index for index, token in enumerate(tokens)}, merges
    )
    for _ in range(100):
        word = "".join(rng.choices("ab", k=rng.randrange(25)))
        assert [tokens[index] for index in encoder.encode(word)] == merge_by_rank(
            word, merges
        )


@given(st.lists(st.sets(st.text("a\0", min_size=1, max_size=30)), max_size=20))
def test_cache_returns_correct_ids_despite_slot_collisions(batches):
    cache = ChunkCache(slot_bits=2, pool_size=150)
    for batch in batches * 2:
        chunks = RaggedArray.of_bytes([chunk.encode() for chunk in batch])
        ids = cache.get(chunks, lambda missing: missing)
        assert ids.to_lists().to_pylist() == chunks.to_lists().to_pylist()


def test_cache_supports_wide_token_ids():
    def encode(chunks):
        return RaggedArray(chunks.values.astype("uint32") * 1000, chunks.offsets)

    cache = ChunkCache(slot_bits=10)
    for batch in ([b"!!"], [b"!!", b"z"], [b"z", b"!!"]):
        ids = cache.get(RaggedArray.of_bytes(batch), encode).to_lists().to_pylist()
        assert ids == [[1000 * byte for byte in chunk] for chunk in batch]


@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer_and_round_trips(
    codec, byte_tokenizer, texts
):
    ids = codec.encode_texts(pa.array(texts)).to_lists()
    assert ids.to_pylist() == [encode_text(byte_tokenizer, text) for text in texts]
    assert codec.decode(ids) == texts


@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(codec, byte_tokenizer, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded == [byte_tokenizer.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, codec, byte_tokenizer):
    texts = [*EDGE_CASE_TEXTS, "unbroken" * 20_000, "extraordinarily " * 150_000]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5])]
    result_df = decode_documents(encode_documents(documents(spark, rows), codec), codec)
    expected = [
        (doc_id, encode_text(byte_tokenizer, text), text or "") for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_invalid_bytes_and_ids(spark, codec):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        decode_documents(encode_documents(invalid_utf8_df, codec), codec).first().text
        == "a�b"
    )
    ids_df = make_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65])],
        "doc_id long, ids array<int>",
    )
    assert collect_by_key(decode_documents(ids_df, codec).drop("ids"), 1) == {
        1: "",
        2: "ab",
    }


def test_empty_table(spark, codec):
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).count()
        == 0
    )


@pytest.mark.parametrize("own_limit", [None, "1234567"])
def test_sets_arrow_batch_limit_unless_already_configured(spark, codec, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    assert encode_documents(documents(session, [(1, "a")]), codec).first().ids == [64]
    assert session.conf.get(BATCH_BYTES_SETTING) == (own_limit or str(BATCH_BYTES))


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError):
        ByteLevelBpe(resolve_tokenizer_path(queries.PACKING_VOCABULARY))


def test_query_digests(spark, sample_dir, byte_tokenizer):
    expected = {}
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encode_text(byte_tokenizer, row["text"])
        texts = ",".join(map(str, ids)), byte_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[row["doc_id"]] = (
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )
    assert collect_by_key(queries.bpe_round_trip(spark, sample_dir), 1) == expected
