import json
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm import queries
from tastemesh.llm.tokens.chunks import LibraryEncoder, resolve_tokenizer_path
from tastemesh.llm.tokens.packing import (
    OpenWindows,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, encode_text, generate_prose


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(resolve_tokenizer_path(queries.PACKING_VOCABULARY))


def sequence_lengths(pieces, window):
    """Return each sequence's token count, asserting its pieces are contiguous and fit the window."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window
    return lengths


@given(st.sampled_from([1, 7, 16, 31]), st.lists(st.integers(0, 1000)))
def test_places_each_piece_in_best_fit_window(window, draws):
    windows = OpenWindows(window)
    capacities = defaultdict(lambda: window)
    for length in (1 + draw % window for draw in draws):
        best_fit = min(
            (free for free in capacities.values() if free >= length), default=window
        )
        window_id, offset = windows.place(length)
        assert capacities[window_id] == best_fit == window - offset
        capacities[window_id] -= length


@given(st.lists(st.text() | st.text(" \n 'sSΣé.1"), min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoder, word_tokenizer, texts):
    ids = encoder.encode_texts(pa.array(texts)).to_lists()
    assert ids.to_pylist() == [encode_text(word_tokenizer, text) for text in texts]


def test_rejects_tokenizer_that_cannot_be_chunked(tmp_path, byte_tokenizer):
    config = json.loads(byte_tokenizer.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        LibraryEncoder(str(tmp_path / "prefixed.json"))


def test_sequences_contain_every_token_exactly_once(spark, encoder, word_tokenizer):
    rng, window = random.Random(1), 100
    texts = [generate_prose(rng, rng.choice([1, 1, 2, 3, 9])) for _ in range(400)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "long " * 5000]),
        (None, "no id"),
        (0, texts[0]),
    ]
    pieces_df = tokenize_and_split(documents(spark, rows), encoder, 2, window)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS shard", "2 AS offset"), window, 300
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 0, window).collect()
    }
    packed_rows = packed_df.collect()

    def unpack_piece(piece):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        return (
            str(piece.doc_id),
            piece.start,
            ids[piece.offset :][: piece.length].tolist(),
        )

    encoded_docs = [
        (str(doc_id), [*encode_text(word_tokenizer, text), 2]) for doc_id, text in rows
    ]
    assert sorted(map(unpack_piece, packed_rows)) == sorted(
        (doc_id, start, ids[start : start + window])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), window)
    )
    lengths = sequence_lengths(packed_rows, window)
    assert sum(lengths.values()) > 0.96 * window * len(lengths)
    for sequence_id, length in lengths.items():
        assert len(sequences[sequence_id].ids) == 4 * (
            window if length.bit_count() > 1 else length
        )


def test_sequence_with_power_of_two_length_is_not_padded(spark, encoder):
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, [(1, "one two three")]), encoder, 2)
    )
    assert len(assemble_sequences(packed_df, 0).first().ids) == 4 * 4


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError):
        OpenWindows(8).place(9)


def test_empty_table(spark, encoder):
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), encoder, 2)).count() == 0
    )


def test_query_checksums_and_padding(spark, larger_dir, word_tokenizer):
    table = pq.read_table(f"{larger_dir}/documents.parquet").to_pydict()
    encoded = (
        np.array([*encode_text(word_tokenizer, text), 2], "<u4")
        for text in table["text"]
    )
    ids_by_doc = dict(zip(table["doc_id"], encoded))
    pieces = queries.packed_pieces(spark, larger_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length].tobytes()
        )
    lengths = sequence_lengths(pieces, 4096)
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(lengths.values())
        > 0.99 * 4096 * len(lengths)
    )
