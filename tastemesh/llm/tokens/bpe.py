"""Byte-level BPE encoding and decoding of documents. Neither operation requires a shuffle."""

import json
import re
from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tastemesh.llm.common.batches import Columns, derive
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.tokens.backtracking import BacktrackingEncoder
from tastemesh.llm.tokens.chunks import CHUNK_START, ChunkEncoder, sanitize_texts

# Pre-tokenization regex that byte-level tokenizers use to split text into words before merging.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files map these bytes to themselves and the rest to code points starting at U+0100.
VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
TO_LATIN_1 = dict(enumerate(sorted(set(range(256)) - VISIBLE_BYTES), start=0x100))

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_documents(documents: DataFrame, encoder: ChunkEncoder) -> DataFrame:
    """Tokenize each input row into ``doc_id`` and ``ids``, regardless of its id or text length.

    Null or empty text yields no ids. Special tokens are not added, but any that appear literally in
    the text are encoded as their own id. Other columns are dropped. Empty input gives empty output.
    """
    broadcast_encoder = encoder.shared(documents.sparkSession)
    return derive(
        sanitize_texts(documents),
        "text",
        lambda texts: {"ids": broadcast_encoder.value.encode_texts(texts).to_lists()},
        "ids array<int>",
    )


def decode_documents(encoded_documents: DataFrame, codec: "ByteLevelBpe") -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each input row.

    Special tokens decode to their literal text. Null and unknown ids are skipped, a null array
    decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_codec = codec.shared(encoded_documents.sparkSession)
    return derive(
        encoded_documents.selectExpr("CAST(doc_id AS long)", "CAST(ids AS array<int>)"),
        "ids",
        lambda ids: {"text": broadcast_codec.value.decode(ids)},
        "text string",
        keep_source=True,
    )


def encode_and_decode(documents: DataFrame, codec: "ByteLevelBpe") -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one worker per task, not two."""
    broadcast_codec = codec.shared(documents.sparkSession)

    def round_trip(texts: pa.Array) -> Columns:
        ids = broadcast_codec.value.encode_texts(texts).to_lists()
        return {"ids": ids, "text": broadcast_codec.value.decode(ids)}

    return derive(
        sanitize_texts(documents), "text", round_trip, "ids array<int>, text string"
    )


class ByteLevelBpe(ChunkEncoder):
    """A byte-level BPE tokenizer. Bytes are represented internally as Latin-1 characters."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        if not _is_plain_byte_level(json.loads(self.definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def encode_afresh(self, chunks: Iterable[str]) -> Iterable[list[int]]:
        return map(self._encode_chunk, chunks)

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids by looking up the tokens' bytes in the offset table."""
        ids = RaggedArray.of_lists(id_lists)
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        texts = self._spellings.take(ids.values.astype(int)).merge(ids.offsets)
        return [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(chunk):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for word in _pretokenize(part):
                ids += self._encoder.encode(word.encode().decode("latin-1"))
        return ids

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        model = json.loads(self.definition)["model"]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return BacktrackingEncoder(
            {
                text.translate(TO_LATIN_1): token
                for text, token in model["vocab"].items()
            },
            [
                (left.translate(TO_LATIN_1), right.translate(TO_LATIN_1))
                for left, right in merge_pairs
            ],
        )

    @cached_property
    def _special_ids(self) -> dict[str, int]:
        added_tokens = json.loads(self.definition)["added_tokens"]
        return {token["content"]: token["id"] for token in added_tokens}

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spellings(self) -> RaggedArray:
        """Offset table of each token's bytes, indexed by token id."""
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        token_bytes = {
            token: text.encode() for text, token in self._special_ids.items()
        }
        for text, token in vocabulary.items():
            if token not in token_bytes:
                token_bytes[token] = text.translate(TO_LATIN_1).encode("latin-1")
        return RaggedArray.of_bytes(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)]
        )


def _pretokenize(text: str) -> list[str]:
    """Split text into words, falling back to ``tokenizers`` for non-printable text.

    Regex engines disagree on newly assigned Unicode characters, so the library is authoritative.
    """
    if text.strip().isprintable():
        return PRETOKENIZE_PATTERN.findall(text)
    splits = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in splits]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, UNSUPPORTED_MODEL_OPTIONS))
        and all(
            not any(map(token.get, UNSUPPORTED_TOKEN_OPTIONS))
            and not CHUNK_START.search(token["content"])
            for token in config["added_tokens"]
        )
    )
