"""Tokenize text in cached chunks so that each worker encodes a frequent word only once.

A chunk ends where whitespace begins or where punctuation follows a letter. Tokenizers that
pre-tokenize into words never merge across these boundaries, so chunking does not change the tokens.
"""

import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.tables import select_texts
from tastemesh.llm.common.words import WHITE_SPACE
from tastemesh.llm.tokens.chunk_cache import ChunkCache

ID_TYPE = np.dtype("<u4")

CHUNKS_PER_CALL = 256

PUNCTUATION = '!"#$%&()*+,-./:;'
CHUNK_START = re.compile(
    rf"(?<=\S)(?=[ \t-\r])|(?<=[A-Za-z])(?=[{re.escape(PUNCTUATION)}])"
)

# Possible UTF-8 lead bytes of whitespace characters, keyed by encoded length.
WHITESPACE_LEAD_BYTES = {1: WHITE_SPACE, 2: b"\xc2", 3: b"\xe1\xe2\xe3"}
IS_WHITESPACE_LEAD_BYTE = {
    size: np.isin(range(256), list(leads))
    for size, leads in WHITESPACE_LEAD_BYTES.items()
}
IS_PUNCTUATION = np.isin(range(256), list(PUNCTUATION.encode()))
IS_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))

# Synthetic text used to check that a tokenizer produces the same ids with and without chunking.
PROBE_TEXT = "It's  12345 of the\ttests.\nNew (line);\n\n  'll café \r\nend "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    return select_texts(documents).withColumn(
        "text", make_valid_utf8(coalesce("text", lit("")))
    )


def split_chunks(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return all chunks and their offsets: each text's first chunk index, then the total count."""
    data = texts.values
    candidate_idx = np.flatnonzero(data <= ord(max(PUNCTUATION)))
    current, *preceding = (
        data.take(candidate_idx - lag, mode="clip")
        for lag in (0, *IS_WHITESPACE_LEAD_BYTE)
    )
    ends_word = IS_WHITESPACE_LEAD_BYTE[1].take(current)
    for is_lead_byte, byte in zip(IS_WHITESPACE_LEAD_BYTE.values(), preceding):
        ends_word &= ~is_lead_byte.take(byte)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidate_idx] = ends_word | IS_PUNCTUATION.take(
        current
    ) & IS_LETTER.take(preceding[0])
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries), np.searchsorted(boundaries, texts.offsets)


class ChunkEncoder(ABC):
    """Base class for tokenizers loaded from a JSON file in the ``tokenizers`` library format.

    The file is read on the driver when the encoder is created. Its contents are broadcast to the
    executors, where each Python worker builds its own lookup tables and cache.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self._broadcasts: dict[SparkContext, Broadcast] = {}

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    @abstractmethod
    def encode_afresh(self, chunks: Iterable[str]) -> Iterable[list[int]]:
        """Return the token ids of each chunk, bypassing the cache."""

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast this encoder once per SparkContext so workers keep their cache across stages."""
        sc = spark.sparkContext
        if sc not in self._broadcasts:
            self._broadcasts[sc] = sc.broadcast(self)
        return self._broadcasts[sc]

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        chunks, chunk_offsets = split_chunks(RaggedArray.of_binary(texts))
        ids, inverse_idx = self.encode_distinct(chunks)
        return ids.take(inverse_idx).merge(chunk_offsets)

    def encode_distinct(self, chunks: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return one row of token ids per distinct chunk, and the row index of each input chunk."""
        encoded = chunks.to_binary().dictionary_encode()
        ids = self._cache.get(
            RaggedArray.of_binary(encoded.dictionary), self._encode_missing
        )
        return ids, encoded.indices.to_numpy().astype(np.int64)

    def _encode_missing(self, chunks: RaggedArray) -> RaggedArray:
        texts = (
            chunks.to_binary().view(pa.large_string()).to_numpy(zero_copy_only=False)
        )
        values, offsets = [], [0]
        for ids in self.encode_afresh(texts):
            values += ids
            offsets.append(len(values))
        return RaggedArray(np.array(values, np.uint32), np.array(offsets))

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache()


class LibraryEncoder(ChunkEncoder):
    """Encodes with the ``tokenizers`` library, without special tokens, truncation or padding."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        sample_text = " ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        expected_ids, *chunk_ids = self.encode_afresh(
            [sample_text, *CHUNK_START.split(sample_text)]
        )
        if expected_ids != list(chain(*chunk_ids)):
            raise ValueError(f"the tokens of {path} reach across the ends of words")

    def encode_afresh(self, chunks: Iterable[str]) -> Iterable[list[int]]:
        for batch in batched(chunks, CHUNKS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core, so library threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
