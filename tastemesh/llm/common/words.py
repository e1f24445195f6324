"""Vectorized tokenization of UTF-8 texts into lines and hashed words."""

from collections.abc import Container
from dataclasses import dataclass

import numpy as np

from tastemesh.llm.common.ragged import RaggedArray, spans

SPACE, LINE_FEED = b" \n"
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def build_translation_table(separators: Container[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = build_translation_table(WHITE_SPACE)
PUNCTUATION_TRANSLATION = build_translation_table(
    {byte for byte in range(128) if not chr(byte).isalnum()}
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Words:
    """Tokenized texts: a row of 64-bit hashes per text, and each word's byte offset and length."""

    hashes: RaggedArray
    starts: np.ndarray
    lengths: np.ndarray


def split_words(
    texts: RaggedArray, translation: bytes = WHITESPACE_TRANSLATION
) -> Words:
    """Split texts into hashed words using a table from ``build_translation_table``."""
    normalized = texts.values.tobytes().translate(translation) + b" " * 8
    is_word_byte = np.frombuffer(normalized, np.uint8) != SPACE
    continues_word = np.concatenate([[False], is_word_byte[1:] & is_word_byte[:-1]])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word)
    lengths = np.flatnonzero(is_word_byte[:-1] > continues_word[1:]) + 1 - starts
    hashes = _hash_spans(normalized, starts, lengths)
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, lengths
    )


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. Most words fit in a single chunk."""
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        chunks = windows[offsets] << (64 - 8 * np.minimum(remaining, 8))
        return mix64(chunks + remaining * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) >> 3
    tail_offsets = RaggedArray.of_lengths(8 * spans(1, n_tail_chunks), n_tail_chunks)
    tail_hashes = hash_chunks(
        tail_offsets.spread(starts[long_spans]) + tail_offsets.values,
        tail_offsets.spread(lengths[long_spans]) - tail_offsets.values,
    )
    hashes[long_spans] = mix64(hashes[long_spans] + tail_offsets.sum(tail_hashes))
    return hashes


def split_lines(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the lines, including line feeds, and the zero-based line numbers of each text.

    A text with ``n`` line feeds has ``n + 1`` lines.
    """
    newline_offsets = np.flatnonzero(texts.values == LINE_FEED)
    lines = RaggedArray(
        texts.values, np.sort(np.concatenate([texts.offsets, newline_offsets + 1]))
    )
    n_lines = np.diff(np.searchsorted(newline_offsets, texts.offsets)) + 1
    return lines, RaggedArray.of_lengths(spans(0, n_lines), n_lines)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words.

    Rows shorter than ``width`` produce a single shingle, and empty rows produce none.
    """
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = RaggedArray.of_lengths(spans(words.offsets[:-1], counts), counts)
    short_shingles = np.flatnonzero(starts.spread(words.lengths < width))
    short_lengths = words.lengths[(words.lengths < width) & (counts > 0)]
    hashes = np.zeros(len(starts.values), np.uint64)
    for offset in range(width):
        word_hashes = words.values.take(starts.values + offset, mode="clip")
        word_hashes[short_shingles[short_lengths <= offset]] = 0
        hashes = hashes * GOLDEN_GAMMA + word_hashes
    return RaggedArray(mix64(hashes), starts.offsets)
