"""Text shape features that separate prose from menus, spam and noise in space-delimited scripts."""

import string

import numpy as np

from tastemesh.llm.common.ragged import RaggedArray, run_starts
from tastemesh.llm.common.words import WHITE_SPACE, shingles, split_lines, split_words

SENTENCE_MARKS = ".,"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": SENTENCE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(SENTENCE_MARKS))),
    "white_space": WHITE_SPACE.decode(),
}

# Most function words (stop words) are no longer than this.
SHORT_WORD_BYTES = 3


def compute_shape_features(texts: RaggedArray) -> dict[str, np.ndarray]:
    """Return named feature arrays with one finite value per text, computed over the full text."""
    words = split_words(texts)
    hashes = words.hashes
    n_words = words.hashes.lengths
    lines, line_numbers = split_lines(texts)
    words_by_line = RaggedArray(
        hashes.values, np.searchsorted(words.starts, lines.offsets)
    )
    line_hashes = RaggedArray(words_by_line.sum(hashes.values), line_numbers.offsets)
    line_hashes = line_hashes.where(words_by_line.lengths > 0)
    return {
        "n_words": n_words,
        "words_per_line": n_words / line_hashes.lengths.clip(1),
        "word_length": _mean(hashes, words.lengths),
        "short_words": _mean(hashes, words.lengths <= SHORT_WORD_BYTES),
        "stuttered_words": _mean(hashes, ~run_starts(hashes.values, hashes.rows)),
        "repeated_pairs": _duplicate_fraction(shingles(hashes, 2)),
        "repeated_lines": _duplicate_fraction(line_hashes),
        **{
            name: _byte_class_fraction(texts, chars)
            for name, chars in BYTE_CLASSES.items()
        },
    }


def _mean(rows: RaggedArray, values: np.ndarray) -> np.ndarray:
    return rows.sum(values, np.uint32) / rows.lengths.clip(1)


def _duplicate_fraction(hashes: RaggedArray) -> np.ndarray:
    distinct = RaggedArray.of_sets(
        hashes.rows, (hashes.values >> 32).view(np.int64), len(hashes)
    )
    return (hashes.lengths - distinct.lengths) / hashes.lengths.clip(1)


def _byte_class_fraction(texts: RaggedArray, chars: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in chars for byte in range(256))
    return _mean(
        texts, np.frombuffer(texts.values.tobytes().translate(lookup_table), np.uint8)
    )
