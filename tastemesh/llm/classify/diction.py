"""Lexical text quality features from hashed word counts and character trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.common.batches import Columns, to_numpy_arrays, map_partitions
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.words import PUNCTUATION_TRANSLATION, split_words

N_FOLDS = 2
WORD_BUCKETS = 1 << 15

# Symbol 0 is the word separator and 1 to 26 are letters. Non-ASCII bytes share the remaining ones.
N_SYMBOLS = 64
LETTERS = slice(1, 27)
BYTE_TO_SYMBOL = bytes(
    27 + b % 37 if b > 127 else b % 32 * chr(b).isalpha() for b in range(256)
)
N_TRIGRAMS = N_SYMBOLS**3
N_COUNTERS = N_TRIGRAMS + N_FOLDS * 2 * WORD_BUCKETS

# Fraction of letters in high-quality text that may look like noise: names, codes, foreign words.
UNIFORM_PRIOR_SHARE = 0.25


@dataclass(frozen=True)
class LexicalModel:
    """A bag-of-words model and a character trigram model, fitted on labeled texts.

    Attributes:
        word_odds: Per fold and hashed word, the log ratio of its frequency in high-quality texts
            to that in low-quality texts. Computed out of fold to prevent label leakage.
        letter_odds: Per trigram, the log-odds of its last letter in high-quality texts versus noise
            with shuffled or uniformly sampled letters. No labeled examples of noise are needed.
    """

    word_odds: np.ndarray
    letter_odds: np.ndarray

    @classmethod
    def learn(cls, labeled_df: DataFrame) -> Self:
        """Fit the model on rows with a ``text``, a ``fold`` and a ``label`` of 0 or 1."""
        train_df = labeled_df.select("text", "fold", "label")
        partial_counts = map_partitions(train_df, _count_features, "slot long, n long")
        totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(N_COUNTERS)
        counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
        return cls.of_counts(counts)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        """Build a smoothed model from trigram counts followed by word counts per fold and label."""
        word_counts = counts[N_TRIGRAMS:].reshape(N_FOLDS, 2, WORD_BUCKETS)
        out_of_fold = word_counts.sum(axis=0) - word_counts
        word_prior = _smooth_counts(
            out_of_fold.sum(axis=1, keepdims=True), 1 / WORD_BUCKETS, WORD_BUCKETS
        )
        word_probs = _smooth_counts(out_of_fold, word_prior, WORD_BUCKETS)

        trigram_counts = counts[:N_TRIGRAMS].reshape([N_SYMBOLS] * 3)
        unigram_probs = _smooth_counts(
            trigram_counts.sum(axis=(0, 1)), 1 / N_SYMBOLS, N_SYMBOLS
        )
        bigram_probs = _smooth_counts(
            trigram_counts.sum(axis=0), unigram_probs, N_SYMBOLS
        )
        trigram_probs = _smooth_counts(trigram_counts, bigram_probs, N_SYMBOLS)
        noise_probs = unigram_probs.copy()
        noise_probs[LETTERS] = (
            unigram_probs[LETTERS] + unigram_probs[LETTERS].mean()
        ) / 2
        letter_odds = np.log(
            UNIFORM_PRIOR_SHARE
            + (1 - UNIFORM_PRIOR_SHARE) * trigram_probs / noise_probs
        )
        letter_odds[:, 0, 0] = 0
        return cls(
            np.log(word_probs[:, 1] / word_probs[:, 0]),
            letter_odds.ravel().astype(np.float32),
        )

    def word_choice(self, texts: RaggedArray, folds: np.ndarray) -> np.ndarray:
        """Return the mean word log-odds of each text."""
        words = _word_buckets(texts)
        return words.sum(
            self.word_odds[words.spread(folds), words.values]
        ) / words.lengths.clip(1)

    def spelling(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's character trigram log-odds of being high-quality rather than noise."""
        return texts.sum(self.letter_odds[_trigram_ids(texts)], np.float64)


def _smooth_counts(
    counts: np.ndarray, prior: np.ndarray | float, weight: float
) -> np.ndarray:
    return (counts + weight * prior) / (counts.sum(axis=-1, keepdims=True) + weight)


def _word_buckets(texts: RaggedArray) -> RaggedArray:
    hashes = split_words(texts, PUNCTUATION_TRANSLATION).hashes
    return RaggedArray((hashes.values % WORD_BUCKETS).view(np.int64), hashes.offsets)


def _trigram_ids(texts: RaggedArray) -> np.ndarray:
    """Return the id of the symbol trigram ending at each byte."""
    symbols = np.frombuffer(
        texts.values.tobytes().translate(BYTE_TO_SYMBOL), np.uint8
    ).astype(np.int32)
    ngram_ids = symbols
    for _ in range(2):
        prefix_ids = np.roll(ngram_ids, 1)
        prefix_ids[texts.offsets[:-1][texts.lengths > 0]] = 0
        ngram_ids = prefix_ids * N_SYMBOLS + symbols
    return ngram_ids


def _count_features(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(N_COUNTERS, np.int64)
    for batch in slices:
        texts, (folds, labels) = RaggedArray.of_binary(batch["text"]), to_numpy_arrays(
            batch, "fold", "label"
        )
        trigrams = _trigram_ids(texts)[texts.spread(labels == 1)]
        words = _word_buckets(texts)
        word_indices = (
            N_TRIGRAMS + words.spread(2 * folds + labels) * WORD_BUCKETS + words.values
        )
        in_word_trigrams = trigrams[trigrams % N_SYMBOLS**2 > 0]
        counts += np.bincount(
            np.concatenate([in_word_trigrams, word_indices]), minlength=N_COUNTERS
        )
    yield {"slot": np.flatnonzero(counts), "n": counts[counts > 0]}
