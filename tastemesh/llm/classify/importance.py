"""Data selection via importance resampling (DSIR): sample documents that resemble a target corpus.

Both corpora are modeled as bags of hashed word n-grams (Xie, Santurkar, Ma and Liang, 2023). Only
bucket counts and a few numeric columns per document are shuffled, never the text.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from tastemesh.llm.common.batches import Columns, derive, map_partitions
from tastemesh.llm.common.joins import materialize_and_cleanup
from tastemesh.llm.common.ragged import RaggedArray
from tastemesh.llm.common.tables import select_texts
from tastemesh.llm.common.words import PUNCTUATION_TRANSLATION
from tastemesh.plans.lineage import tidy
from tastemesh.plans.ranking import range_partitioned_row_numbers

# Logarithms are stored as fixed-point integers (thousandths), so their sums are order-independent.
LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Extracts all n-grams of up to ``max_words`` words and hashes them into buckets.

    ASCII letters are lowercased, and every non-alphanumeric ASCII byte is a word separator. An
    n-gram's bucket is the CRC-32 of its space-joined words, modulo ``n_buckets``.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.max_words, self.n_buckets) < 1:
            raise ValueError("features need at least one word and one bucket")

    def buckets(self, texts: pa.Array) -> tuple[RaggedArray, list[int]]:
        """Return the n-gram buckets and the word count of each text."""
        checksums, offsets, n_words = [], [0], []
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
            words = text.translate(PUNCTUATION_TRANSLATION).split()
            ngram_hashes = list(map(crc32, words))
            checksums += ngram_hashes
            for shift in range(1, self.max_words):
                # CRC-32 is incremental: seeding it with an n-gram's hash gives the (n+1)-gram's.
                ngram_hashes = list(
                    map(crc32, map(b" ".__add__, words[shift:]), ngram_hashes)
                )
                checksums += ngram_hashes
            offsets.append(len(checksums))
            n_words.append(len(words))
        buckets = np.fromiter(checksums, np.int64, len(checksums)) % self.n_buckets
        return RaggedArray(buckets, np.array(offsets)), n_words

    def counts(self, texts: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket across the entire ``text`` column."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counter = Counter()
            for batch in batches:
                counter.update(self.buckets(batch["text"])[0].values.tolist())
            yield {"bucket": list(counter), "n": list(counter.values())}

        partial_counts = map_partitions(
            texts.selectExpr("string(text) text"),
            count_partition,
            "bucket long, n long",
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.n_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts


def compute_bucket_log_ratios(
    documents: DataFrame, target: DataFrame, features: HashedNgrams
) -> np.ndarray:
    """Compute each bucket's log ratio of target to source frequency, scaled and rounded down.

    Add-one smoothing keeps every log ratio finite.
    """
    source_counts, target_counts = (
        features.counts(texts) + 1.0 for texts in (documents, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return np.array([math.floor(LOG_RATIO_SCALE * math.log(ratio)) for ratio in ratios])


def importance_weights(
    documents: DataFrame, gains: np.ndarray, features: HashedNgrams
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and the summed log ratios as ``weight``."""
    weight_fn = partial(
        _compute_weights, documents.sparkSession.sparkContext.broadcast(gains), features
    )
    return derive(
        select_texts(documents),
        "text",
        weight_fn,
        "n_words long, n_features long, weight long",
    )


@tidy
def resample(
    documents: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    features: HashedNgrams = HashedNgrams(),
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Sample a ``share`` of the documents with at least ``min_words`` words, by importance weight.

    Returns one row per input row with the ``importance_weights`` columns, a ``score`` (the weight
    plus seeded Gumbel noise) and a 1-based ``rank``, which is null for rows not sampled. Taking the
    top scores samples without replacement (the Gumbel top-k trick). The sample size is rounded
    down, and ties are broken by ascending id.

    A null or blank text has no features and a weight of 0, and text length is not limited. Rows
    with duplicate ids get the same noise but distinct ranks. A null id gets the same noise as an
    empty one and sorts last in ties. An empty ``target`` is treated as uniform over the buckets,
    and empty ``documents`` give an empty result. Other columns of both inputs are dropped.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {share}")
    weights = importance_weights(
        documents, compute_bucket_log_ratios(documents, target, features), features
    )
    scored = materialize_and_cleanup(
        weights.withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    eligible = scored.where(col("n_words") >= min_words)
    sample_size = math.floor(eligible.count() * Fraction(str(share)))

    sort_order = [desc("score"), asc_nulls_last("doc_id"), "n_words"]
    ranked = range_partitioned_row_numbers(eligible, [], sort_order, "rank")
    with_sample_rank = ranked.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return with_sample_rank.unionByName(
        scored.where(col("n_words") < min_words), allowMissingColumns=True
    )


def _compute_weights(
    gains: Broadcast, features: HashedNgrams, texts: pa.Array
) -> Columns:
    buckets, n_words = features.buckets(texts)
    weights = buckets.sum(gains.value[buckets.values])
    return {"n_words": n_words, "n_features": buckets.lengths, "weight": weights}


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-LOG_RATIO_SCALE * ln(-ln(uniform)))
