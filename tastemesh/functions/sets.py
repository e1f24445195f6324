"""Fixed-size set sketches, and Jaccard threshold checks in exact integer arithmetic."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

BITMAP_WORDS = ("bits0", "bits1", "bits2", "bits3")


def fingerprint(token_col: str) -> Column:
    """Aggregate distinct tokens into their count and an order-independent 128-bit hash."""
    return struct(
        count("*").alias("size"),
        bit_xor(xxhash64(lit("low"), token_col)).alias("low"),
        bit_xor(xxhash64(token_col, lit("high"))).alias("high"),
    ).alias("fingerprint")


def bitmap(token_col: str) -> list[Column]:
    """Aggregate tokens into the ``BITMAP_WORDS`` of a bitmap, setting one hashed bit per token."""
    bit = f"cast(pmod(xxhash64(`{token_col}`), {64 * len(BITMAP_WORDS)}) AS int)"
    return [
        expr(f"bit_or(if({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0L))").alias(
            name
        )
        for word, name in enumerate(BITMAP_WORDS)
    ]


def _as_fraction(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to the fraction that its decimal notation represents."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a Jaccard threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_threshold(
    n_intersection: Column, n_union: Column, threshold: float
) -> Column:
    """Return whether ``n_intersection / n_union`` is at least the threshold."""
    ratio = _as_fraction(threshold)
    return n_intersection * ratio.denominator >= n_union * ratio.numerator


def may_meet_threshold(threshold: float) -> Column:
    """Return a bitmap filter that is false only for set pairs that cannot reach the threshold.

    Reads ``size``, ``BITMAP_WORDS`` and ``n_tokens`` (the number of tokens in the bitmap), each
    suffixed ``_a`` and ``_b``. Every bit in which the bitmaps differ implies a token that is in
    only one of the sets (Sandes, Teodoro and Melo, 2020).
    """
    n_a = col("n_tokens_a")
    n_b = col("n_tokens_b")
    hamming_distance = expr(
        " + ".join(f"bit_count({word}_a ^ {word}_b)" for word in BITMAP_WORDS)
    )
    max_overlap = least(n_a, n_b, shiftright(n_a + n_b - hamming_distance, 1))
    return meets_threshold(
        max_overlap, col("size_a") + col("size_b") - max_overlap, threshold
    )


def overlap_columns() -> list[Column]:
    """Return ``n_intersection``, plus ``n_union`` and ``jaccard`` derived from it and the sizes."""
    n_intersection = col("n_intersection")
    n_union = col("size_a") + col("size_b") - n_intersection
    jaccard = try_divide(n_intersection, n_union)
    return [n_intersection, n_union.alias("n_union"), jaccard.alias("jaccard")]
