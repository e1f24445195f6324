"""Pearson correlation from six sums that support partial aggregation in any order.

Spark's ``corr`` is not used: it raises when one side is constant, where the neighbor weight must
be 0, and its state cannot be persisted and updated incrementally. The sums are exact for half-star
ratings.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)

MOMENTS = ("n_shared", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")

# Predictions are normalized by the sum of weights, so a single weight of 1e-17 would act like 1.
MIN_WEIGHT = 1e-9

# A variance computed from the sums is accurate to about 11 digits if it is at least this fraction
# of the mean square and the squares are within these bounds, well inside the range of a double.
MIN_VARIANCE_SHARE = 1e-5
MIN_SQUARE, MAX_SQUARE = 1e-100, 1e100
SAFE_SQUARES = f"BETWEEN {MIN_SQUARE} AND {MAX_SQUARE}"

# Ratings whose range is this fraction of their largest magnitude are as numerically stable to sum
# as typical ratings.
MIN_RANGE_RATIO = 0.125


def moment_terms(a: str, b: str) -> dict[str, Column]:
    """Return each row's contribution to the ``MOMENTS``, or 0 if either rating is null."""
    return {
        name: expr(f"if({a} IS NULL OR {b} IS NULL, 0, {term})")
        for name, term in _moment_expressions(a, b).items()
    }


def moment_sums(a: str, b: str) -> list[Column]:
    """Aggregate two columns of aligned, non-null ratings into the ``MOMENTS``."""
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(a, b).items()
    ]


def _moment_expressions(a: str, b: str) -> dict[str, str]:
    return dict(zip(MOMENTS, ("1", a, b, f"{a} * {a}", f"{b} * {b}", f"{a} * {b}")))


def is_small_decimal(rating: str) -> Column:
    """Return whether a rating is a multiple of 0.1 in [-10, 10], which is always safe to sum."""
    return expr(f"abs({rating}) <= 10 AND rint({rating} * 10) / 10 = {rating}")


def is_constant(side: str) -> Column:
    """Return whether side ``a`` or ``b`` is constant, based on its ``min_`` and ``max_``."""
    return col(f"min_{side}") == col(f"max_{side}")


def is_well_conditioned(side: str, sum_squares: str) -> Column:
    """Return whether a side's variance is well above the rounding error of ``sum_squares``."""
    tolerance = f"{MIN_VARIANCE_SHARE} * n_shared * {sum_squares}"
    return expr(
        f"{sum_squares} {SAFE_SQUARES} AND {_scaled_variance_sql(side)} > {tolerance}"
    )


def has_sufficient_range(side: str) -> Column:
    """Return whether a side's range is wide enough for a numerically stable variance.

    Unlike ``is_well_conditioned``, this uses no floating-point sums. The result is independent of
    aggregation order, so two passes over the same pair always agree.
    """
    max_square = f"greatest(min_{side} * min_{side}, max_{side} * max_{side})"
    min_ratio = f"least({2 * MIN_VARIANCE_SHARE} * n_shared, {MIN_RANGE_RATIO**2}D)"
    is_wide = f"(max_{side} - min_{side}) * (max_{side} - min_{side}) > {min_ratio} * {max_square}"
    return expr(f"{max_square} {SAFE_SQUARES} AND {is_wide}")


def pearson() -> Column:
    """Compute the correlation from a row's ``MOMENTS``, assuming neither side is constant."""
    covariance = "n_shared * sum_ab - sum_a * sum_b"
    return correlation_to_weight(
        expr(
            f"try_divide({covariance}, sqrt({_scaled_variance_sql('a')} * {_scaled_variance_sql('b')}))"
        )
    )


def rescaled_pearson(a: str, b: str) -> Column:
    """Aggregate any finite ratings into a correlation, given the pair's minima and maxima.

    Each side is first min-max scaled to [0, 1] to avoid catastrophic cancellation and overflow.
    """

    def min_max_scale(rating: str, side: str) -> Column:
        scale = f"if(max_{side} - min_{side} < double('Infinity'), 1D, 0.5D)"
        value, low, high = (
            f"{scale} * {name}" for name in (rating, f"min_{side}", f"max_{side}")
        )
        return expr(f"try_divide({value} - {low}, {high} - {low})")

    x = min_max_scale(a, "a")
    y = min_max_scale(b, "b")
    return correlation_to_weight(
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def correlation_to_weight(correlation: Column) -> Column:
    """Clamp a correlation to [-1, 1], returning 0 if it is undefined or negligible."""
    is_nonzero = F.abs(nanvl(correlation, lit(0.0))) >= MIN_WEIGHT
    clamped = greatest(lit(-1.0), least(lit(1.0), correlation))
    return when(is_nonzero, clamped).otherwise(0.0)


@np.errstate(all="ignore")
def weigh_arrays(
    pair: np.ndarray, a: np.ndarray, b: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each pair's ``MOMENTS``, means and ``similarity`` from all its aligned ratings.

    Pair indices must be dense and zero-based. Pairs with a non-constant side that fails
    ``has_sufficient_range`` fall back to the method of ``rescaled_pearson``.
    """
    n = np.bincount(pair)

    def sum_by_pair(
        terms: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(pair[rows], terms, len(n)).astype(np.float64, copy=False)

    sum_a, sum_b, sum_aa, sum_bb, sum_ab = sums = [
        *map(sum_by_pair, (a, b, a * a, b * b, a * b))
    ]
    variance_product = (n * sum_aa - sum_a * sum_a) * (n * sum_bb - sum_b * sum_b)
    correlation = (n * sum_ab - sum_a * sum_b) / np.sqrt(variance_product)
    means = [sum_a / n, sum_b / n]

    ranges = [_min_max_by_pair(pair, ratings, len(n)) for ratings in (a, b)]
    is_unstable = _is_narrow_range(*ranges[0], n) | _is_narrow_range(*ranges[1], n)
    if is_unstable.any():
        rows = np.flatnonzero(is_unstable[pair])
        centered = []
        for ratings, bounds, mean in zip((a[rows], b[rows]), ranges, means):
            low, high = (bound[pair[rows]] for bound in bounds)
            scale = np.where(np.isfinite(high - low), 1, 0.5)
            rescaled = (scale * ratings - scale * low) / (scale * high - scale * low)
            centered.append(rescaled - (sum_by_pair(rescaled, rows) / n)[pair[rows]])
            np.copyto(
                mean, sum_by_pair(ratings / n[pair[rows]], rows), where=is_unstable
            )
        x, y = centered
        stable_corr = sum_by_pair(x * y, rows) / np.sqrt(
            sum_by_pair(x * x, rows) * sum_by_pair(y * y, rows)
        )
        np.copyto(correlation, stable_corr, where=is_unstable)

    is_nonzero = np.abs(correlation) >= MIN_WEIGHT
    stats = dict(zip(MOMENTS, [n, *sums]))
    for side, (low, high), mean in zip("ab", ranges, means):
        stats[f"mean_{side}"] = np.where(low == high, low, mean)
        is_nonzero &= low != high
    return stats | {"similarity": np.where(is_nonzero, correlation.clip(-1, 1), 0.0)}


def _min_max_by_pair(
    pair: np.ndarray, ratings: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    low = np.full(n_pairs, np.inf)
    high = np.full(n_pairs, -np.inf)
    np.minimum.at(low, pair, ratings)
    np.maximum.at(high, pair, ratings)
    return low, high


def _is_narrow_range(
    low: np.ndarray, high: np.ndarray, n_shared: np.ndarray
) -> np.ndarray:
    max_square = np.maximum(low * low, high * high)
    min_ratio = np.minimum(2 * MIN_VARIANCE_SHARE * n_shared, MIN_RANGE_RATIO**2)
    is_safe = (max_square >= MIN_SQUARE) & (max_square <= MAX_SQUARE)
    return (low != high) & ~(is_safe & (np.square(high - low) > min_ratio * max_square))


def _scaled_variance_sql(side: str) -> str:
    return f"(n_shared * sum_{side}{side} - sum_{side} * sum_{side})"


def weighted_mean(value: Column) -> Column:
    """Aggregate the neighbors' values into a mean weighted by their signed ``similarity``."""
    return F.sum(col("similarity") * value) / F.sum(F.abs("similarity"))
