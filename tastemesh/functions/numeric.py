"""Numeric and date column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    rint,
    shiftright,
    unix_seconds,
)

# Output precision. Results are compared and written with this many decimals, so that Spark's
# floating-point summation order cannot change a ranking or an error bucket.
DECIMALS = 9

SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def round_to_precision(value: Column | str) -> Column:
    """Round a value to output precision."""
    return F.round(value, DECIMALS)


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that compares at output precision; cheaper than ``round_to_precision``."""
    return rint(value * 10.0**DECIMALS)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def count_pairs(count: Column) -> Column:
    """Return the number of unordered pairs of ``count`` elements, using integer arithmetic."""
    return shiftright(count * (count - 1), 1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
