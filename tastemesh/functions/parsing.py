"""Strict parsers for CSV fields. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tastemesh.functions.numeric import is_finite

# A plain cast would also accept 'NaN', '4d' and hexadecimal floats. In Java regexes, \s and \d
# match ASCII only.
INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_id(field: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_rating(field: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    value = field.try_cast("double")
    return when(field.rlike(DECIMAL_PATTERN) & is_finite(value), value)
