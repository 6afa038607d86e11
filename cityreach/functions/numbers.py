"""Numeric parsing of free text, and safe arithmetic that never returns NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

_UNSIGNED_DECIMAL_PATTERN = r"\A(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"


def parse_unsigned_decimal(text_col: str) -> Column:
    """Parse digits with at most one decimal point as a double. Units, signs, lists or whitespace yield null."""
    return when(
        col(text_col).rlike(_UNSIGNED_DECIMAL_PATTERN), col(text_col).try_cast("double")
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide two columns, returning 0 if either operand is missing or the divisor is 0."""
    return coalesce(finite_or_null(try_divide(dividend, divisor)), lit(0.0))


def percentage_where(condition: Column) -> Column:
    """Aggregate a group to the percentage (0 to 100) of rows that satisfy a condition. Null counts as false."""
    return 100.0 * count_if(condition) / count("*")
