"""Numeric expressions that safely handle any value a producer can send."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, min_by, struct, when

# Wide enough to add or subtract any two bigints without overflow.
WIDE_INTEGER = "decimal(20,0)"


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) <= sys.float_info.max


def finite_sum(value: Column) -> Column:
    """Sum the finite values, returning 0 if there are none."""
    return coalesce(F.sum(when(is_finite(value), value)), lit(0.0))


def integer_sum(value: Column) -> Column:
    """Sum integers exactly, returning 0 if there are none and null if the total overflows a bigint."""
    return coalesce(F.sum(value.cast(WIDE_INTEGER)), lit(0)).try_cast("bigint")


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def double_text_sql(value: str) -> str:
    """Build SQL to format a double as its shortest round-trip string.

    A plain cast is enough for ordinary magnitudes. For extreme ones, Java before 19 may print too many digits, such
    as ``1.9999999999999998E23`` for ``2.0E23``, so these are formatted at increasing precision to find the shortest.
    """
    candidates = f"transform(sequence(1, 16), digits -> format_string('%.' || digits || 'e', {value}))"
    shortest = f"filter({candidates}, attempt -> double(attempt) = {value})[0]"
    is_extreme = f"abs({value}) BETWEEN 1e15 AND {sys.float_info.max}D OR {value} != 0 AND abs({value}) < 1e-3"
    return rf"IF({is_extreme}, regexp_replace({shortest}, r'e\+?(-?)0*', 'E$1'), string({value}))"


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null mode from pre-aggregated value counts, breaking ties by the smallest value."""
    return min_by(value, when(value.isNotNull(), struct(-count, value)))
