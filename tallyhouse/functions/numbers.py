"""Exact sums, means and ratios for monetary amounts and usage metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(24,2)"


def sum_amount(amount: Column | str) -> Column:
    """Sum a decimal column and round to cents, half away from zero. Returns 0 if there are no values."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def sum_count(count: Column | str) -> Column:
    """Sum a count column. Returns 0 if there are no values."""
    return F.zeroifnull(F.sum(count))


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL that divides an integer by a positive integer, rounding half away from zero.

    This is exact and several times cheaper than decimal division.
    """
    return f"({dividend} + if({dividend} < 0, -1, 1) * ({divisor} div 2)) div {divisor}"


def rounded_mean(column: str) -> Column:
    """Compute the exact mean of a decimal column with scale 2, rounded once to two decimal places.

    This avoids double rounding: ``avg`` rounds to six places first, so 0.004999995 would become 0.01.
    """
    cents_sql = rounded_quotient(
        f"bigint(sum({column}) * 100)", f"greatest(count({column}), 1)"
    )
    return F.expr(f"cast(({cents_sql}) * 0.01 AS decimal(10,2))")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns as doubles, returning null where the divisor is 0."""
    return F.try_divide(as_double(dividend), as_double(divisor))


def as_double(column: Column | str) -> Column:
    """Cast a numeric column to double."""
    return (F.col(column) if isinstance(column, str) else column).cast("double")
