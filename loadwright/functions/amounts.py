"""Exact decimal sums and differences for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.names import as_column

AMOUNT_TYPE = "decimal(38,10)"
EURO_TOTAL_TYPE = "decimal(28,2)"


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_euros(column: Column | str) -> Column:
    return total(column).cast(EURO_TOTAL_TYPE)


def _cast_operand(amount: Column | str) -> Column:
    # Spark reserves a carry digit by reducing the scale of decimal(38,10), rounding off the tenth decimal place.
    # Dropping one integer digit instead keeps the result exact; the cast raises if the value overflows.
    return as_column(amount).cast("decimal(37,10)")


def add_amounts(left: Column | str, right: Column | str) -> Column:
    return _cast_operand(left) + _cast_operand(right)


def subtract_amounts(left: Column | str, right: Column | str) -> Column:
    return _cast_operand(left) - _cast_operand(right)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null when `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
