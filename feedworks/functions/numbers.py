"""Numeric parsing and human-readable formatting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_SIZE_UNITS = (("GB", 1024**3), ("MB", 1024**2), ("KB", 1024))


def finite_or_null(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    number = _to_column(value).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def isin_integers(sql_expr: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for a SQL expression and a long list of integers, without a Py4J call per value."""
    in_list = ", ".join(f"{value:d}L" for value in sorted(values))
    return F.expr(f"{sql_expr} in ({in_list})" if in_list else "false")


def parse_amount(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, returning null for anything else."""
    return F.when(_to_column(text).rlike(_DECIMAL_PATTERN), finite_or_null(text))


def parse_count(text: Column | str) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero. Return null on invalid input or overflow.

    Rounding uses the decimal type, so counters above 2^53 stay exact. The double only guards against extreme exponents.
    """
    text = _to_column(text)
    magnitude = F.abs(text.try_cast("double"))
    rounded = text.try_cast("decimal(38, 0)").try_cast("bigint")
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.when(magnitude < 0.25, 0).when(magnitude < 1e19, rounded),
    )


def format_byte_size(num_bytes: Column) -> Column:
    """Format a byte count in the largest unit that it exceeds, such as ``1.50 MB``."""
    formatted = F.concat(num_bytes.cast("string"), F.lit(" bytes"))
    for unit, scale in reversed(_SIZE_UNITS):
        amount = F.bround(num_bytes / scale, 2).cast("decimal(20, 2)").cast("string")
        formatted = F.when(
            num_bytes > scale, F.concat(amount, F.lit(f" {unit}"))
        ).otherwise(formatted)
    return formatted


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
