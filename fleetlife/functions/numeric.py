"""Scalar and aggregate expressions for sensor readings."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating null. Spark sorts NaN above infinity."""
    return F.expr(f"abs({column}) < double('Infinity')")


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of `expr` with null."""
    return f"if(abs({expr}) < double('Infinity'), {expr}, NULL)"


def all_finite(columns: Sequence[str]) -> str:
    """Return SQL that checks whether all columns are finite: x * 0 equals 0 only for finite x.

    Unlike a comparison per column this is branch-free, so the JVM compiles it several times faster.
    """
    sum_expr = " + ".join(f"{column} * 0D" for column in columns)
    return f"({sum_expr} <=> 0D)"


def double_literal(value: float | None) -> str:
    """Format `value` as a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def precise_mean(column: str) -> Column:
    """Compute a mean that is numerically stable for nearly equal readings.

    A running sum of such readings accumulates rounding error in one direction. Their rounded parts,
    multiples of 2^-10, sum exactly, which confines the error to the small remainders.
    """
    rounded = f"rint({column} * 1024) / 1024"
    return F.expr(
        f"if(min({column}) = max({column}), min({column}),"
        f" avg({rounded}) + avg({column} - {rounded}))"
    )


def population_variance(column: str) -> Column:
    """Compute the population variance, returning exactly 0 if all values are equal."""
    return F.expr(f"if(min({column}) = max({column}), 0D, var_pop({column}))")


def sample_std(variance: str, count: str) -> Column:
    """Convert a population variance to a sample standard deviation; null for fewer than two values."""
    return F.expr(f"if({count} > 1, sqrt({variance} * {count} / ({count} - 1)), NULL)")


def ceil_fraction(count: str, fraction: Fraction) -> Column:
    """Compute ceil(count * fraction) with integer arithmetic to avoid floating-point error."""
    return F.expr(
        f"({count} * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
