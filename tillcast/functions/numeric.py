"""Numeric column expressions shared by the statistical functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = col(col_name).cast("double")
    return when(F.abs(value) < math.inf, value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def square(value: Column) -> Column:
    """Return the squared value as a double."""
    return F.pow(value, 2)


def is_non_constant(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values. Unlike a variance check, this aggregate is exact."""
    return F.min(value) < F.max(value)


def correlation_from_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute the correlation from centred sums of products, clamped to [-1, 1]; null if either variance is zero."""
    denominator = sqrt(sxx * syy)
    return when(
        denominator > 0,
        greatest(lit(-1.0), least(lit(1.0), try_divide(sxy, denominator))),
    )


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r as an aggregate, returning null if either column is constant.

    The columns must be null in the same rows. The built-in ``corr`` raises on a constant column under ANSI mode.
    """
    r = correlation_from_moments(covar_pop(x, y), var_pop(x), var_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), r)
