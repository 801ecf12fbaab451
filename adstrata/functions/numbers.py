"""Arithmetic on dollar values, which can be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    nanvl,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, and false (never null) for null, NaN or infinite values."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), _to_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def effective_weight(value: Column | str, weight: Column | str) -> Column:
    """Return the weight to use in a weighted mean, or null if the value is null."""
    return when(isnotnull(value), _to_column(weight))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate function: return the weighted mean of non-null values, or null if they have no weight."""
    return try_divide(
        F.sum(_to_column(value) * _to_column(weight)),
        F.sum(effective_weight(value, weight)),
    )


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as a dollar string, such as ``$1234.50`` or ``$-3.00``."""
    return format_string("$%.2f", amount)
