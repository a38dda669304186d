"""Numeric helpers. Missing values are always null; NaN and infinities are removed on read."""

import functools
import math
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotgrid.functions import ColumnOrName, to_column

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number, and false for null, NaN or infinity."""
    value = to_column(value)
    # Spark orders NaN above infinity, and plain comparisons are pushed down to the Parquet scan.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), to_column(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a string in decimal or scientific notation; null if it is invalid or not finite."""
    text = to_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return functools.reduce(operator.add, columns)


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean_ignoring_nulls(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    non_null_count = total(value.isNotNull().cast("int") for value in values)
    return F.try_divide(
        total(F.coalesce(value, F.lit(0.0)) for value in values), non_null_count
    )


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate the non-null values into a weighted mean; null if their total weight is zero."""
    value = to_column(value)
    weight = to_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def sorted_quantile(sorted_values: ColumnOrName, quantile: float) -> Column:
    """Return a quantile of a sorted array using midpoint interpolation."""
    position = (F.size(sorted_values) - 1) * quantile
    lower_index = F.floor(position).cast("int")
    upper_index = F.ceil(position).cast("int")
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to six decimal places so that floating-point summation order cannot break ties."""
    return F.rint(to_column(value) * 1e6) / 1e6
