"""Numeric column helpers that handle nulls, non-finite values and string parsing."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match plain decimal numbers only. A cast alone would also accept "NaN", "5d" and hexadecimal notation.
_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def present(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this predicate is pushed down to the file scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity. The result is never null."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite double, or return null if invalid. Surrounding whitespace is ignored."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer, or return null if invalid."""
    return F.when(text.rlike(r"^[+-]?\d++\z"), text.try_cast("long"))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(100.0 * part, total)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to a weighted mean, excluding null values and their weights."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
