"""Helpers that avoid re-evaluating expensive expressions such as JSON parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def evaluate_once_per_row(value: Column) -> Column:
    """Wrap `value` in a generator so that downstream filters don't recompute it.

    Predicate pushdown inlines a projected expression into every filter on it, but not a generator's output.
    """
    return F.explode(F.array(value))
