"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def sum_of_squares(values: Column | str) -> Column:
    return array_sum(F.transform(values, lambda value: value.cast("double") * value))


def append_null(values: Column | str) -> Column:
    """Append a null sentinel, so the null count after exploding gives the number of arrays."""
    return F.concat(values, F.array(F.lit(None)))
