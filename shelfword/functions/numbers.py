"""Strict numeric parsing. A plain cast would also accept "NaN", "1d" and " 7 "."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?\z"


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null on invalid input or overflow."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def to_long(text: Column) -> Column:
    """Parse an optionally signed digit string as a 64-bit integer, returning null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_whole_number(text: Column) -> Column:
    """Like ``to_long``, but also accept whole numbers written as "12.0" or "1e3"."""
    decimal_value = F.when(
        text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(38, 18)")
    )
    return F.coalesce(
        to_long(text), F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
    )
