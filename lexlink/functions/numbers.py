"""Strict integer parsing: optional sign, ASCII digits, signed 64-bit range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_bigint(col: Column) -> Column:
    """The integer a string spells, or NULL if it is no integer or out of range.

    ``00042`` is 42. No white space, decimal point, exponent or grouping is
    accepted; values beyond signed 64 bits give NULL instead of wrapping.
    """
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))
