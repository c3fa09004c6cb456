"""Exact money arithmetic and null-safe ratios.

Money lands as decimal text and is held as double in silver. Arithmetic on it is done on the
decimal value of that text, so half-cent ties round the same way on every engine: a double is
cast to a decimal (Spark converts through its shortest decimal text), computed exactly, and
rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Digits kept of amounts (up to a hundred trillion) and of rates. Products keep at least 16 places, so a sum
# that is rounded to cents is rounded once. Larger amounts have no exact value and count as null: one
# absurd row must not stop a query.
MONEY_TYPE = T.DecimalType(22, 8)
RATE_TYPE = T.DecimalType(16, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """The exact decimal value of a money double."""
    return _col(c).try_cast(MONEY_TYPE)


def rate(c: Column | str) -> Column:
    """The exact decimal value of a rate or share double."""
    return _col(c).try_cast(RATE_TYPE)


def round_half_up(c: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, places)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded numerator / denominator as a double, null when the divisor is zero or null."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in decimal arithmetic, for results rounded afterwards; null when
    the divisor is zero or null. Keep operands narrow so the quotient keeps enough scale."""
    return F.try_divide(numerator, denominator)


def exact_sum(c: Column | str, scale: int = 6, precision: int = 24) -> Column:
    """Order-independent sum of a money column taken at ``scale`` decimals."""
    return F.sum(_col(c).try_cast(T.DecimalType(precision, scale)))
