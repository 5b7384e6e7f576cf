"""Numeric policy: money is summed as decimals, shares are doubles, rounding is half-up.

Tills send money as doubles with two decimals. Summing them as DECIMAL keeps the
sums exact, so rounding a sum to one or two decimals never flips on a
representation error. Shares and allocations involve division and stay DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import col_of

MONEY = T.DecimalType(28, 6)


def dec(c: Column | str) -> Column:
    """A money value as an exact decimal."""
    return col_of(c).cast(MONEY)


def dsum(c: Column | str) -> Column:
    """Exact sum of a money column."""
    return F.sum(dec(c))


def rnd(c: Column | str, digits: int = 2) -> Column:
    """Round half-up and return DOUBLE (decimal input rounds exactly)."""
    return F.round(col_of(c), digits).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """100 * num / den, 0 unless the denominator is positive."""
    return F.when(den > 0, F.lit(100.0) * num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def format_measure(c: Column | str, kind: str) -> Column:
    """Display text: 'percent' gives '12.34%', 'money' gives '$ 1,234.5', 'count' gives '1,234'."""
    c = col_of(c)
    if kind == "percent":
        return F.concat(F.format_number(c, 2), F.lit("%"))
    if kind == "money":
        return F.concat(F.lit("$ "), F.format_number(c, 1))
    if kind == "count":
        return F.format_number(c, 0)
    raise ValueError(f"unknown kind {kind!r}")


def parse_display_number(c: Column | str) -> Column:
    """Read display text such as '$ 1,234.5' or '12.34%' back as a number (NULL if not one)."""
    return F.regexp_replace(col_of(c), r"[$,%\s]", "").try_cast("double")


def parse_percent(c: Column | str) -> Column:
    """Percent text ('12.34%') as a fraction (0.1234)."""
    return parse_display_number(c) / F.lit(100.0)
