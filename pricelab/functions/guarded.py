"""Arithmetic that yields null instead of raising under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is zero or either side is null."""
    return F.try_divide(num, den)


def simple_return(now: Column, before: Column) -> Column:
    """``(now - before) / before``; null for a null operand or a zero base."""
    return F.try_divide(now - before, before)


def is_number(c: Column) -> Column:
    """True when ``c`` is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def all_numbers(cols) -> Column:
    """True when every column is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(F.col(c) if isinstance(c, str) else c)
    return cond
