"""Exact money arithmetic.

Amounts stay decimal end to end.  Percentages are turned into fractions by
multiplying with the decimal literal ``0.01`` (never by dividing, which would
widen the scale, and never through a float).  ``round`` on a Spark decimal
rounds halves away from zero, which is the rule the settlement uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.schemas import FRACTION, MONEY



def one_percent() -> Column:
    """The decimal literal 0.01."""
    return F.lit(0.01).cast("decimal(3,2)")


def zero() -> Column:
    """Zero as money."""
    return F.lit(0).cast(MONEY)


def money(c: Column) -> Column:
    return c.cast(MONEY)


def fraction(c: Column) -> Column:
    return c.cast(FRACTION)


def z(c: Column) -> Column:
    """The value, or 0 when NULL."""
    return F.coalesce(c, zero())


def whole(c: Column) -> Column:
    """Round to whole units, halves away from zero."""
    return F.round(c, 0)


def percent_of(base: Column, percent: Column) -> Column:
    """``base * percent / 100`` without leaving decimal arithmetic.

    Both operands are narrowed to ``decimal(18,2)`` first so that the product
    keeps every digit instead of being cut to six places.
    """
    return base.cast("decimal(18,2)") * percent.cast("decimal(18,2)") * one_percent()
