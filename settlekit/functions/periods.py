"""The cutoffs a run settles, as column expressions.

A run usually settles one cutoff; a restatement builds the lines of many
cutoffs in one pass.  Operators therefore never compare with a single literal
date: they keep the rows whose own date is one of the run's cutoffs and take
that date as the line's pay date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_periods(c: Column, run) -> Column:
    """True when ``c`` is one of the run's cutoffs (a literal, pushed to the scan), or any date if it takes every date."""
    if run.every_date:
        return c.isNotNull()
    cutoffs = run.cutoffs
    if len(cutoffs) == 1:
        return c == F.lit(cutoffs[0])
    return c.isin(*cutoffs)


def cutoff_array(run) -> Column:
    """The run's cutoffs as an array literal (one entry per period, never data-sized)."""
    return F.array(*[F.lit(c) for c in run.cutoffs])
