"""Partner scope of a run: who a rerun touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.config import Run
from settlekit.functions.text import split_codes


def parse_partner_list(text: str | None) -> tuple[str, ...] | None:
    """Split a request's partner list the way :func:`partner_scope` does.

    NULL or ``''`` selects everyone (``None``); otherwise the distinct,
    space-trimmed, non-empty codes in first-seen order, which may be empty.
    """
    if text is None or text == "":
        return None
    seen: dict[str, None] = {}
    for item in text.split(","):
        code = item.strip(" ")
        if code:
            seen.setdefault(code, None)
    return tuple(seen)


def partner_scope(requests: DataFrame, list_col: str = "partner_list") -> DataFrame:
    """One row per request and selected partner code.

    A NULL or empty list selects everyone: one row with a NULL code and
    ``select_all`` true.  A list with no non-empty item selects no one.
    """
    everyone = F.col(list_col).isNull() | (F.col(list_col) == "")
    codes = F.when(everyone, F.array(F.lit(None).cast("string"))).otherwise(split_codes(F.col(list_col)))
    return requests.select(
        "request_id",
        "cutoff_date",
        F.explode(codes).alias("partner_code"),
        everyone.alias("select_all"),
    )


def in_scope(run: Run, code: Column) -> Column | None:
    """Predicate for rows inside the run's scope, or None when everyone is in scope."""
    if run.partners is None:
        return None
    if not run.partners:
        return F.lit(False)
    return code.isin(*run.partners)


def scope_filter(df: DataFrame, run: Run, key: str = "partner_code") -> DataFrame:
    """All rows (NULL partners included) for an all-partner run, else the listed partners.

    The list is a run parameter, so it is applied as a literal ``IN`` that the
    parquet scan can use; no join and no broadcast are needed.
    """
    cond = in_scope(run, F.col(key))
    return df if cond is None else df.where(cond)
