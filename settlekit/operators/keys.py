"""Lookup keys that must be unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateLookupKey(RuntimeError):
    """A partner or type-mapping key used by the ledger has more than one row."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in two or more rows, with the number of rows (NULL keys are ignored)."""
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def used_violations(lines: DataFrame, partners: DataFrame, gl_mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Duplicated partner codes and mapping keys that the given ledger lines look up."""
    bad_partners = key_violations(partners, ["code"])
    bad_mapping = key_violations(gl_mapping, ["type", "channel"])
    used_partners = bad_partners.join(
        lines.select(F.col("partner_code").alias("code")), "code", "left_semi"
    )
    used_mapping = bad_mapping.join(
        lines.select(F.col("type_code").alias("type"), "channel"), ["type", "channel"], "left_semi"
    )
    return used_partners, used_mapping


def assert_unique_lookups(lines: DataFrame, partners: DataFrame, gl_mapping: DataFrame | None) -> None:
    """Fail when a line would look up an ambiguous partner or mapping key.

    The duplicate keys are found by grouping the (small) dimensions; only
    their existence among the lines is tested, so at most one row comes back.
    Without a mapping only partner codes are checked.
    """
    if gl_mapping is None:
        bad = key_violations(partners, ["code"])
        used_partners = bad.join(lines.select(F.col("partner_code").alias("code")), "code", "left_semi")
        p, m = used_partners.limit(1).collect(), []
    else:
        used_partners, used_mapping = used_violations(lines, partners, gl_mapping)
        p = used_partners.limit(1).collect()
        m = used_mapping.limit(1).collect()
    if p or m:
        detail = []
        if p:
            detail.append(f"partner code {p[0]['code']!r} has {p[0]['copies']} rows")
        if m:
            detail.append(f"mapping key ({m[0]['type']!r}, {m[0]['channel']!r}) has {m[0]['copies']} rows")
        raise DuplicateLookupKey("ambiguous lookup: " + "; ".join(detail))


def counted_keys(dimension: DataFrame, keys: Sequence[str], copies: str) -> DataFrame:
    """One row per key of a lookup table, with the number of its rows in ``copies``."""
    others = [F.max(c).alias(c) for c in dimension.columns if c not in keys]
    return dimension.groupBy(*keys).agg(*others, F.count(F.lit(1)).alias(copies))


def looked_up_once(copies: str, line_kind: str, *key: str) -> Column:
    """A filter for lines joined with :func:`counted_keys`: keeps every line, and fails on a repeated key.

    As a filter it is evaluated whatever columns are read later.  It names the line's
    kind, which only the lines have, so that it cannot move below the join, where keys
    that no line looks up would fail too.
    """
    text = F.concat_ws(" ", F.lit("ambiguous lookup by a line of kind"), line_kind, F.lit("for"), *key)
    return F.when(F.col(copies) > 1, F.raise_error(text).cast("boolean")).otherwise(F.lit(True))
