"""Text normalisation and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as the settlement accepts it: optional spaces, an optional
# sign, digits with an optional fraction, an optional exponent, optional spaces.
DECIMAL_TEXT = r"^ *[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)? *$"


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn ``''`` into NULL in every string column; other values are kept as they are.

    The projection is passed as SQL expressions, one call for all columns.
    """
    return df.selectExpr(*[
        f"nullif(`{f.name}`, '') AS `{f.name}`" if isinstance(f.dataType, T.StringType) else f"`{f.name}`"
        for f in df.schema.fields
    ])


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def conform(df: DataFrame, schema: T.StructType, fixed: dict[str, str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: present columns are cast, absent ones are
    NULL, and ``fixed`` gives SQL expressions for some columns."""
    fixed = fixed or {}
    have = set(df.columns)
    exprs = []
    for f in schema.fields:
        t = f.dataType.simpleString()
        if f.name in fixed:
            exprs.append(f"CAST({fixed[f.name]} AS {t}) AS `{f.name}`")
        elif f.name in have:
            exprs.append(f"CAST(`{f.name}` AS {t}) AS `{f.name}`")
        else:
            exprs.append(f"CAST(NULL AS {t}) AS `{f.name}`")
    return df.selectExpr(*exprs)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def not_a_number(c: Column) -> Column:
    """True for a present value that is not a decimal number (NULL is not bad)."""
    return c.isNotNull() & ~is_decimal_text(c)


def split_codes(c: Column) -> Column:
    """Comma-separated codes -> array of distinct, space-trimmed, non-empty codes."""
    items = F.transform(F.split(c, ","), lambda s: F.trim(s))
    return F.array_distinct(F.filter(items, lambda s: s != F.lit("")))
