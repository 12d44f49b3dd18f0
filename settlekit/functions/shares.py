"""Sharing an amount among rows so that the parts add up to the cent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.money import money


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(18,0)")


def largest_remainders(rows: DataFrame, keys: Sequence[str], total: str, weight: str, ties: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: each row's part of ``total``, in proportion to ``weight``.

    ``total`` is the same on all rows of a group and ``weight`` is above 0.  Exact
    parts are cut to whole cents towards zero; the cents still missing go one each
    to the rows that lost most, then by ``ties``.  Integers throughout, so the parts
    of a group add up exactly.
    """
    group = Window.partitionBy(*keys)
    scaled = rows.withColumns({"_total": F.abs(_cents(F.col(total))), "_weight": _cents(F.col(weight))}).withColumn("_all", F.sum("_weight").over(group))
    product = F.col("_total") * F.col("_weight")
    cut = scaled.withColumn("_lost", product % F.col("_all")).withColumn("_part", ((product - F.col("_lost")) / F.col("_all")).cast("decimal(18,0)"))
    order = group.orderBy(F.desc("_lost"), *ties)
    extra = F.row_number().over(order) <= F.col("_total") - F.sum("_part").over(group)
    cents = (F.col("_part") + extra.cast("int")) * F.when(F.col(total) < 0, -1).otherwise(1)
    return cut.withColumn(name, money(cents.cast("decimal(20,2)") * F.lit(0.01).cast("decimal(3,2)"))).drop("_total", "_weight", "_all", "_lost", "_part")
