"""Typed, normalised access to the raw settlement inputs.

Every input is read with its declared types and every ``''`` in a string column
becomes NULL; all other values, spaces and case included, are kept.  Bonus
results whose value is not a decimal number are set aside (quarantined) rather
than paid or lost.  Commission items re-delivered as exact copies share an
``id``; operators keep one row per id after their period filter, so the filter
still reaches the parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.text import blank_to_null, is_decimal_text, not_a_number
from settlekit.schemas import INPUT_SCHEMAS, SETTLEMENT_INPUTS, names

QUARANTINE_REASON = "not a number"

# The column each fact table is settled by; the typed copies are partitioned by it.
PERIOD_COLUMN = {
    "bonus_results": "calculate_date",
    "commissions": "pay_date",
    "adjustments": "cutoff_date",
    "releases": "cutoff_date",
    "prior_summaries": "pay_date",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One input with its declared column types and ``''`` as NULL."""
    path = os.path.join(input_dir, f"{name}.parquet")
    return blank_to_null(spark.read.schema(INPUT_SCHEMAS[name]).parquet(path))


def distinct_items(commissions: DataFrame, *columns: str) -> DataFrame:
    """One row per commission id, with ``id`` and the given columns (all when none).

    Re-delivered copies are identical rows, so removing exact repeats of the
    projected columns (``id`` among them) keeps one row per id.  Projecting
    first keeps unused columns out of the scan and the shuffle; grouping by
    the row keeps the work in a hash aggregation (keeping the first row per id
    would need a sort), spread by the row hash, which the unique id dominates.
    """
    if columns:
        commissions = commissions.select("id", *[c for c in columns if c != "id"])
    return commissions.distinct()


def bonus_quarantine(bonus_results: DataFrame) -> DataFrame:
    """Results whose value is present but not a decimal number, with the reason."""
    return bonus_results.where(not_a_number(F.col("result_value"))).withColumn(
        "reason", F.lit(QUARANTINE_REASON)
    )


def payable_bonus_results(bonus_results: DataFrame) -> DataFrame:
    """Results whose value is a number or missing; these may become bonus lines."""
    return bonus_results.where(F.col("result_value").isNull() | is_decimal_text(F.col("result_value")))


@dataclass(frozen=True)
class Inputs:
    """The eleven settlement inputs (plus the request queue when present)."""

    partners: DataFrame
    gl_mapping: DataFrame
    schemes: DataFrame
    scheme_calendar: DataFrame
    cutoff_calendar: DataFrame
    bonus_results: DataFrame
    commissions: DataFrame
    adjustments: DataFrame
    holds: DataFrame
    releases: DataFrame
    prior_summaries: DataFrame
    run_requests: DataFrame | None = None

    def replace(self, **tables: DataFrame) -> "Inputs":
        values = {n: getattr(self, n) for n in (*SETTLEMENT_INPUTS, "run_requests")}
        values.update(tables)
        return Inputs(**values)


def load_inputs(spark: SparkSession, input_dir: str) -> Inputs:
    """Scan the inputs lazily with declared types; nothing is read until an action."""
    tables = {n: read_table(spark, input_dir, n) for n in SETTLEMENT_INPUTS}
    try:
        requests = read_table(spark, input_dir, "run_requests")
    except AnalysisException:  # the queue is optional
        requests = None
    return Inputs(**tables, run_requests=requests)


def load_tables(spark: SparkSession, database: str) -> Inputs:
    """The inputs from the catalogue tables of a database, typed like :func:`load_inputs`."""
    def typed(name: str) -> DataFrame:
        fields = INPUT_SCHEMAS[name].fields
        return blank_to_null(spark.table(f"{database}.{name}").select(*[F.col(f.name).cast(f.dataType) for f in fields]))

    requests = typed("run_requests") if spark.catalog.tableExists(f"{database}.run_requests") else None
    return Inputs(**{n: typed(n) for n in SETTLEMENT_INPUTS}, run_requests=requests)


def register_inputs(spark: SparkSession, input_dir: str, database: str) -> None:
    """Make the settlement inputs of a folder known as tables of a database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in SETTLEMENT_INPUTS:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{input_dir}/{name}.parquet'")


def load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per input: rows read, quarantined bonus results, dropped commission copies, rows loaded."""
    parts = []
    for name in SETTLEMENT_INPUTS:
        df = read_table(spark, input_dir, name)
        if name == "bonus_results":
            counts = df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(not_a_number(F.col("result_value"))).alias("quarantined"),
                F.lit(0).cast("bigint").alias("dropped_copies"),
            )
        elif name == "commissions":
            per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            counts = per_id.agg(
                F.sum("n").cast("bigint").alias("rows_read"),
                F.lit(0).cast("bigint").alias("quarantined"),
                F.sum(F.col("n") - 1).cast("bigint").alias("dropped_copies"),
            )
        else:
            counts = df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.lit(0).cast("bigint").alias("quarantined"),
                F.lit(0).cast("bigint").alias("dropped_copies"),
            )
        parts.append(counts.select(F.lit(name).alias("table_name"), "*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "table_name",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        F.coalesce("dropped_copies", F.lit(0)).cast("bigint").alias("dropped_copies"),
        (
            F.coalesce("rows_read", F.lit(0)) - F.coalesce("quarantined", F.lit(0))
            - F.coalesce("dropped_copies", F.lit(0))
        ).cast("bigint").alias("rows_loaded"),
    )


def write_normalised(spark: SparkSession, input_dir: str, out_dir: str) -> Inputs:
    """Write typed, normalised copies of the inputs and return them as new inputs.

    Fact tables are partitioned by the date they are settled on, so a run for
    one cutoff reads only that cutoff's files.  Commission copies are dropped
    and unparseable bonus results go to ``bonus_quarantine`` instead.
    """
    src = load_inputs(spark, input_dir)
    out = {}
    for name in (*SETTLEMENT_INPUTS, "run_requests"):
        df = getattr(src, name)
        if df is None:
            continue
        if name == "commissions":
            df = distinct_items(df)
        if name == "bonus_results":
            bonus_quarantine(df).write.mode("overwrite").parquet(os.path.join(out_dir, "bonus_quarantine"))
            df = payable_bonus_results(df)
        writer = df.write.mode("overwrite")
        part = PERIOD_COLUMN.get(name)
        if part:
            writer = writer.partitionBy(part)
        path = os.path.join(out_dir, name)
        writer.parquet(path)
        out[name] = read_written(spark, path, name)
    return Inputs(**out)


def read_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a typed copy written by :func:`write_normalised` in declared column order."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*names(schema))
