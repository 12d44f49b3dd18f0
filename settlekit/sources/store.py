"""Where settlement results live: ledger, summary and summary history, each a
parquet table partitioned by ``pay_date``.

A run replaces one pay date for its partner scope.  Plain parquet has no
``DELETE`` or ``MERGE``, so a replacement stages the surviving and the new rows
of that pay date in a fresh folder and then overwrites exactly that pay date's
partition.  Other pay dates are never touched, a replacement that yields no
rows still clears the old ones, and rows with a NULL partner survive a scoped
replacement.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.config import Run
from settlekit.operators.scope import in_scope
from settlekit.schemas import HISTORY_SCHEMA, LEDGER_SCHEMA, SUMMARY_SCHEMA, names

PROGRESS_SCHEMA = T.StructType([
    T.StructField("cutoff", T.DateType(), True),
    T.StructField("completed_at", T.TimestampNTZType(), True),
    T.StructField("reopened", T.BooleanType(), True),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session names none and runs in local mode is a private
    folder created and registered (as in tests); a cluster must name one.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="settlekit-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/settlekit/{job}-{uuid.uuid4().hex[:12]}"


def _partition(path: str, pay_date: dt.date) -> str:
    return f"{path}/pay_date={pay_date.isoformat()}"


def replace_period(existing: DataFrame, fresh: DataFrame, run: Run) -> DataFrame:
    """Stored rows after replacing the run's pay date for its partner scope.

    Rows of other pay dates, out-of-scope rows and NULL-partner rows of a scoped
    run are kept; in-scope rows of the pay date are exactly ``fresh``.
    """
    scope = in_scope(run, F.col("partner_code"))
    gone = F.col("pay_date") == F.lit(run.cutoff)
    if scope is not None:
        gone = gone & F.coalesce(scope, F.lit(False))
    kept = existing.where(~F.coalesce(gone, F.lit(False)))
    return kept.unionByName(fresh.select(*existing.columns))


class Table:
    """One ``pay_date``-partitioned parquet table of the store."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path).select(*names(self.schema))
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def read_period(self, pay_date: dt.date) -> DataFrame:
        return self.read().where(F.col("pay_date") == F.lit(pay_date))

    def initialise(self, rows: DataFrame) -> None:
        """Write the whole table once (for example a copy of a stored history)."""
        self._by_date(rows).write.mode("overwrite").partitionBy("pay_date").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Add rows to those stored."""
        self._by_date(rows).write.mode("append").partitionBy("pay_date").parquet(self.path)

    def _by_date(self, rows: DataFrame) -> DataFrame:
        """Rows dealt by pay date, so that each date gets few files; a date too large for one task is split."""
        return rows.select(*names(self.schema)).hint("rebalance", F.col("pay_date"))

    def overwrite_periods(self, pay_dates: Sequence[dt.date], rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the given pay dates; one without rows is emptied."""
        self._by_date(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pay_date").parquet(self.path)
        filled = {r["pay_date"] for r in rows.select("pay_date").distinct().collect()}
        for d in set(pay_dates) - filled:
            self.overwrite_period(d, rows.limit(0))

    def overwrite_period(self, pay_date: dt.date, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of one pay date (static partition overwrite)."""
        cols = [c for c in names(self.schema) if c != "pay_date"]
        rows.select(*cols).write.mode("overwrite").parquet(_partition(self.path, pay_date))


class SettlementStore:
    """Ledger, summary, summary history and run progress under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = Table(spark, f"{self.root}/ledger", LEDGER_SCHEMA)
        self.summary = Table(spark, f"{self.root}/summary", SUMMARY_SCHEMA)
        self.history = Table(spark, f"{self.root}/history", HISTORY_SCHEMA)
        self.progress_path = f"{self.root}/progress"

    def register(self, database: str) -> None:
        """Make the stored ledger and summary known as tables of a database, with all their pay dates."""
        for name, table in (("settlement_ledger", self.ledger), ("settlement_summary", self.summary)):
            full = f"{database}.{name}"
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet PARTITIONED BY (pay_date) LOCATION '{table.path}'")
            self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(full)

    def marked(self, name: str) -> DataFrame | None:
        """The rows recorded under a progress name, or None before the first."""
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def mark(self, name: str, key: int) -> None:
        """Durably record one completed step under a progress name."""
        self.spark.range(key, key + 1).write.mode("append").parquet(f"{self.root}/{name}")

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def stage(self, rows: DataFrame, schema: T.StructType) -> tuple[str, DataFrame]:
        """Write rows to a fresh staging folder and read them back (cuts the lineage)."""
        path = self.staging("rows")
        rows.select(*names(schema)).write.mode("overwrite").parquet(path)
        return path, self.spark.read.schema(schema).parquet(path)

    def remove_staging(self, path: str) -> None:
        """Remove a staging folder this store created in the current run."""
        if not path.startswith(f"{self.root}/_staging/"):
            raise ValueError(f"not a staging folder of this store: {path}")
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)

    def replace(self, table: Table, fresh: DataFrame, run: Run) -> str:
        """Stage the pay date's surviving and new rows; return the staged folder."""
        fresh = fresh.select(*names(table.schema))
        if run.partners is None:
            rows = fresh
        else:
            rows = replace_period(table.read_period(run.cutoff), fresh, run)
        path, _ = self.stage(rows, table.schema)
        return path

    def publish(self, table: Table, staged_path: str, pay_date: dt.date) -> None:
        staged = self.spark.read.schema(table.schema).parquet(staged_path)
        table.overwrite_period(pay_date, staged)

    def completed(self) -> list[dt.date]:
        """Cutoffs whose last recorded event is their completion."""
        try:
            rows = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).collect()
        except AnalysisException:
            return []
        last = {r["cutoff"]: r["reopened"] for r in sorted(rows, key=lambda r: r["completed_at"])}
        return sorted(c for c, reopened in last.items() if not reopened)

    def mark_completed(self, *cutoffs: dt.date, reopened: bool = False) -> None:
        """Durably record completed cutoffs, or that they have to be settled again (one small append)."""
        rows = self.spark.range(1).select(
            F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"), F.localtimestamp().alias("completed_at"),
            F.lit(reopened).alias("reopened"))
        rows.write.mode("append").parquet(self.progress_path)


def write_period(store: SettlementStore, table: Table, fresh: DataFrame, run: Run) -> None:
    """Replace the run's pay date in ``table`` for its partner scope with ``fresh``.

    The surviving and new rows are staged first, then exactly that pay date's
    partition is overwritten; the staged copy is removed once published.
    """
    staged = store.replace(table, fresh, run)
    store.publish(table, staged, run.cutoff)
    store.remove_staging(staged)


def history_rows(summary: DataFrame) -> DataFrame:
    """The part of a summary that later periods open from."""
    return summary.select(*names(HISTORY_SCHEMA))

