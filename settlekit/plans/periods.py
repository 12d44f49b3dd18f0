"""Runs over a store: reruns, period replays, history restatements that can be
resumed after a stop, and the queue of settlement requests."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.config import AS_WRITTEN, CORRECTED, Policy, Run
from settlekit.operators.scope import parse_partner_list
from settlekit.operators.summary import SETTLEMENT_CUTOFF
from settlekit.operators.keys import assert_unique_lookups
from settlekit.plans.request_queue import log_rows, serve
from settlekit.plans.restatement import settle_history
from settlekit.plans.settle import Prepared, Settlement, prepare, publish_period, settle_period, stage_typed_ledger
from settlekit.schemas import HISTORY_SCHEMA, LEDGER_SCHEMA, SERVED_SCHEMA, SETTLEMENT_INPUTS, SUMMARY_SCHEMA, names
from settlekit.sources.inputs import Inputs
from settlekit.sources.store import SettlementStore, checkpoint_root

# Called after each completed period with its cutoff; lets callers observe or stop a run.
PeriodHook = Callable[[dt.date], None]


def start_history(store: SettlementStore, inputs: Inputs) -> None:
    """Seed the store's summary history with the stored summaries as delivered."""
    store.history.initialise(inputs.prior_summaries.select(*names(HISTORY_SCHEMA)))


def merge_summary_history(history: DataFrame, summary: DataFrame, pay_date: dt.date) -> DataFrame:
    """History after upserting one settled period: the pay date's rows are replaced."""
    kept = history.where(F.col("pay_date") != F.lit(pay_date))
    return kept.unionByName(summary.select(*names(HISTORY_SCHEMA)))


def rerun(
    spark: SparkSession, inputs: Inputs, run: Run, store: SettlementStore, policy: Policy = AS_WRITTEN
) -> Settlement:
    """Rerun a settled cutoff for the run's partners; other stored rows stay as they are."""
    if run.partners is None:
        raise ValueError("a rerun needs a partner list")
    return settle_period(spark, inputs, run, store, policy)


def history_view(inputs: Inputs, store: SettlementStore, done: Sequence[dt.date]) -> DataFrame:
    """What a period opens from: the delivered summaries, with every pay date
    already settled in this store replaced by the store's summary rows."""
    done = sorted(done)
    delivered = inputs.prior_summaries.select(*names(HISTORY_SCHEMA))
    if not done:
        return delivered
    settled = store.summary.read().where(F.col("pay_date").isin(*done)).select(*names(HISTORY_SCHEMA))
    return delivered.where(~F.col("pay_date").isin(*done)).unionByName(settled)


def settle_periods(
    spark: SparkSession,
    inputs: Inputs,
    runs: Sequence[Run],
    store: SettlementStore,
    policy: Policy = AS_WRITTEN,
    on_period: PeriodHook | None = None,
) -> DataFrame:
    """Settle consecutive cutoffs in order, each opening from the summaries the
    periods before it stored.

    The typed lines of a period do not depend on earlier periods, so those of
    all periods are built in one pass, written once (partitioned by pay date)
    and checked for ambiguous lookups before any period is published.  Then
    each period in turn is summarised from its own lines and the history so
    far, its ledger and summary are stored, and it is recorded as completed.
    A restart skips completed periods and redoes an interrupted one in full:
    a period only reads history at earlier pay dates, which are final once
    recorded.  A period added before completed ones reopens all later ones of the
    store, since their balances follow from it.
    """
    if not runs:
        return store.summary.read()
    first = runs[0]
    if any(r.partners is not None or (r.user, r.run_ts) != (first.user, first.run_ts) for r in runs):
        raise ValueError("a period sequence settles all partners with one user and run time")
    runs, todo, done = _open_runs(store, runs)
    if todo:
        batch = first.for_cutoffs([r.cutoff for r in runs])
        lines = _period_lines(spark, inputs, batch, store, policy)
        parts = _prepared_parts(spark, inputs, batch, store, policy)
        for run in todo:
            def one(df: DataFrame | None, d=run.cutoff) -> DataFrame | None:
                return None if df is None else df.where(F.col("pay_date") == F.lit(d))

            typed = one(lines)
            prepared = Prepared(one(parts.previous), one(parts.payout_holds), one(parts.payout_releases))
            publish_period(
                spark, inputs, run, store, typed, policy,
                history=history_view(inputs, store, done), prepared=prepared,
            )
            store.mark_completed(run.cutoff)
            done.add(run.cutoff)
            if on_period is not None:
                on_period(run.cutoff)
    return store.summary.read()


def _open_runs(store: SettlementStore, runs: Sequence[Run]) -> tuple[list[Run], list[Run], set[dt.date]]:
    """All runs in order, those still to do, and the completed cutoffs.

    A period added before completed ones reopens all later ones of the store.
    """
    runs = sorted(runs, key=lambda r: r.cutoff)
    done = set(store.completed())
    todo = [r for r in runs if r.cutoff not in done]
    later = sorted(c for c in done if todo and c > todo[0].cutoff)
    if later:
        store.mark_completed(*later, reopened=True)
        done -= set(later)
        runs = sorted([*runs, *(runs[0].with_cutoff(c) for c in later if c not in {r.cutoff for r in runs})], key=lambda r: r.cutoff)
        todo = [r for r in runs if r.cutoff not in done]
    return runs, todo, done


def _period_lines(spark: SparkSession, inputs: Inputs, batch: Run, store: SettlementStore, policy: Policy) -> DataFrame:
    """Typed lines of every cutoff of ``batch``; each cutoff's are written once per store."""
    path = f"{store.root}/lines"
    missing = _not_prepared(spark, f"{store.root}/lines_done", batch)
    if missing:
        new = batch.for_cutoffs(missing)
        staged, typed = stage_typed_ledger(store, inputs, new, policy)
        _write_dates(typed, path)
        store.remove_staging(staged)
        lines = spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*names(LEDGER_SCHEMA))
        assert_unique_lookups(lines.where(F.col("pay_date").isin(missing)), inputs.partners, inputs.gl_mapping)
        _mark_prepared(spark, f"{store.root}/lines_done", missing)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*names(LEDGER_SCHEMA))


def _prepared_parts(spark: SparkSession, inputs: Inputs, batch: Run, store: SettlementStore, policy: Policy) -> Prepared:
    """Previous cutoffs, active payout holds and payout releases of every cutoff
    of ``batch``; each cutoff's are written once per store (partitioned by pay date)."""
    missing = _not_prepared(spark, f"{store.root}/prepared_done", batch)
    parts = prepare(inputs, batch.for_cutoffs(missing) if missing else batch, policy)
    tables = {"previous": parts.previous, "payout_holds": parts.payout_holds, "payout_releases": parts.payout_releases}
    if missing:
        for name, df in tables.items():
            if df is not None:
                _write_dates(df, f"{store.root}/{name}")
        _mark_prepared(spark, f"{store.root}/prepared_done", missing)
    return Prepared(**{
        name: None if df is None else spark.read.schema(df.schema).parquet(f"{store.root}/{name}").select(*df.columns)
        for name, df in tables.items()})


def _write_dates(df: DataFrame, path: str) -> None:
    """Write the pay dates of ``df``, each to few files; other pay dates of the table stay."""
    df.hint("rebalance", F.col("pay_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pay_date").parquet(path)


def _not_prepared(spark: SparkSession, marker: str, batch: Run) -> list[dt.date]:
    """The cutoffs of ``batch`` that ``marker`` does not list."""
    try:
        ready = {r["cutoff"] for r in spark.read.schema("cutoff date").parquet(marker).collect()}
    except AnalysisException:
        ready = set()
    return sorted({batch.cutoff, *batch.also} - ready)


def _mark_prepared(spark: SparkSession, marker: str, cutoffs: list[dt.date]) -> None:
    spark.createDataFrame([(c,) for c in cutoffs], "cutoff date").write.mode("append").parquet(marker)


def settlement_cutoffs(cutoff_calendar: DataFrame, first: dt.date, last: dt.date) -> list[dt.date]:
    """Distinct settlement cutoffs of the calendar within ``[first, last]``, in order.

    Only the distinct dates come to the driver: one per period.
    """
    rows = (
        cutoff_calendar.where(
            (F.col("cutoff_type") == SETTLEMENT_CUTOFF)
            & F.col("cutoff_date").between(F.lit(first), F.lit(last))
        )
        .select("cutoff_date").distinct().collect()
    )
    return sorted(r["cutoff_date"] for r in rows)


def input_version(spark: SparkSession, input_dir: str) -> str:
    """Changes whenever a file of the input tables is added, removed or rewritten.

    Only the listing is read, not the files.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{input_dir}/{name}.parquet" for name in SETTLEMENT_INPUTS])
    found = listed.select(F.xxhash64("path", "modificationTime", "length").alias("file")).agg(
        F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


def durable_store(spark: SparkSession, job: str, *key: object) -> SettlementStore:
    """The store of a resumable job: the same job, inputs and parameters always
    map to the same folder under the checkpoint root, so a restart finds its
    progress."""
    h = hashlib.sha256(repr((job, *key)).encode()).hexdigest()[:20]
    return SettlementStore(spark, f"{checkpoint_root(spark)}/settlekit/{job}-{h}")


def restate(
    spark: SparkSession,
    inputs: Inputs,
    first: dt.date,
    last: dt.date,
    user: str,
    run_ts: dt.datetime,
    policy: Policy,
    store: SettlementStore,
    on_period: PeriodHook | None = None,
) -> DataFrame:
    """Restate every settlement cutoff between ``first`` and ``last``, resumable.

    The fact tables are scanned once, when the typed lines of all periods are
    built together.  Under the corrected policy the balances of all open periods
    also follow together, from what the last completed ones stored; then each period
    in turn is stored and recorded as completed.  Starting again with the same store
    continues after the last completed cutoff.
    """
    runs = [Run(c, user, run_ts) for c in settlement_cutoffs(inputs.cutoff_calendar, first, last)]
    if policy != CORRECTED:
        return settle_periods(spark, inputs, runs, store, policy, on_period)
    _, todo, done = _open_runs(store, runs)
    if todo:
        batch = todo[0].for_cutoffs([r.cutoff for r in todo])
        typed = _period_lines(spark, inputs, batch, store, policy).where(F.col("pay_date").isin(*batch.cutoffs))
        opened = inputs.replace(prior_summaries=history_view(inputs, store, done))
        settled, staged = settle_history(store, typed, opened, batch)
        summaries = store.staging("summaries")
        _write_dates(settled.summary, summaries)
        store.ledger.overwrite_periods(batch.cutoffs, settled.ledger)
        rows = spark.read.schema(SUMMARY_SCHEMA).parquet(summaries)
        for cutoff in batch.cutoffs:
            store.summary.overwrite_period(cutoff, rows.where(F.col("pay_date") == F.lit(cutoff)))
            store.mark_completed(cutoff)
            if on_period is not None:
                on_period(cutoff)
        for folder in (*staged, summaries):
            store.remove_staging(folder)
    return store.summary.read()


def settle_next(
    spark: SparkSession,
    inputs: Inputs,
    cutoff: dt.date,
    partner_list: str | None,
    user: str,
    run_ts: dt.datetime,
    store: SettlementStore,
    policy: Policy = AS_WRITTEN,
) -> Settlement:
    """Settle a cutoff on a lasting store, opening from what earlier calls stored.

    ``partner_list`` is the request's text: NULL or empty settles everyone, a
    list its partners, and a list that names no one changes nothing.  The
    first call copies the delivered summaries into the store; afterwards every
    call replaces its own rows there, and later periods open from them.
    """
    if store.marked("history_started") is None:
        start_history(store, inputs)
        store.mark("history_started", 0)
    partners = parse_partner_list(partner_list)
    if partners == ():
        return Settlement(store.ledger.read_period(cutoff), store.summary.read_period(cutoff))
    run = Run(cutoff, user, run_ts, partners)
    return settle_period(spark, inputs, run, store, policy, history=store.history.read(), update_history=True)


def process_requests(spark: SparkSession, inputs: Inputs, requests: DataFrame, store: SettlementStore) -> DataFrame:
    """Serve the settlement requests that the store has not served yet, by request
    time, and return the stored summary.

    Each request sees the results of those before it.  What each one stored is also
    kept on its own (see :func:`served_rows`).
    """
    serve(spark, inputs, requests, store)
    return store.summary.read()


def served_rows(spark: SparkSession, store: SettlementStore) -> DataFrame:
    """The balances and transfers that each request stored when it was served."""
    return log_rows(spark, store).select(*names(SERVED_SCHEMA))
