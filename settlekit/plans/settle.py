"""Settling one cutoff, lazily or into a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlekit.config import AS_WRITTEN, Policy, Run
from settlekit.operators.holds import (
    PAYOUT_HOLD, active_holds, apply_partner_holds, component_hold_lines, hold_base,
    partner_hold_lines, release_lines,
)
from settlekit.operators.keys import DuplicateLookupKey, assert_unique_lookups
from settlekit.operators.ledger import (
    adhoc_lines, assemble_ledger, bonus_lines, commission_classify, commission_eligibility,
    commission_lines, enrich_lines, line_tax,
)
from settlekit.operators.summary import (
    bucket_lines, closing_balance, finish_summary, opening_balances, payout_and_debt,
    period_summary, previous_cutoff,
)
from settlekit.schemas import LEDGER_SCHEMA, SUMMARY_SCHEMA
from settlekit.sources.inputs import Inputs
from settlekit.sources.store import SettlementStore, history_rows, replace_period


@dataclass(frozen=True)
class Settlement:
    ledger: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class LineSets:
    """The five line sets of a cutoff before assembly."""

    bonus: DataFrame
    commission: DataFrame
    adhoc: DataFrame
    component_holds: DataFrame
    releases: DataFrame

    def all(self) -> list[DataFrame]:
        return [self.bonus, self.commission, self.adhoc, self.component_holds, self.releases]


def line_sets(
    inputs: Inputs, run: Run, policy: Policy = AS_WRITTEN, keep: Callable[[DataFrame], DataFrame] | None = None
) -> LineSets:
    """The line sets of the run's cutoffs.

    Commission lines are read twice, as lines and as a base of holds; ``keep`` may store
    them, so that the items are summed once."""
    bonus = bonus_lines(inputs.bonus_results, inputs.schemes, run)
    eligibility = commission_eligibility(inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping, run)
    commission = commission_lines(commission_classify(inputs.commissions, run), eligibility, run, policy)
    if keep is not None:
        commission = keep(commission)
    adhoc = adhoc_lines(inputs.adjustments, inputs.partners, run, policy)
    base = hold_base([bonus, commission, adhoc])
    holds = component_hold_lines(active_holds(inputs.holds, run), base, run)
    releases = release_lines(inputs.releases, inputs.holds, run)
    return LineSets(bonus, commission, adhoc, holds, releases)


def typed_ledger(
    inputs: Inputs, run: Run, policy: Policy = AS_WRITTEN, check: bool = False, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Assembled, enriched and taxed lines of the cutoff (no payout-hold lines).

    With ``check``, ambiguous lookups fail the job that reads them; ``keep`` is that of :func:`line_sets`."""
    raw = assemble_ledger(line_sets(inputs, run, policy, keep).all(), run)
    return line_tax(enrich_lines(raw, inputs.partners, inputs.gl_mapping, check))


def stage_typed_ledger(store: SettlementStore, inputs: Inputs, run: Run, policy: Policy) -> tuple[str, DataFrame]:
    """Stage the typed lines of many cutoffs; the commission items are read and summed once."""
    folders = []

    def keep(rows: DataFrame) -> DataFrame:
        path, copy = store.stage(rows, rows.schema)
        folders.append(path)
        return copy

    staged = store.stage(typed_ledger(inputs, run, policy, keep=keep), LEDGER_SCHEMA)
    for path in folders:
        store.remove_staging(path)
    return staged


@dataclass(frozen=True)
class Prepared:
    """Parts of a cutoff's summary step that do not depend on earlier periods,
    computed once for many cutoffs (each keeps ``pay_date``)."""

    previous: DataFrame | None = None  # previous_cutoff rows
    payout_holds: DataFrame | None = None  # active_holds rows
    payout_releases: DataFrame | None = None  # assembled payout-release lines


def prepare(inputs: Inputs, run: Run, policy: Policy) -> Prepared:
    """The period-independent parts for all of the run's cutoffs."""
    if not policy.partner_holds:
        return Prepared(previous=previous_cutoff(inputs.cutoff_calendar, run))
    released = release_lines(inputs.releases, inputs.holds, run, holding_type=PAYOUT_HOLD)
    return Prepared(
        previous=previous_cutoff(inputs.cutoff_calendar, run),
        payout_holds=active_holds(inputs.holds, run),
        payout_releases=assemble_ledger([released], run),
    )


def _closed_summary(
    typed: DataFrame, inputs: Inputs, run: Run, policy: Policy, history: DataFrame, prepared: Prepared | None = None
) -> DataFrame:
    previous = prepared.previous if prepared and prepared.previous is not None else previous_cutoff(inputs.cutoff_calendar, run)
    opening = opening_balances(history, previous, run, policy)
    return closing_balance(period_summary(bucket_lines(typed), opening, inputs.partners, policy))


def payout_lines(closed: DataFrame, inputs: Inputs, run: Run, prepared: Prepared | None = None) -> DataFrame:
    """Payout-hold lines and their releases (not enriched, untyped)."""
    if prepared is not None and prepared.payout_holds is not None:
        holds = partner_hold_lines(prepared.payout_holds, closed, inputs.partners, run)
        return assemble_ledger([holds], run).unionByName(prepared.payout_releases)
    holds = partner_hold_lines(active_holds(inputs.holds, run), closed, inputs.partners, run)
    released = release_lines(inputs.releases, inputs.holds, run, holding_type=PAYOUT_HOLD)
    return assemble_ledger([holds, released], run)


def _final_summary(closed: DataFrame, extra: DataFrame | None, run: Run) -> DataFrame:
    s = closed if extra is None else apply_partner_holds(closed, extra)
    return finish_summary(payout_and_debt(s), run)


@dataclass(frozen=True)
class SettlementParts:
    """The stages of one lazily settled cutoff."""

    typed: DataFrame  # enriched, taxed lines
    closed: DataFrame  # summary after closing balance, before payout holds and transfer
    payout_lines: DataFrame | None  # payout-hold and payout-release lines, when applied
    ledger: DataFrame
    summary: DataFrame


def settle_parts(
    inputs: Inputs, run: Run, policy: Policy = AS_WRITTEN, history: DataFrame | None = None, check: bool = False
) -> SettlementParts:
    history = inputs.prior_summaries if history is None else history
    typed = typed_ledger(inputs, run, policy, check)
    closed = _closed_summary(typed, inputs, run, policy, history)
    extra = payout_lines(closed, inputs, run) if policy.partner_holds else None
    ledger = typed if extra is None else typed.unionByName(extra)
    return SettlementParts(typed, closed, extra, ledger, _final_summary(closed, extra, run))


def settle(inputs: Inputs, run: Run, policy: Policy = AS_WRITTEN, history: DataFrame | None = None) -> Settlement:
    """The ledger and summary of one cutoff as lazy DataFrames (nothing is stored).

    ``history`` is what openings are read from; by default the stored
    summaries of the inputs.
    """
    parts = settle_parts(inputs, run, policy, history)
    return Settlement(ledger=parts.ledger, summary=parts.summary)


def settle_period(
    spark: SparkSession,
    inputs: Inputs,
    run: Run,
    store: SettlementStore,
    policy: Policy = AS_WRITTEN,
    history: DataFrame | None = None,
    update_history: bool = False,
) -> Settlement:
    """Settle one cutoff and store it, replacing the pay date for the run's scope.

    The typed lines are staged first; the run fails before anything is
    published when a line looks up an ambiguous partner or mapping key.  The
    summary is computed from the staged lines and staged too; then the ledger and
    the summary are published, in that order, and the staged copies are removed
    once both succeeded.  With ``update_history`` the summary history that later periods
    open from is replaced for the same pay date and scope.
    """
    path, typed = store.stage(typed_ledger(inputs, run, policy), LEDGER_SCHEMA)
    try:
        assert_unique_lookups(typed, inputs.partners, inputs.gl_mapping)
    except DuplicateLookupKey:
        store.remove_staging(path)
        raise
    return publish_period(spark, inputs, run, store, typed, policy, history, update_history, [path])


def publish_period(
    spark: SparkSession,
    inputs: Inputs,
    run: Run,
    store: SettlementStore,
    typed: DataFrame,
    policy: Policy = AS_WRITTEN,
    history: DataFrame | None = None,
    update_history: bool = False,
    staged: list[str] | None = None,
    prepared: Prepared | None = None,
) -> Settlement:
    """Summarise already materialised typed lines of one cutoff and publish
    ledger and summary (and the history with ``update_history``) for the run's
    scope, in that order.

    Everything to be published is staged first, so a run that fails while
    computing leaves the stored period as it was.  ``staged`` folders are removed
    once all is published; a run stopped while publishing is repaired by running
    it again."""
    history = inputs.prior_summaries if history is None else history
    staged = list(staged or [])

    def stage(rows: DataFrame, schema: StructType) -> DataFrame:
        path, copy = store.stage(rows, schema)
        staged.append(path)
        return copy

    closed = _closed_summary(typed, inputs, run, policy, history, prepared)
    ledger, extra = typed, None
    if policy.partner_holds:
        # Payout-hold lines and the final summary both read the closed summary;
        # keep it for the period instead of computing it twice (recomputed from
        # lineage if an executor is lost).
        closed = closed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if policy.partner_holds:
            extra = stage(payout_lines(closed, inputs, run, prepared), LEDGER_SCHEMA)
            ledger = typed.unionByName(extra)
        summary = stage(_final_summary(closed, extra, run), SUMMARY_SCHEMA)
    finally:
        closed.unpersist()
    ready = [(store.ledger, ledger), (store.summary, summary)]
    if update_history:
        ready.append((store.history, history_rows(summary)))
    if run.partners is not None:  # the other partners' rows of the pay date stay
        ready = [(t, stage(replace_period(t.read_period(run.cutoff), rows, run), t.schema)) for t, rows in ready]
    for table, rows in ready:
        table.overwrite_period(run.cutoff, rows)
    for path in staged:
        store.remove_staging(path)
    return Settlement(ledger=store.ledger.read_period(run.cutoff), summary=store.summary.read_period(run.cutoff))
