"""Every settlement job and report as a function of ``(spark, input_dir)``.

``input_dir`` holds the raw inputs as ``<table>.parquet``.  Each job carries
its standard parameters (cutoff, user, run time, policy) as keyword defaults;
store-backed jobs write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.config import AS_WRITTEN, CORRECTED, Policy, Run
from settlekit.operators import holds as H
from settlekit.operators import ledger as L
from settlekit.operators import summary as S
from settlekit.operators.scope import parse_partner_list
from settlekit.operators.scope import partner_scope as scope_rows
from settlekit.plans import analytics, audits, balances, history, partners, periods, reports, restatement
from settlekit.operators.keys import assert_unique_lookups
from settlekit.plans.settle import Settlement, line_sets, settle_parts, typed_ledger
from settlekit.plans.settle import settle_period as store_period
from settlekit.schemas import LEDGER_SCHEMA, SETTLEMENT_INPUTS, SUMMARY_SCHEMA, names
from settlekit.sources.inputs import load_inputs as read_inputs
from settlekit.sources.inputs import load_report, load_tables, register_inputs, write_normalised
from settlekit.sources.store import SettlementStore, new_work_dir
from settlekit.streaming.adjustment_lines import run_adjustment_lines
from settlekit.streaming.commission_totals import run_commission_totals
from settlekit.streaming.live_income import run_live_income
from settlekit.streaming.rerun_worklist import run_rerun_worklist

CUTOFF = dt.date(2024, 6, 30)
SETTLE_RUN = Run(CUTOFF, "settle", dt.datetime(2024, 7, 1))
JANUARY_CUTOFF = dt.date(2025, 1, 31)
RERUN_LIST = " PT0000000,PT0000005,,PT0000000 , PT0000007"
RERUN_USER, RERUN_TS = "rerun", dt.datetime(2024, 7, 2)
MONTHLY_CALLS = (
    (CUTOFF, None, "settle", SETTLE_RUN.run_ts),
    (CUTOFF, RERUN_LIST, RERUN_USER, RERUN_TS),
    (dt.date(2024, 7, 31), None, "settle", dt.datetime(2024, 8, 1)),
)
REPLAY_CUTOFFS = (dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 6, 30))
REPLAY_USER, REPLAY_TS = "replay", dt.datetime(2024, 7, 1)
HISTORY_FIRST, HISTORY_LAST = dt.date(2023, 2, 1), dt.date(2025, 12, 31)
RESTATE_USER, RESTATE_TS = "restate", dt.datetime(2026, 1, 1)
MONTHS_FIRST, MONTHS_LAST = dt.date(2023, 1, 31), dt.date(2025, 12, 31)


def _run(cutoff: dt.date = CUTOFF, user: str = "settle", run_ts: dt.datetime = SETTLE_RUN.run_ts) -> Run:
    return Run(cutoff, user, run_ts)


# ---------------------------------------------------------------- loading, scope, keys


def load_inputs(spark: SparkSession, input_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed, normalised copies of the inputs and report what was loaded."""
    write_normalised(spark, input_dir, out_dir or new_work_dir(spark, "inputs"))
    return load_report(spark, input_dir)


def partner_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    return scope_rows(read_inputs(spark, input_dir).run_requests)


def request_scope_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = read_inputs(spark, input_dir)
    return audits.request_scope_totals(inputs, scope_rows(inputs.run_requests))


def mapping_key_violations(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return audits.mapping_key_violations(read_inputs(spark, input_dir), _run(cutoff))


def partner_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.partner_key_violations(read_inputs(spark, input_dir))


# ---------------------------------------------------------------- ledger steps


def bonus_lines(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    i = read_inputs(spark, input_dir)
    return L.bonus_lines(i.bonus_results, i.schemes, _run(cutoff))


def quarantine_bonus_results(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.quarantine_bonus_results(read_inputs(spark, input_dir))


def unmatched_bonus_results(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return audits.unmatched_bonus_results(read_inputs(spark, input_dir), _run(cutoff))


def commission_eligibility(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    i = read_inputs(spark, input_dir)
    elig = L.commission_eligibility(i.schemes, i.scheme_calendar, i.gl_mapping, _run(cutoff))
    return elig.select("partner_code", "channel_name", "scheme_code", "calendar_partner", "calendar_channel")


def commission_classify(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return L.commission_classify(read_inputs(spark, input_dir).commissions, _run(cutoff))


def commission_lines(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF, policy: Policy = AS_WRITTEN) -> DataFrame:
    return line_sets(read_inputs(spark, input_dir), _run(cutoff), policy).commission


def adhoc_lines(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF, policy: Policy = AS_WRITTEN) -> DataFrame:
    i = read_inputs(spark, input_dir)
    lines = L.adhoc_lines(i.adjustments, i.partners, _run(cutoff), policy)
    assert_unique_lookups(lines, i.partners, None)
    return lines


def active_holds(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return H.active_holds(read_inputs(spark, input_dir).holds, _run(cutoff)).select(*H.HOLD_COLUMNS)


def hold_base(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF, policy: Policy = AS_WRITTEN) -> DataFrame:
    sets = line_sets(read_inputs(spark, input_dir), _run(cutoff), policy)
    return H.hold_base([sets.bonus, sets.commission, sets.adhoc]).select("partner_code", "type_code", "total_amount")


def component_hold_lines(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF, policy: Policy = AS_WRITTEN) -> DataFrame:
    return line_sets(read_inputs(spark, input_dir), _run(cutoff), policy).component_holds


def release_lines(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    i = read_inputs(spark, input_dir)
    return H.release_lines(i.releases, i.holds, _run(cutoff))


def assemble_ledger(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN, policy: Policy = AS_WRITTEN) -> DataFrame:
    return L.assemble_ledger(line_sets(read_inputs(spark, input_dir), run, policy).all(), run)


ENRICHED_COLUMNS = [
    "data_type", "ref_id", "partner_code", "channel", "type_code", "cutoff_date", "amount", "partner_name",
    "type_name", "type_desc", "type_group", "type_group_name", "tax_nontax", "kpi_type", "contract_type",
]


def enrich_lines(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    i = read_inputs(spark, input_dir)
    raw = L.assemble_ledger(line_sets(i, run).all(), run)
    return L.enrich_lines(raw, i.partners, i.gl_mapping, check=True).select(*ENRICHED_COLUMNS)


def line_tax(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    return typed_ledger(read_inputs(spark, input_dir), run, check=True).select(
        "data_type", "ref_id", "partner_code", "channel", "type_code", "cutoff_date", "amount",
        "tax_nontax", "tax_rate", "tax_amount",
    )


# ---------------------------------------------------------------- summary steps


def checked_parts(inputs, run: Run, policy: Policy = AS_WRITTEN):
    """The lazily settled cutoff; reading it fails on ambiguous lookups as a stored run would."""
    return settle_parts(inputs, run, policy, check=True)


def previous_cutoff(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return S.previous_cutoff(read_inputs(spark, input_dir).cutoff_calendar, _run(cutoff)).select(
        "partner_code", "prev_cutoff_date"
    )


def opening_balances(spark: SparkSession, input_dir: str, cutoff: dt.date = JANUARY_CUTOFF, policy: Policy = AS_WRITTEN) -> DataFrame:
    i = read_inputs(spark, input_dir)
    run = _run(cutoff)
    return S.opening_balances(i.prior_summaries, S.previous_cutoff(i.cutoff_calendar, run), run, policy).drop("period", "channel_name")


def bucket_lines(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    return S.bucket_lines(checked_parts(read_inputs(spark, input_dir), run).typed)


def period_summary(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN, policy: Policy = AS_WRITTEN) -> DataFrame:
    i = read_inputs(spark, input_dir)
    typed = checked_parts(i, run, policy).typed
    opening = S.opening_balances(i.prior_summaries, S.previous_cutoff(i.cutoff_calendar, run), run, policy)
    return S.period_summary(S.bucket_lines(typed), opening, i.partners, policy)


def closing_balance(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    closed = checked_parts(read_inputs(spark, input_dir), run).closed
    return closed.select(*S.AS_WRITTEN_KEY, "income_after_tax", "net_income", "ending_balance")


def payout_and_debt(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    summary = checked_parts(read_inputs(spark, input_dir), run).summary
    return summary.select(*S.AS_WRITTEN_KEY, "ending_balance", "hold_payment_y", "payment_bank_transfer", "debt_m")


def partner_hold_lines(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    """Payout-hold lines of the corrected policy (as written there are none)."""
    i = read_inputs(spark, input_dir)
    closed = checked_parts(i, run, CORRECTED).closed
    return H.partner_hold_lines(H.active_holds(i.holds, run), closed, i.partners, run)


def apply_partner_holds(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    summary = checked_parts(read_inputs(spark, input_dir), run, CORRECTED).summary
    return summary.select("pay_date", "partner_code", "channel", "hold_payment_m", "release_payment", "hold_payment_y")


# ---------------------------------------------------------------- whole runs (stored)


def _stored_run(spark: SparkSession, input_dir: str, run: Run, policy: Policy, job: str):
    store = SettlementStore(spark, new_work_dir(spark, job))
    return store_period(spark, read_inputs(spark, input_dir), run, store, policy)


def settle_period(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    """Settle the cutoff for all partners as written; the stored summary."""
    return _stored_run(spark, input_dir, run, AS_WRITTEN, "settle_period").summary


def settle_period_ledger(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    return _stored_run(spark, input_dir, run, AS_WRITTEN, "settle_period").ledger


def settle_period_corrected(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    return _stored_run(spark, input_dir, run, CORRECTED, "settle_corrected").summary


def settle_period_corrected_ledger(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    return _stored_run(spark, input_dir, run, CORRECTED, "settle_corrected").ledger


def settle_period_corrected_names(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    """Names of the corrected summary's rows that only carry an opening balance."""
    i = read_inputs(spark, input_dir)
    opening = S.opening_balances(i.prior_summaries, S.previous_cutoff(i.cutoff_calendar, run), run, CORRECTED)
    lines = S.bucket_lines(checked_parts(i, run, CORRECTED).typed).select("pay_date", "partner_code", "channel")
    return S.carried_openings(opening, i.partners).join(lines, ["pay_date", "partner_code", "channel"], "left_anti").select(
        "pay_date", "partner_code", "channel",
        F.col("o_channel_name").alias("channel_name"), F.col("o_partner_name").alias("partner_name"))


def _settled_then_rerun(spark: SparkSession, input_dir: str, cutoffs: tuple[dt.date, ...]) -> SettlementStore:
    inputs = read_inputs(spark, input_dir)
    store = SettlementStore(spark, new_work_dir(spark, "rerun"))
    for c in cutoffs:
        store_period(spark, inputs, _run(c), store, AS_WRITTEN)
    rerun_run = Run(CUTOFF, RERUN_USER, RERUN_TS, parse_partner_list(RERUN_LIST))
    periods.rerun(spark, inputs, rerun_run, store, AS_WRITTEN)
    return store


def rerun_partners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full run of the cutoff, then a rerun of the listed partners; the stored summary for the cutoff."""
    return _settled_then_rerun(spark, input_dir, (CUTOFF,)).summary.read_period(CUTOFF)


def replace_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ledger stored for two cutoffs, then the rerun replaces the listed partners of the later one."""
    return _settled_then_rerun(spark, input_dir, (dt.date(2024, 5, 31), CUTOFF)).ledger.read().select(*names(LEDGER_SCHEMA))


def merge_summary_history(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN) -> DataFrame:
    """Stored summary history after upserting the settled cutoff."""
    inputs = read_inputs(spark, input_dir)
    store = SettlementStore(spark, new_work_dir(spark, "history"))
    periods.start_history(store, inputs)
    store_period(spark, inputs, run, store, AS_WRITTEN, update_history=True)
    return store.history.read()


def replay_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = read_inputs(spark, input_dir)
    store = SettlementStore(spark, new_work_dir(spark, "replay"))
    runs = [Run(c, REPLAY_USER, REPLAY_TS) for c in REPLAY_CUTOFFS]
    return periods.settle_periods(spark, inputs, runs, store, AS_WRITTEN)


def restate_history(spark: SparkSession, input_dir: str, store: SettlementStore | None = None) -> DataFrame:
    """Every settlement cutoff of the history under the corrected policy, each stored
    before the next starts, so that a stopped run goes on where it was.

    Changed input files start a new restatement."""
    store = store or periods.durable_store(
        spark, "restate", input_dir, periods.input_version(spark, input_dir),
        HISTORY_FIRST, HISTORY_LAST, RESTATE_USER, RESTATE_TS, CORRECTED)
    return periods.restate(
        spark, read_inputs(spark, input_dir), HISTORY_FIRST, HISTORY_LAST, RESTATE_USER, RESTATE_TS, CORRECTED, store)


def resume_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Continue the history restatement after its last completed cutoff and return
    the stored result (the same folder as :func:`restate_history`)."""
    return restate_history(spark, input_dir)


def restated(spark: SparkSession, input_dir: str, late_rows: bool = True) -> Settlement:
    """Ledger and summary of the whole restated history, settled at once.

    The reports over the history share this stored result; changed input files
    start a new one."""
    inputs = read_inputs(spark, input_dir)
    cutoffs = periods.settlement_cutoffs(inputs.cutoff_calendar, HISTORY_FIRST, HISTORY_LAST)
    store = periods.durable_store(
        spark, "restate_at_once", input_dir, periods.input_version(spark, input_dir), HISTORY_FIRST, HISTORY_LAST, RESTATE_USER, RESTATE_TS, late_rows)
    return restatement.restate_at_once(
        spark, inputs if late_rows else history.without_late_rows(inputs), cutoffs, RESTATE_USER, RESTATE_TS, store)


def restate_history_at_once(spark: SparkSession, input_dir: str) -> DataFrame:
    """The summaries of :func:`restate_history`, from window aggregates instead of one run per period."""
    return restated(spark, input_dir).summary


def restate_history_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ledger lines of the restated history."""
    return restated(spark, input_dir).ledger


def annual_tax_statement(spark: SparkSession, input_dir: str) -> DataFrame:
    return history.annual_tax_statement(restate_history_ledger(spark, input_dir))


def hold_balance_history(spark: SparkSession, input_dir: str) -> DataFrame:
    i = read_inputs(spark, input_dir)
    return history.hold_balance_history(restate_history_ledger(spark, input_dir), i.holds, i.releases)


def restatement_differences(spark: SparkSession, input_dir: str) -> DataFrame:
    i = read_inputs(spark, input_dir)
    cutoffs = periods.settlement_cutoffs(i.cutoff_calendar, HISTORY_FIRST, HISTORY_LAST)
    return history.restatement_differences(restated(spark, input_dir).summary, i.prior_summaries, cutoffs)


def late_data_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    on_time = restated(spark, input_dir, late_rows=False).summary
    return history.late_data_impact(on_time, restated(spark, input_dir).summary)


def account_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    settled = restated(spark, input_dir)
    return balances.account_statements(settled.summary, settled.ledger)


def transfer_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    settled = restated(spark, input_dir)
    return balances.transfer_postings(settled.summary, balances.account_statements(settled.summary, settled.ledger))


def release_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    return balances.release_matching(restate_history_ledger(spark, input_dir), read_inputs(spark, input_dir).releases)


def capped_holds(spark: SparkSession, input_dir: str) -> DataFrame:
    settled = restated(spark, input_dir)
    return balances.capped_holds(settled.ledger, settled.summary, read_inputs(spark, input_dir).holds)


def debt_ageing(spark: SparkSession, input_dir: str) -> DataFrame:
    return balances.debt_ageing(restated(spark, input_dir).summary)


def source_to_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    settled = restated(spark, input_dir)
    return balances.source_to_balance(read_inputs(spark, input_dir), settled.summary, settled.ledger)


def carried_balance_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    return balances.carried_balance_shares(settle_period(spark, input_dir))


def income_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    return partners.income_breaks(restated(spark, input_dir).summary)


def partner_code_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    return partners.partner_code_suggestions(read_inputs(spark, input_dir))


def partner_movement(spark: SparkSession, input_dir: str) -> DataFrame:
    return partners.partner_movement(read_inputs(spark, input_dir))


def clawback_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return partners.clawback_audit(read_inputs(spark, input_dir))


def process_run_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serve the requests not served yet; the stored summary of all requests so far."""
    inputs = read_inputs(spark, input_dir)
    store = periods.durable_store(spark, "requests", input_dir, periods.input_version(spark, input_dir))
    return periods.process_requests(spark, inputs, inputs.run_requests, store)


def run_request_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every balance and transfer that a request stored, and which request replaced it."""
    inputs = read_inputs(spark, input_dir)
    store = periods.durable_store(spark, "requests", input_dir, periods.input_version(spark, input_dir))
    periods.process_requests(spark, inputs, inputs.run_requests, store)
    return history.request_history(periods.served_rows(spark, store), inputs.run_requests)


def monthly_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """A month settled, rerun for some partners, and the next month opening from it,
    with inputs and results as catalogue tables."""
    store = periods.durable_store(spark, "monthly", input_dir, periods.input_version(spark, input_dir))
    database = store.root.rsplit("/", 1)[-1].replace("-", "_")
    register_inputs(spark, input_dir, database)
    for cutoff, partner_list, user, run_ts in MONTHLY_CALLS:
        periods.settle_next(spark, load_tables(spark, database), cutoff, partner_list, user, run_ts, store)
    store.register(database)
    return spark.table(f"{database}.settlement_summary").select(*names(SUMMARY_SCHEMA))


# ---------------------------------------------------------------- audits and reports


def _as_written(spark: SparkSession, input_dir: str, run: Run = SETTLE_RUN):
    inputs = read_inputs(spark, input_dir)
    return inputs, checked_parts(inputs, run, AS_WRITTEN)


def hold_release_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.hold_release_totals(read_inputs(spark, input_dir))


def hold_active_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.hold_active_periods(read_inputs(spark, input_dir), MONTHS_FIRST, MONTHS_LAST)


def tax_by_type_group(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.tax_by_type_group(_as_written(spark, input_dir)[1].ledger)


def channel_payout_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.channel_payout_report(_as_written(spark, input_dir)[1].summary)


def commission_by_year_type(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.commission_by_year_type(read_inputs(spark, input_dir))


def top_partner_payouts(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_partner_payouts(_as_written(spark, input_dir)[1].summary)


def cutoff_calendar_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.cutoff_calendar_gaps(read_inputs(spark, input_dir))


def schemes_due(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.schemes_due(read_inputs(spark, input_dir))


def duplicate_commission_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.duplicate_commission_copies(read_inputs(spark, input_dir))


def approx_distinct_payees(spark: SparkSession, input_dir: str) -> DataFrame:
    return analytics.approx_distinct_payees(read_inputs(spark, input_dir))


def commission_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return analytics.commission_amount_quantiles(read_inputs(spark, input_dir))


def heavy_commission_partners(spark: SparkSession, input_dir: str) -> DataFrame:
    return analytics.heavy_commission_partners(read_inputs(spark, input_dir))


def audit_sample_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return analytics.audit_sample_lines(_as_written(spark, input_dir)[1].ledger)


def adjustment_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    return analytics.adjustment_outliers(read_inputs(spark, input_dir))


def payout_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Next-period transfer per partner from the stored settlement history."""
    i = read_inputs(spark, input_dir)
    return analytics.payout_forecast(i.prior_summaries, i.cutoff_calendar)


def payout_forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """The forecast's error on every settled period, next to repeating the last transfer."""
    return analytics.payout_forecast_accuracy(read_inputs(spark, input_dir).prior_summaries)


def commission_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.commission_fanout_audit(read_inputs(spark, input_dir), SETTLE_RUN)


def opening_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.opening_fanout_audit(read_inputs(spark, input_dir), SETTLE_RUN)


def dormant_partner_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs, parts = _as_written(spark, input_dir)
    opening = S.opening_balances(
        inputs.prior_summaries, S.previous_cutoff(inputs.cutoff_calendar, SETTLE_RUN), SETTLE_RUN, AS_WRITTEN
    )
    return reports.dormant_partner_balances(opening, parts.ledger)


def ytd_reset_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.ytd_reset_audit(read_inputs(spark, input_dir))


def agent_adjustment_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.agent_adjustment_audit(read_inputs(spark, input_dir), SETTLE_RUN)


def scope_mismatch_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.scope_mismatch_audit(read_inputs(spark, input_dir))


def unmapped_type_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs, parts = _as_written(spark, input_dir)
    return reports.unmapped_type_lines(parts.ledger, inputs.gl_mapping)


def missing_partner_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs, parts = _as_written(spark, input_dir)
    return reports.missing_partner_lookup(parts.ledger, inputs.partners)


def orphan_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.orphan_releases(read_inputs(spark, input_dir))


def ineligible_commissions(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.ineligible_commissions(read_inputs(spark, input_dir), SETTLE_RUN)


def blank_string_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.blank_string_report(spark, input_dir, [*SETTLEMENT_INPUTS, "run_requests"])


def positive_deduction_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.positive_deduction_audit(read_inputs(spark, input_dir))


def stored_transfer_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.stored_transfer_audit(read_inputs(spark, input_dir))


def bank_transfer_list(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.bank_transfer_list(_as_written(spark, input_dir)[1].summary)


def partners_in_debt(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.partners_in_debt(_as_written(spark, input_dir)[1].summary)


def ledger_summary_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs, parts = _as_written(spark, input_dir)
    opening = S.opening_balances(
        inputs.prior_summaries, S.previous_cutoff(inputs.cutoff_calendar, SETTLE_RUN), SETTLE_RUN, AS_WRITTEN
    )
    return reports.ledger_summary_reconciliation(parts.ledger, parts.summary, opening)


def partner_income_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.partner_income_history(restated(spark, input_dir).summary)


def late_commissions(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.late_commissions(read_inputs(spark, input_dir))


def settlement_readiness(spark: SparkSession, input_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Checks to clear before settling the cutoff (see ``audits.settlement_readiness``)."""
    return audits.settlement_readiness(read_inputs(spark, input_dir), _run(cutoff))


def arrival_lag_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.arrival_lag_profile(read_inputs(spark, input_dir))


# ---------------------------------------------------------------- streaming


def stream_dir(spark: SparkSession, job: str, input_dir: str) -> str:
    """The lasting folder of a stream over ``input_dir``: calling its job again continues from there."""
    return periods.durable_store(spark, job, input_dir).root


def commission_stream_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    work = stream_dir(spark, "commission_totals", input_dir)
    return run_commission_totals(spark, input_dir, f"{work}/totals", f"{work}/checkpoint")


def adjustment_stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    work = stream_dir(spark, "adjustment_lines", input_dir)
    partners = read_inputs(spark, input_dir).partners
    return run_adjustment_lines(spark, input_dir, partners, f"{work}/lines", f"{work}/checkpoint")


def rerun_worklist(spark: SparkSession, input_dir: str) -> DataFrame:
    work = stream_dir(spark, "rerun_worklist", input_dir)
    return run_rerun_worklist(spark, input_dir, f"{work}/worklist", f"{work}/checkpoint")


def live_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Taxable income per pay date, partner and channel, from all facts that have arrived."""
    work = stream_dir(spark, "live_income", input_dir)
    return run_live_income(spark, input_dir, read_inputs(spark, input_dir), work, f"{work}/checkpoint")
