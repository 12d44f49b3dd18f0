"""Queries compared with independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from settlekit.plans import audits_sql, jobs, settle_sql

from tests.conftest import assert_same_rows, duck

ORACLES = {
    "settle_period": settle_sql.SETTLE_PERIOD_SUMMARY_SQL,
    "settle_period_ledger": settle_sql.SETTLE_PERIOD_LEDGER_SQL,
    "settle_period_corrected": settle_sql.SETTLE_PERIOD_CORRECTED_SQL,
    "settle_period_corrected_ledger": settle_sql.SETTLE_PERIOD_CORRECTED_LEDGER_SQL,
    "bonus_lines": settle_sql.BONUS_LINES_SQL,
    "commission_lines": settle_sql.COMMISSION_LINES_SQL,
    "commission_classify": settle_sql.COMMISSION_CLASSIFY_SQL,
    "component_hold_lines": settle_sql.COMPONENT_HOLD_LINES_SQL,
    "line_tax": settle_sql.LINE_TAX_SQL,
    "tax_by_type_group": settle_sql.TAX_BY_TYPE_GROUP_SQL,
    "missing_partner_lookup": settle_sql.MISSING_PARTNER_LOOKUP_SQL,
    "unmapped_type_lines": settle_sql.UNMAPPED_TYPE_LINES_SQL,
    "channel_payout_report": settle_sql.CHANNEL_PAYOUT_REPORT_SQL,
    "bank_transfer_list": settle_sql.BANK_TRANSFER_LIST_SQL,
    "partners_in_debt": settle_sql.PARTNERS_IN_DEBT_SQL,
    "top_partner_payouts": settle_sql.TOP_PARTNER_PAYOUTS_SQL,
    "hold_base": settle_sql.HOLD_BASE_SQL,
    "assemble_ledger": settle_sql.ASSEMBLE_LEDGER_SQL,
    "enrich_lines": settle_sql.ENRICH_LINES_SQL,
    "bucket_lines": settle_sql.BUCKET_LINES_SQL,
    "period_summary": settle_sql.PERIOD_SUMMARY_SQL,
    "closing_balance": settle_sql.CLOSING_BALANCE_SQL,
    "payout_and_debt": settle_sql.PAYOUT_AND_DEBT_SQL,
    "dormant_partner_balances": settle_sql.DORMANT_PARTNER_BALANCES_SQL,
    "ledger_summary_reconciliation": settle_sql.LEDGER_SUMMARY_RECONCILIATION_SQL,
    "commission_fanout_audit": settle_sql.COMMISSION_FANOUT_AUDIT_SQL,
    "mapping_key_violations": settle_sql.MAPPING_KEY_VIOLATIONS_SQL,
    "orphan_releases": audits_sql.ORPHAN_RELEASES_SQL,
    "stored_transfer_audit": audits_sql.STORED_TRANSFER_AUDIT_SQL,
    "late_commissions": audits_sql.LATE_COMMISSIONS_SQL,
    "commission_by_year_type": audits_sql.COMMISSION_BY_YEAR_TYPE_SQL,
    "hold_release_totals": audits_sql.HOLD_RELEASE_TOTALS_SQL,
    "duplicate_commission_copies": audits_sql.DUPLICATE_COMMISSION_COPIES_SQL,
    "schemes_due": audits_sql.SCHEMES_DUE_SQL,
    "scope_mismatch_audit": audits_sql.SCOPE_MISMATCH_AUDIT_SQL,
    "agent_adjustment_audit": audits_sql.AGENT_ADJUSTMENT_AUDIT_SQL,
    "partner_key_violations": audits_sql.PARTNER_KEY_VIOLATIONS_SQL,
    "quarantine_bonus_results": audits_sql.QUARANTINE_BONUS_RESULTS_SQL,
    "previous_cutoff": audits_sql.PREVIOUS_CUTOFF_SQL,
    "opening_balances": audits_sql.OPENING_BALANCES_SQL,
    "active_holds": audits_sql.ACTIVE_HOLDS_SQL,
    "positive_deduction_audit": audits_sql.POSITIVE_DEDUCTION_AUDIT_SQL,
    "ytd_reset_audit": audits_sql.YTD_RESET_AUDIT_SQL,
    "cutoff_calendar_gaps": audits_sql.CUTOFF_CALENDAR_GAPS_SQL,
    "arrival_lag_profile": audits_sql.ARRIVAL_LAG_PROFILE_SQL,
    "commission_eligibility": audits_sql.COMMISSION_ELIGIBILITY_SQL,
    "release_lines": audits_sql.RELEASE_LINES_SQL,
    "adhoc_lines": audits_sql.ADHOC_LINES_SQL,
    "ineligible_commissions": audits_sql.INELIGIBLE_COMMISSIONS_SQL,
    "opening_fanout_audit": audits_sql.OPENING_FANOUT_AUDIT_SQL,
    "unmatched_bonus_results": audits_sql.UNMATCHED_BONUS_RESULTS_SQL,
    "request_scope_totals": audits_sql.REQUEST_SCOPE_TOTALS_SQL,
    "partner_scope": audits_sql.PARTNER_SCOPE_SQL,
    "hold_active_periods": audits_sql.HOLD_ACTIVE_PERIODS_SQL,
    "load_inputs": audits_sql.LOAD_INPUTS_SQL,
    "live_income": audits_sql.LIVE_INCOME_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf001, name):
    expected = duck(sf001).sql(ORACLES[name]).df()
    got = getattr(jobs, name)(spark, sf001).toPandas()
    assert set(got.columns) == set(expected.columns)
    assert_same_rows(got, expected)


# The odd tables repeat partner codes and mapping keys that the cutoff's lines
# look up, so settlements (and everything read off them) must fail there; the
# other queries must still match.
ODD_SAFE = sorted(
    n for n in ORACLES
    if n not in {
        "adhoc_lines", "assemble_ledger", "bank_transfer_list", "bucket_lines", "channel_payout_report", "closing_balance",
        "dormant_partner_balances", "enrich_lines", "ledger_summary_reconciliation", "line_tax",
        "live_income", "missing_partner_lookup", "partners_in_debt", "payout_and_debt", "period_summary",
        "positive_deduction_audit", "settle_period", "settle_period_corrected", "settle_period_corrected_ledger",
        "settle_period_ledger", "tax_by_type_group", "top_partner_payouts", "unmapped_type_lines",
    }
)


@pytest.mark.parametrize("name", ODD_SAFE)
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, odd).toPandas(), duck(odd).sql(ORACLES[name]).df())


def test_settlement_fails_on_ambiguous_lookups_and_writes_nothing(spark, data_root):
    from settlekit.operators.keys import DuplicateLookupKey
    from settlekit.plans.settle import settle_period
    from settlekit.sources.inputs import load_inputs
    from settlekit.sources.store import SettlementStore, new_work_dir

    store = SettlementStore(spark, new_work_dir(spark, "odd"))
    with pytest.raises(DuplicateLookupKey):
        settle_period(spark, load_inputs(spark, f"{data_root}/odd"), jobs.SETTLE_RUN, store)
    assert store.ledger.read().count() == 0 and store.summary.read().count() == 0


@pytest.mark.parametrize("name", ["enrich_lines", "line_tax", "bucket_lines", "closing_balance", "bank_transfer_list"])
def test_reading_an_ambiguous_lookup_fails_whatever_columns_are_used(spark, data_root, name):
    with pytest.raises(Exception, match="ambiguous lookup"):
        getattr(jobs, name)(spark, f"{data_root}/odd").count()
