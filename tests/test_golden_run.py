"""A settlement worked out by hand for two partners, under both policies."""

from __future__ import annotations

import datetime as dt

import pytest

from settlekit.config import AS_WRITTEN, CORRECTED, Run
from settlekit.plans.settle import settle

from tests.conftest import D, M, make_inputs

CUT = D("2025-02-28")
PREV = D("2025-01-31")
RUN = Run(CUT, "tester", dt.datetime(2025, 3, 1))

# Mapping of income types: (type, group, tax flag, rate in percent).
TYPES = [
    ("FY_COM", "COMMISSION", "Taxable", "10"), ("RY_COM", "COMMISSION", "Taxable", "10"),
    ("SG_COM", "COMMISSION", "Taxable", "5"), ("BON", "BONUS", "Taxable", "10"),
    ("ALW", "Allowance", "Taxable", "10"), ("CON", "CONTEST", "Taxable", "7.5"),
    ("UPF", "UPFRONT_FEE", "Taxable", "10"), ("OTI", "OTHER_INCOME", "Taxable", "10"),
    ("OTD", "OTHER_DEDUCTION", "Taxable", "10"), ("ONI", "OTHER_INCOME", "NonTaxable", "0"),
    ("OND", "OTHER_DEDUCTION", "NonTaxable", "0"), ("DCL", "DEBT_CLEARANCE", "NonTaxable", "0"),
    ("WOF", "WOFF", "NonTaxable", "0"), ("WON", "WON", "NonTaxable", "0"), ("ADV", "ADVANCE", "NonTaxable", "0"),
]


def golden_inputs(spark):
    def adj(i, partner, type_code, amount):
        return dict(id=i, cutoff_date=CUT, channel="CH0", channel_name="Channel 0", partner_code=partner,
                    type_code=type_code, amount=M(amount), created_date=dt.datetime(2025, 2, 20))

    def item(i, year, amount):
        return dict(id=i, policy_no=f"POL{i}", partner_code="P1", channel="CH0", cutoff_date=D("2025-02-15"),
                    pay_date=CUT, frequency="12", component_year=year, com_amount=M(amount),
                    created_date=dt.datetime(2025, 2, 16))

    return make_inputs(
        spark,
        partners=[dict(code="P1", name="Partner One", status="ACTIVE"), dict(code="P2", name="Partner Two", status="ACTIVE")],
        gl_mapping=[dict(type=t, channel="CH0", type_name=t.lower(), type_group=g, type_group_name=g.lower(),
                         tax_nontax=f, tax_rate=M(r), kpi_type=f.lower()) for t, g, f, r in TYPES],
        schemes=[
            dict(code="B1", channel="CH0", channel_name="Channel 0", partner_code="P1", bonus_type="BON", cnb_type=2, scheme_name="b"),
            dict(code="C1", channel="CH0", channel_name="Channel 0", partner_code="P1", bonus_type="FY_COM", cnb_type=2, scheme_name="c"),
        ],
        scheme_calendar=[dict(cnb_code="C1", partner_code="P1", channel="CH0", cutoff_date=CUT, result_type="FINAL")],
        cutoff_calendar=[dict(partner_code=p, cutoff_date=d, cutoff_type="CNB_CUTOFF") for p in ("P1", "P2") for d in (PREV, CUT)],
        bonus_results=[dict(result_code="B1", channel="CH0", partner_code="P1", cutoff_date=CUT, calculate_date=CUT,
                            result_value="1000.495", result_type="FINAL", created_date=dt.datetime(2025, 2, 20))],
        commissions=[item(1, 1, "600.25"), item(2, 1, "399.75"), item(3, 2, "500")],
        adjustments=[adj(11, "P1", "OND", "-150"), adj(12, "P1", "UPF", "700"), adj(13, "P1", "DCL", "40"), adj(14, "P2", "OND", "-300")],
        holds=[
            dict(id=21, channel="CH0", channel_name="Channel 0", partner_code="P1", holding_type="02", type_code="FY_COM",
                 value_type="01", hold_value=M("12.5"), start_date=D("2024-01-01"), created_date=dt.datetime(2024, 1, 1)),
            dict(id=22, channel="CH0", channel_name="Channel 0", partner_code="P1", holding_type="02", type_code="RY_COM",
                 value_type="01", hold_value=M("10"), start_date=D("2024-01-01"), release_date=CUT, created_date=dt.datetime(2024, 1, 1)),
            dict(id=23, channel="CH0", channel_name="Channel 0", partner_code="P1", holding_type="01",
                 value_type="01", hold_value=M("10"), start_date=D("2024-01-01"), created_date=dt.datetime(2024, 1, 1)),
        ],
        releases=[dict(id=31, hold_ref_id=22, cutoff_date=CUT, channel="CH0", channel_name="Channel 0", partner_code="P1", amount=M("60"))],
        prior_summaries=[dict(partner_code="P1", channel="CH0", channel_name="Channel 0", pay_date=PREV,
                              ending_balance=M("1000"), payment_bank_transfer=M("800"), hold_payment_y=M("200"),
                              taxable_income_y=M("5000"), tax_y=M("0"))],
    )


def _lines(result):
    rows = result.ledger.select("partner_code", "data_type", "type_code", "amount", "tax_amount").collect()
    return sorted((r[0], r[1], r[2], r[3], r[4]) for r in rows)


def test_golden_ledger_as_written(spark):
    got = _lines(settle(golden_inputs(spark), RUN, AS_WRITTEN))
    assert got == sorted([
        ("P1", "SYSTEM", "BON", M(1001), M(100)),
        ("P1", "SYSTEM", "FY_COM", M(1000), M(100)),
        ("P1", "SYSTEM", "RY_COM", M(500), M(50)),
        ("P1", "ADHOC", "OND", M(-150), M(0)),
        ("P1", "ADHOC", "UPF", M(700), M(70)),
        ("P1", "ADHOC", "DCL", M(40), M(0)),
        ("P1", "HOLD_COMP", "FY_COM", M(-125), M(-13)),
        ("P1", "RELEASE_COMP", "RY_COM", M(60), M(6)),
        ("P2", "ADHOC", "OND", M(-300), M(0)),
    ])


def test_golden_ledger_corrected_adds_the_payout_hold(spark):
    got = _lines(settle(golden_inputs(spark), RUN, CORRECTED))
    assert ("P1", "HOLD_PARTNER", None, M(244), None) in got
    assert len(got) == 10


EXPECTED = {
    # column: (P1 as written, P1 corrected, P2 both)
    "balance_forward": (1000, 1000, 0), "paid": (-800, -800, 0), "bonus": (1001, 1001, 0),
    "commission": (1435, 1435, 0), "upfront_fee": (700, 700, 0),
    "other_non_taxable_deduction": (-150, -150, -300), "debt_clearance": (40, 40, 0),
    "taxable_income_m": (2436, 2436, 0), "income_after_tax": (2436, 2436, 0),
    "taxable_income_y": (7436, 7436, 0), "net_income": (2286, 2286, -300),
    "ending_balance": (2526, 2526, -300), "hold_payment_m": (None, 244, None),
    "release_payment": (None, 0, None), "hold_payment_y": (200, 444, 0),
    "payment_bank_transfer": (2326, 2082, 0), "debt_m": (0, 0, -300),
}


@pytest.mark.parametrize("policy,slot", [(AS_WRITTEN, 0), (CORRECTED, 1)])
def test_golden_summary(spark, policy, slot):
    rows = {r["partner_code"]: r.asDict() for r in settle(golden_inputs(spark), RUN, policy).summary.collect()}
    assert set(rows) == {"P1", "P2"}
    for col, values in EXPECTED.items():
        assert rows["P1"][col] == M(values[slot]), col
        assert rows["P2"][col] == M(values[2]), col
    for r in rows.values():
        assert r["created_by"] == "tester" and r["cutoff_date"] == CUT and r["tax_m"] == 0
