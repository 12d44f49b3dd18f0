"""Edge cases of the single settlement steps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlekit.config import AS_WRITTEN, CORRECTED, Run
from settlekit.operators import holds as H
from settlekit.operators import ledger as L
from settlekit.operators import summary as S
from settlekit.operators.keys import DuplicateLookupKey, assert_unique_lookups
from settlekit.operators.scope import parse_partner_list, partner_scope
from settlekit.plans.settle import settle

from tests.conftest import D, M, make_inputs, table

CUT = D("2024-06-30")
RUN = Run(CUT, "t", dt.datetime(2024, 7, 1))


def test_partner_list_parsing():
    assert parse_partner_list(" A, B,,") == ("A", "B")
    assert parse_partner_list(None) is None and parse_partner_list("") is None
    assert parse_partner_list(",") == () and parse_partner_list("  ") == ()
    assert parse_partner_list("A,A") == ("A",)
    assert parse_partner_list("pt1,PT1") == ("pt1", "PT1")


def test_partner_scope_rows(spark):
    # Request lists made up for the test, including empty and repeated items.
    reqs = table(spark, "run_requests", [
        dict(request_id=1, cutoff_date=CUT, partner_list=" A, B,,A ", username="u"),
        dict(request_id=2, cutoff_date=CUT, partner_list=None, username="u"),
        dict(request_id=3, cutoff_date=CUT, partner_list="", username="u"),
        dict(request_id=4, cutoff_date=CUT, partner_list=",", username="u"),
        dict(request_id=5, cutoff_date=CUT, partner_list="  ", username="u"),
    ])
    got = sorted((r[0], r[2], r[3]) for r in partner_scope(reqs).collect())
    assert got == [(1, "A", False), (1, "B", False), (2, None, True), (3, None, True)]


def test_bonus_rounds_twice_and_quarantines(spark):
    def res(v):
        return dict(result_code="B", channel="C", partner_code="P", cutoff_date=CUT, calculate_date=CUT,
                    result_value=v, result_type="DRAFT")
    i = make_inputs(
        spark,
        schemes=[dict(code="B", channel="C", partner_code="P", bonus_type="BON", cnb_type=2, scheme_name="s")],
        bonus_results=[res("2.495"), res("-2.5"), res("2.494"), res(" 1.5E+01 "), res("N/A"), res("1,234.50"), res(None), res("")],
    )
    got = sorted((r["amount"] is None, r["amount"]) for r in L.bonus_lines(i.bonus_results, i.schemes, RUN).collect())
    assert [a for _, a in got] == sorted([M(3), M(-3), M(2), M(15)]) + [None, None]


def test_commission_types_and_multiplication(spark):
    def item(i, freq, year, amount, partner="P"):
        return dict(id=i, policy_no="x", partner_code=partner, channel="C", cutoff_date=CUT, pay_date=CUT,
                    frequency=freq, component_year=year, com_amount=M(amount))
    i = make_inputs(
        spark,
        commissions=[item(1, "00", 3, 10), item(2, None, 1, 20), item(3, "12", 0, 40), item(4, "12", 5, 100), item(4, "12", 5, 100)],
        schemes=[dict(code=c, channel="C", channel_name="N", partner_code="P", bonus_type="FY_COM", cnb_type=2, scheme_name="s") for c in ("S1", "S2")],
        scheme_calendar=[dict(cnb_code=c, partner_code="P", channel="C", cutoff_date=CUT, result_type="FINAL") for c in ("S1", "S2")],
        gl_mapping=[dict(type="FY_COM", channel="C", type_name="f", type_group="COMMISSION", type_group_name="c", tax_nontax="Taxable", kpi_type="k")],
    )
    classified = L.commission_classify(i.commissions, RUN)
    assert sorted((r["id"], r["com_type"]) for r in classified.collect()) == [(1, "SG_COM"), (2, "FY_COM"), (3, None), (4, "RY_COM")]
    elig = L.commission_eligibility(i.schemes, i.scheme_calendar, i.gl_mapping, RUN)
    as_written = {r["type_code"]: r["amount"] for r in L.commission_lines(classified, elig, RUN, AS_WRITTEN).collect()}
    corrected = {r["type_code"]: r["amount"] for r in L.commission_lines(classified, elig, RUN, CORRECTED).collect()}
    assert as_written == {"SG_COM": M(20), "FY_COM": M(40), None: M(80), "RY_COM": M(200)}
    assert corrected == {"SG_COM": M(10), "FY_COM": M(20), None: M(40), "RY_COM": M(100)}


def test_agent_adjustments_follow_the_scope(spark):
    i = make_inputs(spark, adjustments=[
        dict(id=1, cutoff_date=CUT, partner_code="P", type_code="ALW", amount=M(5)),
        dict(id=2, cutoff_date=CUT, partner_code="P", agent_code="A1", type_code="ALW", amount=M(7)),
    ])
    ids = lambda df: sorted(r["ref_id"] for r in df.collect())
    assert ids(L.adhoc_lines(i.adjustments, i.partners, RUN, AS_WRITTEN)) == [1, 2]
    scoped = Run(CUT, "t", RUN.run_ts, ("P",))
    assert ids(L.adhoc_lines(i.adjustments, i.partners, scoped, AS_WRITTEN)) == [1]
    assert ids(L.adhoc_lines(i.adjustments, i.partners, RUN, CORRECTED)) == [1]


def test_hold_activity_boundaries(spark):
    def hold(i, **k):
        return dict(id=i, channel="C", channel_name="N", partner_code="P", holding_type="02", type_code="FY_COM",
                    value_type="02", hold_value=M(500), **k)
    i = make_inputs(spark, holds=[
        hold(1, start_date=CUT),                                        # starts at the cutoff: active
        hold(2, start_date=D("2024-01-01"), end_date=CUT),             # ends at the cutoff: active
        hold(3, start_date=D("2024-01-01"), release_date=CUT),         # released at the cutoff: inactive
        hold(4, start_date=D("2024-01-01"), end_date=D("2024-03-31"), release_date=D("2024-09-30")),  # ended, release ahead: active
        hold(5, start_date=D("2024-01-01"), end_date=D("2024-03-31")),  # ended: inactive
        hold(6, start_date=D("2024-01-01"), agent_code="A1"),           # agent level: not a partner hold
        hold(7, start_date=D("2024-07-01")),                            # not started
    ])
    assert sorted(r["id"] for r in H.active_holds(i.holds, RUN).collect()) == [1, 2, 4]


def test_percent_and_fixed_holds_against_the_base(spark):
    def hold(i, vt, value, type_code):
        return dict(id=i, channel="C", channel_name="N", partner_code="P", holding_type="02", type_code=type_code,
                    value_type=vt, hold_value=M(value), start_date=D("2024-01-01"))
    i = make_inputs(
        spark,
        holds=[hold(1, "01", 10, "OTI"), hold(2, "02", 500, "OTI"), hold(3, "01", 10, "ALW"), hold(4, None, 12.5, "CON")],
        adjustments=[dict(id=9, cutoff_date=CUT, partner_code="P", channel="C", type_code="OTI", amount=M(-50)),
                     dict(id=10, cutoff_date=CUT, partner_code="P", channel="C", type_code="CON", amount=M(1004))],
    )
    adhoc = L.adhoc_lines(i.adjustments, i.partners, RUN)
    base = H.hold_base([adhoc])
    got = {r["ref_id"]: r["amount"] for r in H.component_hold_lines(H.active_holds(i.holds, RUN), base, RUN).collect()}
    # negative base: 0; fixed: whole value; no base: 0; NULL value type is a percent: -round(125.5)
    assert got == {1: M(0), 2: M(-500), 3: M(0), 4: M(-126)}


def test_tax_flags_and_missing_rates(spark):
    i = make_inputs(
        spark,
        gl_mapping=[
            dict(type="A", channel="C", type_name="a", type_group="G", type_group_name="g", tax_nontax="Taxable", tax_rate=None, kpi_type="k"),
            dict(type="B", channel="C", type_name="b", type_group="G", type_group_name="g", tax_nontax="taxable", tax_rate=M(10), kpi_type="k"),
            dict(type="N", channel="C", type_name="n", type_group="G", type_group_name="g", tax_nontax="Taxable", tax_rate=M(10), kpi_type="k"),
        ],
        adjustments=[dict(id=k, cutoff_date=CUT, partner_code="P", channel="C", type_code=t, amount=M(a))
                     for k, t, a in [(1, "A", 100), (2, "B", 100), (3, "U", 100), (4, "N", -25)]],
    )
    lines = L.assemble_ledger([L.adhoc_lines(i.adjustments, i.partners, RUN)], RUN)
    got = {r["ref_id"]: (r["tax_rate"], r["tax_amount"]) for r in L.line_tax(L.enrich_lines(lines, i.partners, i.gl_mapping)).collect()}
    assert got == {1: (None, None), 2: (M("0.1"), M(0)), 3: (None, M(0)), 4: (M("0.1"), M(-3))}


def test_duplicate_lookup_key_in_use_fails(spark):
    mapping = [dict(type="BON", channel="C", type_name="b", type_group="BONUS", type_group_name="b", tax_nontax="Taxable", tax_rate=M(10), kpi_type="k")]
    i = make_inputs(spark, gl_mapping=mapping * 2, adjustments=[dict(id=1, cutoff_date=CUT, partner_code="P", channel="C", type_code="BON", amount=M(1))])
    lines = L.assemble_ledger([L.adhoc_lines(i.adjustments, i.partners, RUN)], RUN)
    with pytest.raises(DuplicateLookupKey):
        assert_unique_lookups(lines, i.partners, i.gl_mapping)
    unused = make_inputs(spark, gl_mapping=mapping * 2)
    assert_unique_lookups(L.assemble_ledger([L.adhoc_lines(unused.adjustments, unused.partners, RUN)], RUN), unused.partners, unused.gl_mapping)


def _summary_inputs(spark, prior, adjustments, calendar):
    return make_inputs(
        spark,
        gl_mapping=[dict(type="BON", channel="C", type_name="b", type_group="BONUS", type_group_name="b", tax_nontax="Taxable", tax_rate=M(10), kpi_type="k"),
                    dict(type="BON", channel="X", type_name="b", type_group="BONUS", type_group_name="b", tax_nontax="Taxable", tax_rate=M(10), kpi_type="k")],
        adjustments=adjustments, prior_summaries=prior,
        cutoff_calendar=[dict(partner_code="P", cutoff_date=d, cutoff_type="CNB_CUTOFF") for d in calendar],
    )


def _prior(channel, pay_date, ending=0, ytd=0):
    return dict(partner_code="P", channel=channel, channel_name=channel, pay_date=pay_date, ending_balance=M(ending),
                payment_bank_transfer=M(0), hold_payment_y=M(0), taxable_income_y=M(ytd), tax_y=M(0))


def test_repeated_openings_multiply_as_written(spark):
    i = _summary_inputs(spark, [_prior("C", D("2024-05-31")), _prior("X", D("2024-05-31"))],
                        [dict(id=1, cutoff_date=CUT, partner_code="P", channel="C", type_code="BON", amount=M(100))],
                        [D("2024-05-31")])
    assert [r["bonus"] for r in settle(i, RUN, AS_WRITTEN).summary.collect()] == [M(200)]
    got = sorted((r["channel"], r["bonus"]) for r in settle(i, RUN, CORRECTED).summary.collect())
    assert got == [("C", M(100)), ("X", M(0))]


def test_dormant_debt_is_kept_only_when_corrected(spark):
    i = _summary_inputs(spark, [_prior("C", D("2024-05-31"), ending=-300)], [], [D("2024-05-31")])
    assert settle(i, RUN, AS_WRITTEN).summary.count() == 0
    rows = settle(i, RUN, CORRECTED).summary.collect()
    assert [(r["ending_balance"], r["debt_m"]) for r in rows] == [(M(-300), M(-300))]


def test_year_to_date_reset_rules(spark):
    jan = Run(D("2025-01-31"), "t", RUN.run_ts)
    i = _summary_inputs(spark, [_prior("C", D("2025-01-15"), ytd=100)],
                        [dict(id=1, cutoff_date=D("2025-01-31"), partner_code="P", channel="C", type_code="BON", amount=M(100))],
                        [D("2025-01-15"), D("2025-01-31")])
    assert [r["taxable_income_y"] for r in settle(i, jan, AS_WRITTEN).summary.collect()] == [M(100)]
    assert [r["taxable_income_y"] for r in settle(i, jan, CORRECTED).summary.collect()] == [M(200)]


def test_previous_cutoff_ignores_other_types_and_repeats(spark):
    cal = table(spark, "cutoff_calendar", [
        dict(partner_code="P", cutoff_date=D("2024-05-31"), cutoff_type="CNB_CUTOFF"),
        dict(partner_code="P", cutoff_date=D("2024-05-31"), cutoff_type="CNB_CUTOFF"),
        dict(partner_code="P", cutoff_date=D("2024-06-15"), cutoff_type="cnb_cutoff"),
        dict(partner_code="P", cutoff_date=CUT, cutoff_type="CNB_CUTOFF"),
        dict(partner_code="Q", cutoff_date=D("2024-06-15"), cutoff_type="CNB_CUTOFF"),
    ])
    got = sorted((r["partner_code"], r["prev_cutoff_date"]) for r in S.previous_cutoff(cal, RUN).collect())
    assert got == [("P", D("2024-05-31")), ("Q", D("2024-06-15"))]


def test_transfer_and_debt_laws(spark, sf001):
    from settlekit.sources.inputs import load_inputs

    s = settle(load_inputs(spark, sf001), RUN, AS_WRITTEN).summary
    bad = s.where(
        (F.col("payment_bank_transfer") < 0) | (F.col("debt_m") > 0)
        | (F.col("debt_m") != F.least(F.col("ending_balance"), F.lit(0)))
    )
    assert bad.count() == 0 and s.count() > 0


def test_partner_scope_agrees_with_the_list_parser(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Partner lists made up for the test: codes, stray spaces, empty items and repeats.
    item = st.sampled_from(["PT1", "pt1", "PT2", " PT3", "PT4 ", "", " ", "  PT1  "])
    lists = st.one_of(st.none(), st.lists(item, max_size=6).map(",".join))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(lists, min_size=1, max_size=5))
    def check(texts):
        reqs = table(spark, "run_requests", [
            dict(request_id=i, cutoff_date=CUT, partner_list=t, username="u") for i, t in enumerate(texts)
        ])
        got = {}
        for r in partner_scope(reqs).collect():
            got.setdefault(r["request_id"], set()).add(None if r["select_all"] else r["partner_code"])
        for i, t in enumerate(texts):
            parsed = parse_partner_list(t)
            expected = {None} if parsed is None else set(parsed)
            assert got.get(i, set()) == expected, (t, got.get(i))

    check()
