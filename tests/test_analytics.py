"""Estimates, samples, exact medians and forecasts against brute-force versions."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from settlekit.config import Run
from settlekit.operators.ledger import adhoc_lines
from settlekit.plans import analytics
from settlekit.sources.inputs import load_inputs, read_table

from tests.conftest import D, M, make_inputs


def test_adjustment_outliers_match_a_brute_force_scan(spark, sf001):
    inputs = load_inputs(spark, sf001)
    got = analytics.adjustment_outliers(inputs).toPandas()
    adj = inputs.adjustments.where(F.col("amount").isNotNull()).select("id", "partner_code", "type_code", "amount").toPandas()
    adj["amount"] = adj.amount.astype(float)
    expected = []
    for _, part in adj.groupby([adj.partner_code.fillna("<n>"), adj.type_code.fillna("<n>")]):
        if len(part) < 5:
            continue
        med = part.amount.median()
        mad = (part.amount - med).abs().median()
        if mad > 0:
            expected += part[(part.amount - med).abs() > 5 * mad].id.tolist()
    assert sorted(got.id) == sorted(expected)


def test_quantiles_ranks_and_exact_counts(spark, sf001):
    inputs = load_inputs(spark, sf001)
    got = analytics.commission_amount_quantiles(inputs).toPandas()
    items = inputs.commissions.dropDuplicates(["id"]).where(F.col("com_amount").isNotNull()).select("pay_date", "com_amount").toPandas()
    for _, r in got.iterrows():
        vals = np.sort(items[items.pay_date == r.pay_date].com_amount.astype(float).to_numpy())
        n = len(vals)
        assert r["items"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.nonzero(vals == float(r[col]))[0] + 1
            assert np.any(np.abs(ranks - q * n) <= 0.01 * n + 1e-9), (r.pay_date, col)


def test_heavy_partners_and_distinct_estimates(spark, sf001):
    inputs = load_inputs(spark, sf001)
    items = inputs.commissions.dropDuplicates(["id"]).select("partner_code").toPandas()
    share = items.partner_code.value_counts(normalize=True)
    got = dict(analytics.heavy_commission_partners(inputs).toPandas().values)
    assert set(got) == set(share[share >= 0.01].index)
    for p, s in got.items():
        assert abs(s - share[p]) <= 0.001
    est = analytics.approx_distinct_payees(inputs).toPandas()
    exact = inputs.commissions.groupBy("pay_date", "channel").agg(F.count_distinct("partner_code").alias("x")).toPandas()
    both = est.merge(exact, on=["pay_date", "channel"])
    assert len(both) == len(est) and ((both.distinct_partners - both.x).abs() <= 0.05 * both.x).all()


def test_audit_sample_sizes(spark):
    lines = spark.createDataFrame(
        [("SYSTEM", i, D("2024-06-30"), D("2024-06-30"), "C", "P", "BON", M(i), M(0)) for i in range(500)]
        + [("ADHOC", i, D("2024-06-30"), D("2024-06-30"), "C", "P", "ALW", M(i), M(0)) for i in range(7)],
        "data_type string, ref_id bigint, cutoff_date date, pay_date date, channel string, partner_code string, "
        "type_code string, amount decimal(20,2), tax_amount decimal(20,2)",
    )
    got = analytics.audit_sample_lines(lines).toPandas()
    assert got.groupby("data_type").size().to_dict() == {"ADHOC": 7, "SYSTEM": 50}
    assert not got.duplicated(["data_type", "ref_id"]).any()


def test_forecast_beats_a_zero_forecast_on_held_out_periods(spark, sf001):
    inputs = load_inputs(spark, sf001)
    history = inputs.prior_summaries
    last = history.agg(F.max("pay_date")).collect()[0][0]
    cut = dt.date(last.year, last.month, 1) - dt.timedelta(days=1)
    train = history.where(F.col("pay_date") <= F.lit(cut))
    fc = analytics.payout_forecast(train, inputs.cutoff_calendar).toPandas()
    actual = (
        history.where(F.col("pay_date") > F.lit(cut)).groupBy("partner_code", "pay_date")
        .agg(F.sum(F.coalesce("payment_bank_transfer", F.lit(0))).alias("actual")).toPandas()
    )
    merged = fc.merge(actual, left_on=["partner_code", "next_pay_date"], right_on=["partner_code", "pay_date"])
    assert len(merged) > 0
    err = (merged.forecast_transfer.astype(float) - merged.actual.astype(float)).abs().mean()
    zero = merged.actual.astype(float).abs().mean()
    assert err < zero


def test_settlement_readiness_adds_up_the_single_audits(spark, sf001):
    from settlekit.config import Run
    from settlekit.plans import audits

    inputs = load_inputs(spark, sf001)
    run = Run(D("2024-06-30"), "t", dt.datetime(2024, 7, 1))
    got = {r["check"]: (r["items"], r["amount"]) for r in audits.settlement_readiness(inputs, run).collect()}
    assert len(got) == 6
    agents = audits.agent_adjustment_audit(inputs, run).toPandas()
    assert got["agents' entries booked to the partner"] == (len(agents), M(agents.amount.dropna().sum() if len(agents) else 0))
    ineligible = audits.ineligible_commissions(inputs, run).toPandas()
    assert got["commission of partners without an eligible scheme"][0] == ineligible["items"].sum()


def test_loaded_copies_match_the_load_report(spark, sf001):
    import tempfile

    from settlekit.plans import jobs
    from settlekit.sources.inputs import read_written

    out = tempfile.mkdtemp(prefix="loaded-")
    report = {r["table_name"]: r.asDict() for r in jobs.load_inputs(spark, sf001, out_dir=out).collect()}
    assert len(report) == 11
    for name, row in report.items():
        assert read_written(spark, f"{out}/{name}", name).count() == row["rows_loaded"], name
    assert report["commissions"]["dropped_copies"] > 0 and report["bonus_results"]["quarantined"] > 0
    quarantined = spark.read.parquet(f"{out}/bonus_quarantine")
    assert quarantined.count() == report["bonus_results"]["quarantined"]
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} == {"not a number"}
    assert read_written(spark, f"{out}/partners", "partners").where("name = ''").count() == 0


def test_an_entry_at_exactly_the_limit_is_no_outlier(spark):
    # Median 10.00, median deviation 0.10: the limit of five deviations is 10.50.
    amounts = ["9.90", "9.90", "10.00", "10.00", "10.10", "10.10", "9.80", "10.50", "9.49"]
    inputs = make_inputs(spark, adjustments=[
        dict(id=k, cutoff_date=D("2024-06-30"), channel="C", partner_code="P", type_code="T", amount=M(a)) for k, a in enumerate(amounts)])
    assert [r.id for r in analytics.adjustment_outliers(inputs).collect()] == [8]


def test_forecast_dates_go_on_past_the_calendar(spark):
    rows = [("A", "2024-05-31"), ("A", "2024-06-30"), ("B", "2024-06-15"), ("B", "2024-06-30"), ("C", "2024-06-15")]
    paid = [dict(partner_code=p, channel="C", channel_name="N", pay_date=D(d), payment_bank_transfer=M(1)) for p, d in rows]
    due = [dict(partner_code=p, cutoff_date=D(d), cutoff_type="CNB_CUTOFF") for p, d in rows]
    inputs = make_inputs(spark, prior_summaries=paid, cutoff_calendar=due)
    got = {r.partner_code: r.next_pay_date for r in analytics.payout_forecast(inputs.prior_summaries, inputs.cutoff_calendar).collect()}
    assert got == {"A": D("2024-07-31"), "B": D("2024-07-15"), "C": D("2024-06-30")}


def test_a_partner_registered_twice_is_not_counted_twice(spark):
    run = Run(D("2024-06-30"), "u", dt.datetime(2024, 7, 1))
    inputs = make_inputs(
        spark, partners=[dict(code="P", name="a", status="ACTIVE"), dict(code="P", name="A", status="INACTIVE")],
        adjustments=[dict(id=1, cutoff_date=run.cutoff, channel="C", partner_code="P", type_code="T", amount=M(7))])
    lines = adhoc_lines(inputs.adjustments, inputs.partners, run)
    assert [r["amount"] for r in lines.select("amount").collect()] == [M("7.00")]
    with pytest.raises(Exception, match="registered more than once: P"):
        lines.collect()
