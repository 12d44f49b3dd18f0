"""Lasting stores and the reports over many settled periods, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlekit.config import AS_WRITTEN, CORRECTED, Policy, Run
from settlekit.plans import analytics, audits, history, periods, reports
from settlekit.plans.settle import settle, settle_period
from settlekit.schemas import HISTORY_SCHEMA, LEDGER_SCHEMA, SUMMARY_SCHEMA
from settlekit.sources.store import SettlementStore, Table, new_work_dir

from tests.conftest import D, M, make_inputs, table
from tests.test_periods import CUTS, TS, history_inputs

APRIL, MAY, JUNE = CUTS


def _store(spark):
    return SettlementStore(spark, new_work_dir(spark, "history-test"))


def rows(spark, schema, *dicts):
    return spark.createDataFrame([tuple(d.get(f.name) for f in schema.fields) for d in dicts], schema)


def found(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_a_run_stopped_while_publishing_is_repaired_by_the_next(spark, monkeypatch):
    inputs, store = history_inputs(spark), _store(spark)
    run = Run(JUNE, "settle", TS)
    settle_period(spark, inputs, run, store, CORRECTED)
    wanted = found(store.summary.read(), "partner_code", "ending_balance", "payment_bank_transfer")
    more = inputs.replace(adjustments=inputs.adjustments.withColumn("amount", F.col("amount") * 2))
    write = Table.overwrite_period

    def stop_at_summary(self, pay_date, new_rows):
        if self is store.summary:
            raise OSError("stopped")
        write(self, pay_date, new_rows)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(Table, "overwrite_period", stop_at_summary)
        settle_period(spark, more, run, store, CORRECTED)
    assert found(store.summary.read(), "partner_code", "ending_balance", "payment_bank_transfer") == wanted
    settle_period(spark, inputs, run, store, CORRECTED)
    assert found(store.summary.read(), "partner_code", "ending_balance", "payment_bank_transfer") == wanted
    assert store.ledger.read().agg(F.sum("amount")).first()[0] == M(905)  # 1000 - 400 + 5 and the payout hold of 300


def test_nothing_is_published_when_the_summary_cannot_be_computed(spark, monkeypatch):
    inputs, store = history_inputs(spark), _store(spark)
    run = Run(JUNE, "settle", TS)
    before = found(settle_period(spark, inputs, run, store, AS_WRITTEN).ledger, "partner_code", "amount")
    broken = inputs.prior_summaries.withColumn("ending_balance", F.raise_error(F.lit("unreadable")).cast("decimal(20,2)"))
    with pytest.raises(Exception, match="unreadable"):
        settle_period(spark, make_inputs(spark).replace(
            cutoff_calendar=inputs.cutoff_calendar, adjustments=inputs.adjustments.where("partner_code = 'P1'"),
            gl_mapping=inputs.gl_mapping, prior_summaries=broken.withColumn("pay_date", F.lit(MAY))), run, store, AS_WRITTEN)
    assert found(store.ledger.read(), "partner_code", "amount") == before


def test_the_next_month_opens_from_the_stored_one(spark):
    inputs, store = history_inputs(spark), _store(spark)
    for cutoff, partners, user in ((APRIL, None, "ops"), (APRIL, " P1,,P1", "rerun"), (MAY, None, "ops"), (MAY, " , ", "nobody")):
        periods.settle_next(spark, inputs, cutoff, partners, user, TS, store)
    by = {(r["partner_code"], r["pay_date"]): r for r in store.summary.read().collect()}
    assert by["P1", APRIL]["created_by"] == "rerun" and by["P2", APRIL]["created_by"] == "ops"
    # P1 had 100 before April, all of it transferred, and earns 1000 a month.
    assert by["P1", MAY]["balance_forward"] == M(1000) and by["P1", MAY]["paid"] == M(-1000)
    assert by["P2", MAY]["balance_forward"] == M(-400) and by["P2", MAY]["ending_balance"] == M(-800)
    assert all(r["created_by"] == "ops" for (_, d), r in by.items() if d == MAY)


def test_requests_are_served_once_and_in_order(spark):
    inputs, store = history_inputs(spark), _store(spark)
    queue = [
        dict(request_id=2, requested_at=dt.datetime(2024, 7, 2), cutoff_date=MAY, partner_list="P2", username="second"),
        dict(request_id=9, requested_at=dt.datetime(2024, 7, 1), cutoff_date=MAY, username="first"),
        dict(request_id=3, requested_at=dt.datetime(2024, 7, 3), cutoff_date=MAY, partner_list=",", username="nobody"),
    ]
    got = periods.process_requests(spark, inputs, table(spark, "run_requests", queue), store)
    assert found(got, "partner_code", "created_by") == [("P1", "first"), ("P2", "second"), (None, "first")]
    queue.append(dict(request_id=4, requested_at=dt.datetime(2024, 7, 4), cutoff_date=MAY, partner_list="P1", username="new"))
    got = periods.process_requests(spark, inputs, table(spark, "run_requests", queue), store)
    assert found(got, "partner_code", "created_by") == [("P1", "new"), ("P2", "second"), (None, "first")]


def test_request_history_names_the_request_that_replaced_each_row(spark):
    inputs, store = history_inputs(spark), _store(spark)

    def request(i, day, partners=None, cutoff=MAY):
        return dict(request_id=i, requested_at=dt.datetime(2024, 7, day), cutoff_date=cutoff, partner_list=partners, username=str(i))

    queue = [request(9, 1), request(3, 2, "P2, P9"), request(2, 2, "P1"), request(4, 3, " ,"), request(5, 3, "P2"),
             request(6, 4, cutoff=APRIL), request(1, 5), request(7, 6, "P1,P1")]
    requests = table(spark, "run_requests", queue)
    final = periods.process_requests(spark, inputs, requests, store)
    got = history.request_history(periods.served_rows(spark, store), requests)
    ends = set(found(got, "request_id", "partner_code", "replaced_by"))
    assert ends == {(9, "P1", 2), (9, "P2", 3), (9, None, 1), (2, "P1", 1), (3, "P2", 5), (5, "P2", 1),
                    (6, "P1", None), (6, "P2", None), (6, None, None), (1, "P1", 7), (1, "P2", None), (1, None, None), (7, "P1", None)}
    assert all((r["valid_to"] is None) == (r["replaced_by"] is None) and (r["valid_to"] is None or r["valid_to"] >= r["valid_from"])
               for r in got.collect())
    columns = ["pay_date", "channel", "partner_code", "ending_balance", "payment_bank_transfer"]
    assert found(got.where("replaced_by IS NULL"), *columns) == found(final, *columns)


def test_a_row_that_only_carries_a_balance_is_named(spark):
    inputs = history_inputs(spark)
    inputs = inputs.replace(partners=table(spark, "partners", [
        dict(code="P1", name="One"), dict(code="P3", name="Three"), dict(code="P3", name="Third")]))
    summary = settle(inputs, Run(APRIL, "u", TS), Policy("named", carry_by_channel=True, carry_dormant=True)).summary
    assert ("P3", "N", "Three") in found(summary, "partner_code", "channel_name", "partner_name")


def test_merged_history_replaces_one_pay_date(spark):
    old = rows(spark, HISTORY_SCHEMA, dict(partner_code="P1", pay_date=APRIL, ending_balance=M(1)),
               dict(partner_code="P1", pay_date=MAY, ending_balance=M(2)), dict(partner_code="P2", pay_date=MAY, ending_balance=M(3)))
    new = rows(spark, SUMMARY_SCHEMA, dict(partner_code="P1", pay_date=MAY, ending_balance=M(9)))
    merged = periods.merge_summary_history(old, new, MAY)
    assert found(merged, "partner_code", "pay_date", "ending_balance") == [("P1", APRIL, M("1.00")), ("P1", MAY, M("9.00"))]


def test_income_history_restarts_each_year(spark):
    summary = rows(spark, SUMMARY_SCHEMA, *[
        dict(partner_code="P1", channel=c, pay_date=D(d), taxable_income_m=M(a))
        for c, d, a in (("A", "2024-11-30", 5), ("B", "2024-11-30", 7), ("A", "2024-12-31", 1), ("A", "2025-01-31", 2))])
    assert found(reports.partner_income_history(summary), "pay_date", "taxable_income_m", "year_running_income") == [
        (D("2024-11-30"), M("12.00"), M("12.00")), (D("2024-12-31"), M("1.00"), M("13.00")), (D("2025-01-31"), M("2.00"), M("2.00"))]


def test_tax_statement_groups_any_case_and_counts_missing_tax(spark):
    ledger = rows(spark, LEDGER_SCHEMA,
                  dict(pay_date=MAY, partner_code="P1", type_group="Bonus", tax_nontax="Taxable", amount=M(100), tax_amount=M(10)),
                  dict(pay_date=JUNE, partner_code="P1", type_group="BONUS", tax_nontax="Taxable", amount=M(-30)),
                  dict(pay_date=JUNE, partner_code="P1", type_group="BONUS", tax_nontax="taxable", amount=M(7)),
                  dict(pay_date=JUNE, tax_nontax="Taxable"))
    got = history.annual_tax_statement(ledger)
    assert found(got, "partner_code", "type_group", "income", "tax_amount", "lines_without_tax") == [
        ("P1", "BONUS", M("70.00"), M("10.00"), 1), (None, None, None, None, 1)]


def test_hold_balances_follow_the_hold_not_the_release(spark):
    ledger = rows(spark, LEDGER_SCHEMA,
                  dict(data_type="HOLD_PARTNER", ref_id=1, pay_date=APRIL, partner_code="P1", amount=M(50)),
                  dict(data_type="HOLD_PARTNER", ref_id=1, pay_date=MAY, partner_code="P1", amount=M(0)),
                  dict(data_type="RELEASE_PARTNER", ref_id=7, pay_date=JUNE, partner_code="P2", amount=M(80)),
                  dict(data_type="ADHOC", ref_id=1, pay_date=JUNE, amount=M(1)))
    got = history.hold_balance_history(
        ledger, table(spark, "holds", [dict(id=1, partner_code="P1")]), table(spark, "releases", [dict(id=7, hold_ref_id=1)]))
    assert found(got, "pay_date", "partner_code", "held", "released", "held_balance") == [
        (APRIL, "P1", M("50.00"), M("0.00"), M("50.00")), (MAY, "P1", M("0.00"), M("0.00"), M("50.00")),
        (JUNE, "P1", M("0.00"), M("80.00"), M("-30.00"))]


def test_restatement_differences_tell_missing_rows_from_zero(spark):
    restated = rows(spark, SUMMARY_SCHEMA, dict(partner_code="P1", channel="A", pay_date=APRIL, payment_bank_transfer=M(10)),
                    dict(partner_code="P1", channel="B", pay_date=APRIL, payment_bank_transfer=M(5)),
                    dict(pay_date=MAY, payment_bank_transfer=M(4)))
    stored = table(spark, "prior_summaries", [
        dict(partner_code="P1", pay_date=APRIL, payment_bank_transfer=M(12)), dict(partner_code="P1", pay_date=MAY, payment_bank_transfer=M(8)),
        dict(partner_code="", pay_date=MAY), dict(partner_code="P1", pay_date=D("2024-05-01"), payment_bank_transfer=M(99))])
    got = history.restatement_differences(restated, stored, CUTS)
    assert found(got, "partner_code", "pay_date", "stored_transfer", "restated_transfer", "difference", "running_difference") == [
        ("P1", APRIL, M("12.00"), M("15.00"), M("3.00"), M("3.00")), ("P1", MAY, M("8.00"), None, M("-8.00"), M("-5.00")),
        (None, MAY, None, M("4.00"), M("4.00"), M("4.00"))]


def test_late_entries_change_their_period_and_the_carried_balance(spark):
    inputs = history_inputs(spark)
    late = (F.col("cutoff_date") == F.lit(MAY)) & (F.col("partner_code") == "P2")
    inputs = inputs.replace(adjustments=inputs.adjustments.withColumn(
        "created_date", F.when(late, F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz")).otherwise(F.lit(dt.datetime(2024, 4, 1)).cast("timestamp_ntz"))))

    def settled(i):
        return periods.settle_periods(spark, i, [Run(c, "u", TS) for c in CUTS], _store(spark), CORRECTED)

    complete, on_time = settled(inputs), settled(history.without_late_rows(inputs))
    got = history.late_data_impact(on_time, complete)
    assert found(got, "pay_date", "partner_code", "ending_balance_on_time", "ending_balance", "transfer_change") == [
        (MAY, "P2", M("-400.00"), M("-800.00"), M("0.00")), (JUNE, "P2", M("-800.00"), M("-1200.00"), M("0.00"))]
    assert history.late_data_impact(complete, complete).count() == 0


def test_forecast_errors_use_earlier_periods_only(spark):
    def errors(last):
        prior = table(spark, "prior_summaries", [
            dict(partner_code="P1", pay_date=D(d), payment_bank_transfer=M(a))
            for d, a in (("2024-01-31", 10), ("2024-02-29", 20), ("2024-03-31", 60), ("2024-04-30", 30), ("2024-05-31", last))]
            + [dict(partner_code="P1", pay_date=D("2024-03-15")), dict(partner_code="", pay_date=D("2024-03-15"), payment_bank_transfer=M(1))])
        return found(analytics.payout_forecast_accuracy(prior), "pay_date", "forecast_transfer", "absolute_error", "naive_error")

    assert [e[1:] for e in errors(0)] == [
        (M("10.00"), M("10.00"), M("10.00")), (M("15.00"), M("45.00"), M("40.00")),
        (M("30.00"), M("0.00"), M("30.00")), (M("36.67"), M("36.67"), M("30.00"))]
    assert [e[:2] for e in errors(0)] == [e[:2] for e in errors(500)]


def test_blank_strings_are_counted_as_delivered(spark, tmp_path):
    names = [("",), (None,), ("  ",), (" a",), ("b",)]
    spark.createDataFrame(names, "code string").selectExpr("code", "'x' AS name", "'A' AS status").write.parquet(f"{tmp_path}/partners.parquet")
    got = audits.blank_string_report(spark, str(tmp_path), ["partners"]).where("column_name = 'code'").first()
    assert (got["row_count"], got["blanks"], got["nulls"], got["space_only"], got["padded"]) == (5, 1, 1, 1, 1)
