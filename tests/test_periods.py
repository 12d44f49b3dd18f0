"""Stored runs: scoped reruns, replays and restatements that resume after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlekit.config import AS_WRITTEN, CORRECTED, Run
from settlekit.plans.periods import input_version, settle_periods
from settlekit.plans.settle import settle_period
from settlekit.schemas import SETTLEMENT_INPUTS
from settlekit.sources.store import SettlementStore, new_work_dir

from tests.conftest import D, M, assert_same_rows, make_inputs

CUTS = [D("2024-04-30"), D("2024-05-31"), D("2024-06-30")]
TS = dt.datetime(2024, 7, 1)


def history_inputs(spark):
    bon = dict(type="BON", type_name="b", type_group="BONUS", type_group_name="b", tax_nontax="Taxable", tax_rate=M(10), kpi_type="k")
    adj = []
    k = 0
    for d in CUTS:
        for p, amount in (("P1", 1000), ("P2", -400), (None, 5)):
            k += 1
            adj.append(dict(id=k, cutoff_date=d, channel="C", channel_name="N", partner_code=p, type_code="BON", amount=M(amount)))
    return make_inputs(
        spark,
        partners=[dict(code="P1", name="One", status="ACTIVE"), dict(code="P2", name="Two", status="ACTIVE")],
        gl_mapping=[dict(channel="C", **bon)],
        adjustments=adj,
        holds=[dict(id=1, channel="C", channel_name="N", partner_code="P1", holding_type="01", value_type="02",
                    hold_value=M(300), start_date=D("2024-01-01"))],
        cutoff_calendar=[dict(partner_code=p, cutoff_date=d, cutoff_type="CNB_CUTOFF")
                         for p in ("P1", "P2", "P3") for d in [D("2024-03-31"), *CUTS]],
        prior_summaries=[
            dict(partner_code="P3", channel="C", channel_name="N", pay_date=D("2024-03-31"), ending_balance=M(-50),
                 payment_bank_transfer=M(0), hold_payment_y=M(0), taxable_income_y=M(0), tax_y=M(0)),
            dict(partner_code="P1", channel="C", channel_name="N", pay_date=D("2024-03-31"), ending_balance=M(100),
                 payment_bank_transfer=M(100), hold_payment_y=M(0), taxable_income_y=M(900), tax_y=M(0)),
        ],
    )


def _store(spark, name):
    return SettlementStore(spark, new_work_dir(spark, name))


class Stop(RuntimeError):
    pass


def test_restatement_resumes_to_the_same_result(spark):
    inputs = history_inputs(spark)
    runs = [Run(c, "restate", TS) for c in CUTS]
    full = settle_periods(spark, inputs, runs, _store(spark, "full"), CORRECTED).toPandas()

    store = _store(spark, "stopped")

    def stop_after_first(cutoff):
        if cutoff == CUTS[0]:
            raise Stop(cutoff)

    with pytest.raises(Stop):
        settle_periods(spark, inputs, runs, store, CORRECTED, on_period=stop_after_first)
    assert store.completed() == [CUTS[0]]
    # Simulate a stop in the middle of the second period: its ledger is already written.
    store.ledger.overwrite_period(CUTS[1], store.ledger.read_period(CUTS[0]).withColumn("pay_date", F.lit(CUTS[1])))
    resumed = settle_periods(spark, inputs, runs, store, CORRECTED).toPandas()
    assert_same_rows(resumed, full)
    ledger = store.ledger.read()
    assert ledger.groupBy("pay_date").count().count() == 3
    assert ledger.where(F.col("data_type") == "HOLD_PARTNER").count() == 3


def test_balances_carry_forward_period_to_period(spark):
    inputs = history_inputs(spark)
    rows = settle_periods(spark, inputs, [Run(c, "r", TS) for c in CUTS], _store(spark, "carry"), CORRECTED).collect()
    by = {(r["partner_code"], r["pay_date"]): r for r in rows}
    for p in ("P1", "P2", "P3"):
        for before, after in zip(CUTS, CUTS[1:]):
            a, b = by[(p, before)], by[(p, after)]
            assert a["ending_balance"] - a["payment_bank_transfer"] == b["balance_forward"] + b["paid"]
    # P3 only has a delivered debt: corrected runs keep carrying it.
    assert [by[("P3", c)]["debt_m"] for c in CUTS] == [M(-50)] * 3
    # The fixed payout hold of P1 accumulates.
    assert [by[("P1", c)]["hold_payment_y"] for c in CUTS] == [M(300), M(600), M(900)]


def test_scoped_rerun_replaces_only_its_partners(spark):
    inputs = history_inputs(spark)
    store = _store(spark, "rerun")
    full_run = Run(CUTS[2], "settle", TS)
    settle_period(spark, inputs, Run(CUTS[1], "settle", TS), store, AS_WRITTEN)
    before = settle_period(spark, inputs, full_run, store, AS_WRITTEN).ledger.toPandas()
    rerun = Run(CUTS[2], "rerun", dt.datetime(2024, 7, 2), ("P1", "P9"))
    for _ in range(2):  # applying the same rerun twice equals once
        after = store.ledger.read_period(CUTS[2])
        settle_period(spark, inputs, rerun, store, AS_WRITTEN)
    after = store.ledger.read_period(CUTS[2]).toPandas()
    assert set(after[after.partner_code == "P1"].created_by) == {"rerun"}
    untouched = before[before.partner_code != "P1"]
    assert_same_rows(after[after.partner_code != "P1"], untouched)
    assert after.partner_code.isna().sum() == 1  # the NULL-partner line survives
    assert store.ledger.read_period(CUTS[1]).count() == 3


def test_rerun_that_yields_nothing_clears_old_rows(spark):
    inputs = history_inputs(spark)
    store = _store(spark, "empty")
    settle_period(spark, inputs, Run(CUTS[2], "settle", TS), store, AS_WRITTEN)
    empty = make_inputs(spark)
    settle_period(spark, empty, Run(CUTS[2], "settle", TS, ("P2",)), store, AS_WRITTEN)
    left = store.summary.read_period(CUTS[2]).select("partner_code").toPandas()
    assert "P2" not in set(left.partner_code) and "P1" in set(left.partner_code)


def test_write_period_keeps_other_dates_and_null_partners(spark):
    from settlekit.schemas import HISTORY_SCHEMA
    from settlekit.sources.store import write_period

    store = _store(spark, "write")
    rows = [("P1", "C", "N", CUTS[0]), ("P1", "C", "N", CUTS[1]), ("P2", "C", "N", CUTS[1]), (None, "C", "N", CUTS[1])]
    data = [(p, c, n, d, M(1), M(0), M(0), M(0), M(0)) for p, c, n, d in rows]
    store.history.initialise(spark.createDataFrame(data, HISTORY_SCHEMA))
    fresh = spark.createDataFrame([("P1", "C", "N", CUTS[1], M(9), M(0), M(0), M(0), M(0))], HISTORY_SCHEMA)
    run = Run(CUTS[1], "u", TS, ("P1", "P2"))
    for _ in range(2):
        write_period(store, store.history, fresh, run)
    got = sorted((r["partner_code"] or "", r["pay_date"], r["ending_balance"]) for r in store.history.read().collect())
    assert got == [("", CUTS[1], M(1)), ("P1", CUTS[0], M(1)), ("P1", CUTS[1], M(9))]


@pytest.mark.parametrize("policy", [AS_WRITTEN, CORRECTED])
def test_stored_run_equals_the_lazy_run(spark, sf001, policy):
    from settlekit.plans.settle import settle
    from settlekit.sources.inputs import load_inputs

    inputs = load_inputs(spark, sf001)
    run = Run(D("2024-06-30"), "settle", TS)
    lazy = settle(inputs, run, policy)
    stored = settle_period(spark, inputs, run, _store(spark, f"stored-{policy.name}"), policy)
    assert_same_rows(stored.summary.toPandas(), lazy.summary.toPandas())
    assert_same_rows(stored.ledger.toPandas(), lazy.ledger.toPandas())


def test_first_replayed_period_equals_a_single_settlement(spark, sf001):
    from settlekit.plans import jobs
    from settlekit.plans.settle import settle
    from settlekit.sources.inputs import load_inputs

    first = jobs.REPLAY_CUTOFFS[0]
    replayed = jobs.replay_periods(spark, sf001)
    assert {r[0] for r in replayed.select("pay_date").distinct().collect()} == set(jobs.REPLAY_CUTOFFS)
    single = settle(load_inputs(spark, sf001), Run(first, jobs.REPLAY_USER, jobs.REPLAY_TS), AS_WRITTEN).summary
    assert_same_rows(replayed.where(F.col("pay_date") == F.lit(first)).toPandas(), single.toPandas())


def test_a_period_added_later_equals_a_fresh_run_of_all(spark):
    inputs = history_inputs(spark)
    runs = [Run(c, "u", TS) for c in CUTS]
    grown, fresh = (SettlementStore(spark, new_work_dir(spark, "grown")) for _ in range(2))
    settle_periods(spark, inputs, runs[:2], grown, CORRECTED)
    settle_periods(spark, inputs, runs, grown, CORRECTED)
    settle_periods(spark, inputs, runs, fresh, CORRECTED)
    assert_same_rows(grown.ledger.read().toPandas(), fresh.ledger.read().toPandas())
    assert_same_rows(grown.summary.read().toPandas(), fresh.summary.read().toPandas())
    assert grown.ledger.read().where(F.col("pay_date") == F.lit(CUTS[2])).count() > 0


def test_changed_input_files_are_noticed(spark, tmp_path):
    for name in SETTLEMENT_INPUTS:
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    before = input_version(spark, str(tmp_path))
    assert input_version(spark, str(tmp_path)) == before
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/commissions.parquet")
    assert input_version(spark, str(tmp_path)) != before


def test_lines_of_a_period_lie_in_one_file(spark):
    store = _store(spark, "files")
    scattered = history_inputs(spark)
    scattered = scattered.replace(adjustments=scattered.adjustments.repartition(6, "id"))
    settle_periods(spark, scattered, [Run(c, "u", TS) for c in CUTS[:2]], store, CORRECTED)
    assert len(spark.read.parquet(f"{store.root}/lines").inputFiles()) == 2
