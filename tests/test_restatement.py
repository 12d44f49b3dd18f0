"""The history settled at once against settling it period by period, and its repair."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from settlekit.config import CORRECTED, Run
from settlekit.operators.summary import CHANNEL_KEY, bucket_lines, channel_sums
from settlekit.plans.periods import restate, settle_periods
from settlekit.plans.restatement import balance_chains, carried_balances, partner_periods, repair, restate_at_once, stored_openings
from settlekit.schemas import SUMMARY_SCHEMA, names
from settlekit.sources.store import SettlementStore, new_work_dir

from tests.conftest import D, M, assert_same_rows, make_inputs

CUTS = [D("2023-11-30"), D("2023-12-31"), D("2024-01-15"), D("2024-01-31"), D("2024-02-29")]
TS, LATER = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
CONTENT = [c for c in names(SUMMARY_SCHEMA) if not c.startswith("created_")]


def tables():
    """Made-up partners with gaps in their calendars, debts, and holds that start, end and are released."""
    rng = random.Random(11)
    types = [("BON", "BONUS", "Taxable"), ("DCL", "DEBT_CLEARANCE", "NonTaxable"), ("OND", "OTHER_DEDUCTION", "NonTaxable")]
    codes = [f"P{k}" for k in range(8)]
    # P0 has every cutoff, P7 none; the others miss some, also the one before the first period.
    calendar = [dict(partner_code=p, cutoff_date=d, cutoff_type="CNB_CUTOFF")
                for k, p in enumerate(codes[:7]) for d in [D("2023-10-31"), *CUTS] if k == 0 or rng.random() < 0.7]
    adjustments = [
        dict(id=n, cutoff_date=rng.choice(CUTS), channel=rng.choice("AB"), channel_name=rng.choice(["N", "M"]),
             partner_code=rng.choice([*codes, None]), type_code=rng.choice(types)[0], amount=M(rng.randrange(-900, 1500)))
        for n in range(60)]
    holds = [dict(id=k, channel="A", channel_name="H", partner_code=codes[k % 8], holding_type="01", value_type=rng.choice(["01", "02"]),
                  hold_value=M(rng.randrange(10, 60)), start_date=rng.choice(CUTS), end_date=rng.choice([None, CUTS[-2]])) for k in range(10)]
    releases = [dict(id=k, hold_ref_id=k, cutoff_date=rng.choice(CUTS[2:]), channel="A", channel_name="H",
                     partner_code=codes[k % 8], amount=M(rng.randrange(5, 90))) for k in range(6)]
    prior = [dict(partner_code=p, channel=c, channel_name="old", pay_date=d, ending_balance=M(rng.randrange(-500, 500)),
                  payment_bank_transfer=M(rng.randrange(0, 90)), hold_payment_y=M(rng.randrange(0, 40)),
                  taxable_income_y=M(rng.randrange(0, 900)), tax_y=M(0))
             for p in codes for c in "AB" for d in [D("2023-10-31"), *CUTS] if rng.random() < 0.6]
    mapping = [dict(type=t, channel=c, type_name=t, type_group=g, type_group_name=g, tax_nontax=f, tax_rate=M(10), kpi_type="k")
               for t, g, f in types for c in "AB"]
    return dict(partners=[dict(code=p, name=f"name {p}", status="ACTIVE") for p in codes[:-1]], gl_mapping=mapping,
                cutoff_calendar=calendar, adjustments=adjustments, holds=holds, releases=releases, prior_summaries=prior)


@pytest.fixture(scope="module")
def inputs(spark):
    return make_inputs(spark, **tables())


@pytest.fixture(scope="module")
def settled(spark, inputs):
    return restate_at_once(spark, inputs, CUTS, "new", TS, store(spark))


def store(spark):
    return SettlementStore(spark, new_work_dir(spark, "test"))


def test_settling_at_once_equals_one_period_after_the_other(spark, inputs):
    # Without the second cutoff, balances after it start again from the summaries stored for it.
    cuts = [CUTS[0], *CUTS[2:]]
    folded = store(spark)
    one_by_one = settle_periods(spark, inputs, [Run(c, "u", TS) for c in cuts], folded, CORRECTED)
    at_once = restate_at_once(spark, inputs, cuts, "u", TS, store(spark))
    assert_same_rows(at_once.summary.toPandas(), one_by_one.toPandas())
    assert_same_rows(at_once.ledger.toPandas(), folded.ledger.read().toPandas())


def test_lines_of_a_history_are_written_once(spark, inputs, monkeypatch):
    stage, staged = SettlementStore.stage, Counter()

    def counted(self, rows, schema):
        path, copy = stage(self, rows, schema)
        if "data_type" in copy.columns:
            staged.update(r.data_type for r in copy.collect())
        return path, copy

    monkeypatch.setattr(SettlementStore, "stage", counted)
    ledger = restate_at_once(spark, inputs, CUTS[:2], "u", TS, store(spark)).ledger
    assert {"ADHOC", "HOLD_PARTNER"} <= {r.data_type for r in ledger.collect()}
    assert "ADHOC" not in staged


def test_a_repair_equals_a_fresh_restatement_and_keeps_what_did_not_change(spark, inputs, settled):
    # Two entries arrive late, and the second cutoff was forgotten.
    before = inputs.replace(adjustments=inputs.adjustments.where(~F.col("id").isin(3, 17)))
    fresh = settled.summary.toPandas()
    repaired = store(spark)
    old = restate_at_once(spark, before, [CUTS[0], *CUTS[2:]], "old", TS, repaired).summary.toPandas()
    now = repair(spark, inputs, CUTS, "repair", LATER, repaired).summary.toPandas()
    assert_same_rows(now[CONTENT], fresh[CONTENT])
    kept = now[now["created_by"] == "old"]
    same = now[CONTENT].astype(str).merge(old[CONTENT].astype(str))
    assert len(kept) == len(same) and set(now["created_by"]) == {"old", "repair"}
    assert_same_rows(repair(spark, inputs, CUTS, "again", LATER, repaired).summary.toPandas(), now)


def test_a_period_added_before_others_reopens_them(spark, inputs):
    added = store(spark)
    settle_periods(spark, inputs, [Run(CUTS[1], "u", TS)], added, CORRECTED)
    settle_periods(spark, inputs, [Run(CUTS[0], "u", TS)], added, CORRECTED)
    fresh = settle_periods(spark, inputs, [Run(c, "u", TS) for c in CUTS[:2]], store(spark), CORRECTED)
    assert_same_rows(added.summary.read().toPandas(), fresh.toPandas())
    assert added.completed() == CUTS[:2] and fresh.groupBy(*CHANNEL_KEY).count().where("count > 1").isEmpty()


def test_restatement_settles_open_periods_together_and_goes_on_after_a_stop(spark, inputs, monkeypatch):
    folded, stopped = store(spark), store(spark)
    one_by_one = settle_periods(spark, inputs, [Run(c, "u", TS) for c in CUTS], folded, CORRECTED).toPandas()

    def stop(cutoff):
        if cutoff == CUTS[1]:
            raise InterruptedError(cutoff)

    # No run per period: the work of planning and starting jobs must not grow with each one.
    monkeypatch.delattr("settlekit.plans.periods.publish_period")
    with pytest.raises(InterruptedError):
        restate(spark, inputs, CUTS[0], CUTS[-1], "u", TS, CORRECTED, stopped, on_period=stop)
    assert stopped.completed() == CUTS[:2]
    done = []
    resumed = restate(spark, inputs, CUTS[0], CUTS[-1], "u", TS, CORRECTED, stopped, on_period=done.append)
    assert done == CUTS[2:]
    assert_same_rows(resumed.toPandas(), one_by_one)
    assert_same_rows(stopped.ledger.read().toPandas(), folded.ledger.read().toPandas())


def test_ledger_lines_are_added_up_without_sorting_them(settled):
    plan = channel_sums(bucket_lines(settled.ledger))._jdf.queryExecution().executedPlan().toString()
    first = [line for line in plan.splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in first


def test_partitions_of_balances_are_not_merged(spark, inputs, settled):
    periods = partner_periods(inputs.cutoff_calendar, Run(min(CUTS), "new", TS).for_cutoffs(CUTS))
    sums = channel_sums(bucket_lines(settled.ledger))
    chains = balance_chains(sums, stored_openings(inputs.prior_summaries, periods), periods)
    carried = carried_balances(chains, settled.ledger.where("data_type IN ('HOLD_PARTNER', 'RELEASE_PARTNER')"))
    assert carried.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
