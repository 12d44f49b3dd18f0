"""Settlement requests served together against serving them one after the other."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from settlekit.plans.periods import process_requests, served_rows, settle_next
from settlekit.sources.store import SettlementStore, new_work_dir

from tests.conftest import M, assert_same_rows, make_inputs, table
from tests.test_restatement import CUTS, tables


def test_requests_served_together_equal_one_after_the_other(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up schemes; some calendar rows name another partner than their scheme, so that eligibility depends on the whole list.
    schemes = [dict(code=f"S{k}", channel="A", channel_name=f"N{k % 2}", partner_code=f"P{k % 4}", bonus_type="COM", cnb_type=2) for k in range(8)]
    due = [dict(cnb_code=f"S{k}", partner_code=f"P{rng.randrange(4)}", channel="A", cutoff_date=d, result_type="r") for k in range(8) for d in CUTS[2:]]
    commissions = [dict(id=n, partner_code=f"P{n % 5}", channel="A", cutoff_date=d, pay_date=d, frequency="00", com_amount=M(10 + n))
                   for n, d in enumerate(CUTS * 5)]
    results = [dict(result_code=f"S{k}", channel="A", partner_code=f"P{k % 4}", cutoff_date=d, calculate_date=d, result_value="70") for k in range(8) for d in CUTS[3:]]
    made_up = tables()
    made_up["gl_mapping"] += [dict(type=t, channel="A", type_group=g, tax_nontax="Taxable", tax_rate=M(5)) for t, g in (("COM", "COMMISSION"), ("SG_COM", "COMMISSION"))]
    for k, hold in enumerate(made_up["holds"]):
        hold.update({"holding_type": "02", "type_code": "BON"} if k % 2 else {})
    for k, entry in enumerate(made_up["adjustments"]):
        entry["agent_code"] = "agent" if k % 5 == 0 else None
    inputs = make_inputs(spark, **made_up, schemes=schemes, scheme_calendar=due, commissions=commissions, bonus_results=results)

    lists = [None, "P0,P1", "P3", None, "P1,P2, P6", "P0", None, " ,"]
    cutoffs = [CUTS[2], CUTS[2], CUTS[3], CUTS[3], CUTS[2], CUTS[3], CUTS[4], CUTS[4]]
    queue = [dict(request_id=50 - k, requested_at=dt.datetime(2024, 3, 1 + k), cutoff_date=d, partner_list=p, username=f"u{k}")
             for k, (d, p) in enumerate(zip(cutoffs, lists))]
    one_by_one, together = (SettlementStore(spark, new_work_dir(spark, "requests")) for _ in range(2))
    for r in queue:
        settle_next(spark, inputs, r["cutoff_date"], r["partner_list"], r["username"], r["requested_at"], one_by_one)

    # No run per request: the number of Spark jobs must not grow with the queue.
    monkeypatch.delattr("settlekit.plans.periods.settle_period")
    process_requests(spark, inputs, table(spark, "run_requests", queue[:5]), together)
    process_requests(spark, inputs, table(spark, "run_requests", queue), together)
    assert_same_rows(together.summary.read().toPandas(), one_by_one.summary.read().toPandas())
    assert_same_rows(together.ledger.read().toPandas(), one_by_one.ledger.read().toPandas())
    assert served_rows(spark, together).select("request_id").distinct().count() == 7


def test_commission_items_are_summed_once_for_all_requests(spark):
    made_up = tables()
    made_up["gl_mapping"] += [dict(type=t, channel="A", type_group="COMMISSION", tax_nontax="Taxable", tax_rate=M(5)) for t in ("COM", "SG_COM")]
    day = CUTS[2]
    inputs = make_inputs(
        spark, **made_up, schemes=[dict(code="S", channel="A", channel_name="N", partner_code="P0", bonus_type="COM", cnb_type=2)],
        scheme_calendar=[dict(cnb_code="S", partner_code="P0", channel="A", cutoff_date=day, result_type="r")],
        commissions=[dict(id=n, partner_code="P0", channel="A", cutoff_date=day, pay_date=day, frequency="00", com_amount=M(10)) for n in range(20)])
    read = spark.sparkContext.accumulator(0)

    @F.udf("decimal(20,2)")
    def counted(amount):
        read.add(1)
        return amount

    items = inputs.commissions.withColumn("com_amount", counted("com_amount"))
    store = SettlementStore(spark, new_work_dir(spark, "requests"))
    queue = [dict(request_id=1, requested_at=dt.datetime(2024, 3, 1), cutoff_date=day, partner_list=None, username="u")]
    process_requests(spark, inputs.replace(commissions=items), table(spark, "run_requests", queue), store)
    assert store.ledger.read().where("type_code = 'SG_COM' AND data_type = 'SYSTEM'").agg(F.sum("amount")).first()[0] == 200
    assert read.value == 20
