"""Streaming jobs equal the same totals over the whole table, also across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from settlekit.plans import jobs
from settlekit.plans.audits_sql import LIVE_INCOME_SQL
from settlekit.sources.inputs import load_inputs, read_table
from settlekit.streaming.adjustment_lines import run_adjustment_lines
from settlekit.streaming.commission_totals import commission_totals, run_commission_totals
from settlekit.streaming.live_income import run_live_income
from settlekit.streaming.rerun_worklist import late_rows, run_rerun_worklist, worklist

from tests.conftest import M, assert_same_rows, duck, make_inputs, table


def _split(spark, src_dir, name, out_dir, parts, suffixes):
    """Copy one table into ``parts`` arrival files (re-delivered copies spread over files)."""
    df = read_table(spark, src_dir, name).withColumn("_part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    for k, suffix in zip(range(parts), suffixes):
        df.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"tmp_{name}_{suffix}")
        )
        folder = os.path.join(out_dir, f"tmp_{name}_{suffix}")
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, part), os.path.join(out_dir, f"{name}_{suffix}.parquet"))


def test_commission_totals_resume_without_double_counting(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    _split(spark, sf001, "commissions", feed, 3, ["a", "b", "c"])
    held_back = os.path.join(work, "commissions_c.parquet")
    os.rename(os.path.join(feed, "commissions_c.parquet"), held_back)

    out, ck = os.path.join(work, "totals"), os.path.join(work, "ck")
    run_commission_totals(spark, feed, out, ck, files_per_batch=1)
    os.rename(held_back, os.path.join(feed, "commissions_c.parquet"))  # more items arrive after a stop
    got = run_commission_totals(spark, feed, out, ck, files_per_batch=1).toPandas()

    expected = commission_totals(read_table(spark, sf001, "commissions")).toPandas()
    assert_same_rows(got, expected)


def test_adjustment_lines_land_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    _split(spark, sf001, "adjustments", feed, 2, ["a", "b"])
    partners = read_table(spark, sf001, "partners")
    out, ck = os.path.join(work, "lines"), os.path.join(work, "ck")
    run_adjustment_lines(spark, feed, partners, out, ck, files_per_batch=1)
    got = run_adjustment_lines(spark, feed, partners, out, ck, files_per_batch=1)
    assert got.count() == read_table(spark, sf001, "adjustments").count()
    assert got.groupBy("ref_id").count().where("count > 1").count() == 0


def test_rerun_worklist_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    got = run_rerun_worklist(spark, sf001, os.path.join(work, "w"), os.path.join(work, "ck")).toPandas()
    expected = worklist(late_rows(
        read_table(spark, sf001, "commissions"), read_table(spark, sf001, "adjustments"),
        read_table(spark, sf001, "bonus_results"),
    )).toPandas()
    assert_same_rows(got, expected)
    assert len(got) > 0 and dt.date(2000, 1, 1) < min(got.pay_date)


def test_streams_read_tables_stored_as_folders_and_resume(spark, sf001):
    feed = tempfile.mkdtemp(prefix="stream-")
    items = read_table(spark, sf001, "commissions")
    items.where("id % 2 = 0").repartition(3).write.parquet(os.path.join(feed, "commissions.parquet"))
    first = jobs.commission_stream_totals(spark, feed)
    assert_same_rows(first.toPandas(), commission_totals(items.where("id % 2 = 0")).toPandas())
    items.where("id % 2 = 1").write.mode("append").parquet(os.path.join(feed, "commissions.parquet"))
    assert_same_rows(jobs.commission_stream_totals(spark, feed).toPandas(), commission_totals(items).toPandas())


def test_a_missing_stream_table_is_an_error(spark):
    with pytest.raises(AnalysisException):
        jobs.commission_stream_totals(spark, tempfile.mkdtemp(prefix="stream-"))


def _live(spark, feed, work, dimensions):
    return run_live_income(spark, feed, dimensions, work, os.path.join(work, "ck"), files_per_batch=1)


def test_live_income_follows_arrivals_stops_and_repeated_batches(spark, sf001):
    feed, work = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    for name in ("bonus_results", "commissions", "adjustments"):
        _split(spark, sf001, name, feed, 2, ["a", "b"])
    held_back = os.path.join(work, "commissions_b.parquet")
    os.rename(os.path.join(feed, "commissions_b.parquet"), held_back)
    dimensions = load_inputs(spark, sf001)
    before = _live(spark, feed, work, dimensions).toPandas()
    os.rename(held_back, os.path.join(feed, "commissions_b.parquet"))  # arrives after a stop
    _live(spark, feed, work, dimensions)
    # Without the record of its end, the last batch is taken for interrupted and runs again.
    commits = os.path.join(work, "ck", "state", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    got = _live(spark, feed, work, dimensions).toPandas()
    expected = duck(sf001).sql(LIVE_INCOME_SQL).df()
    assert_same_rows(got, expected)
    assert before["income"].sum() != got["income"].sum()


def test_live_income_counts_lines_by_the_rules(spark):
    feed, work = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    day, arrived = dt.date(2024, 6, 30), dt.datetime(2024, 6, 1)
    dimensions = make_inputs(
        spark,
        schemes=[dict(code="S1", cnb_type=2, partner_code="P1", channel="C", bonus_type="B1")],
        scheme_calendar=[dict(cnb_code="S1", partner_code="P1", channel="C", cutoff_date=day)],
        gl_mapping=[dict(type=t, channel="C", type_group=g, tax_nontax="Taxable") for t, g in
                    (("B1", "COMMISSION"), ("FY_COM", "COMMISSION"), ("A1", "OTHER_INCOME"))])
    item = dict(id=7, partner_code="P1", channel="C", pay_date=day, cutoff_date=day, component_year=1, com_amount=M(10), created_date=arrived)
    bonus = dict(result_code="S1", partner_code="P1", channel="C", calculate_date=day, cutoff_date=day, result_value="2.5", created_date=arrived)
    entry = dict(partner_code="P2", channel="C", cutoff_date=day, type_code="A1", created_date=arrived)
    facts = dict(
        commissions=[item, item, {**item, "id": 8, "partner_code": "P2"}],  # a copy, and a partner without a scheme
        bonus_results=[bonus, bonus, {**bonus, "result_value": "none"}],
        adjustments=[{**entry, "id": 1}, {**entry, "id": 2, "agent_code": "A", "amount": M(5)}, {**entry, "id": 3, "type_group": "WON", "amount": M(9)}])
    for name, rows in facts.items():
        table(spark, name, rows).write.parquet(os.path.join(feed, f"{name}.parquet"))
    _live(spark, feed, work, dimensions)
    table(spark, "commissions", [item]).write.mode("append").parquet(os.path.join(feed, "commissions.parquet"))  # a late copy
    got = {(r["partner_code"], r["income"]) for r in _live(spark, feed, work, dimensions).collect()}
    assert got == {("P1", M("16.00")), ("P2", M("0.00"))}
    twice = dimensions.replace(gl_mapping=dimensions.gl_mapping.union(dimensions.gl_mapping.where("type = 'A1'").withColumn("tax_nontax", F.lit("x"))))
    with pytest.raises(Exception, match="mapped more than once: A1"):
        _live(spark, feed, tempfile.mkdtemp(prefix="stream-"), twice)
