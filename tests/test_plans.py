"""Physical plans: filters reach the scan, no Python in the hot path, no
Cartesian products, and repeated deliveries are removed by hashing."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from settlekit.config import CORRECTED, Run
from settlekit.plans import jobs
from settlekit.plans.settle import settle
from settlekit.sources.inputs import load_inputs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def settled(spark, data_root):
    inputs = load_inputs(spark, f"{data_root}/sf0.001")
    return settle(inputs, Run(dt.date(2024, 6, 30), "t", dt.datetime(2024, 7, 1)), CORRECTED)


def test_no_python_and_no_cartesian_products(settled):
    for df in (settled.ledger, settled.summary):
        text = plan_text(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text, bad


def test_date_filters_reach_the_scans(spark, data_root):
    text = plan_text(jobs.commission_lines(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(pay_date,2024-06-30)" in text
    assert "EqualTo(cutoff_date,2024-06-30)" in text
    # Columns the commission lines never use stay out of the scan.
    assert "policy_no" not in text and "agent_code" not in text


def test_copies_are_removed_by_a_hash_aggregate(spark, data_root):
    text = plan_text(jobs.commission_classify(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in text and "SortAggregate" not in text
