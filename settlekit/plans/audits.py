"""Checks of the raw inputs: data that a settlement run would silently pay
twice, drop, book to the wrong partner or fail on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.config import AS_WRITTEN, Policy, Run
from settlekit.functions.holds import hold_active_at
from settlekit.functions.money import zero, money
from settlekit.operators.holds import INCOME_TYPE_HOLD
from settlekit.operators.keys import DuplicateLookupKey, key_violations
from settlekit.operators.ledger import (
    PARTNER_SCHEME, assemble_ledger, commission_classify, commission_eligibility,
    commission_lines, commission_type,
)
from settlekit.operators.summary import SETTLEMENT_CUTOFF, opening_balances, previous_cutoff
from settlekit.plans.settle import line_sets
from settlekit.schemas import INPUT_SCHEMAS
from settlekit.sources.inputs import Inputs, bonus_quarantine, distinct_items
from settlekit.functions.text import not_a_number


def quarantine_bonus_results(inputs: Inputs) -> DataFrame:
    """Scheme results whose value is not a number, with the reason."""
    return bonus_quarantine(inputs.bonus_results)


def unmatched_bonus_results(inputs: Inputs, run: Run) -> DataFrame:
    """Why each scheme result of the cutoff gives no bonus line (first reason that applies)."""
    r = inputs.bonus_results.where(F.col("calculate_date") == F.lit(run.cutoff))
    s = inputs.schemes.select(
        F.col("code").alias("s_code"), F.col("channel").alias("s_channel"),
        F.col("partner_code").alias("s_partner"), F.col("cnb_type").alias("s_type"),
    )
    j = r.join(s, r["result_code"] == s["s_code"], "left")
    same = F.coalesce((F.col("s_channel") == F.col("channel")) & (F.col("s_partner") == F.col("partner_code")), F.lit(False))
    reason = (
        F.when(F.col("s_code").isNull(), "unknown scheme")
        .when(~F.coalesce(F.col("s_type") == PARTNER_SCHEME, F.lit(False)), "not a partner scheme")
        .when(~same, "channel or partner differs")
        .when(not_a_number(F.col("result_value")), "not a number")
    )
    return j.select(
        "result_code", "channel", "partner_code", "cutoff_date", "result_value", "result_type",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def mapping_key_violations(inputs: Inputs, run: Run, policy: Policy = AS_WRITTEN) -> DataFrame:
    """Type-mapping keys with several rows, and whether the cutoff's lines use them."""
    bad = key_violations(inputs.gl_mapping, ["type", "channel"])
    lines = assemble_ledger(line_sets(inputs, run, policy).all(), run)
    used = lines.select(F.col("type_code").alias("type"), "channel").distinct().withColumn("used", F.lit(True))
    return bad.join(used, ["type", "channel"], "left").select(
        "type", "channel", "copies", F.coalesce(F.col("used"), F.lit(False)).alias("used_at_cutoff")
    )


def partner_key_violations(inputs: Inputs) -> DataFrame:
    """Partner codes registered more than once, with the number of distinct names."""
    return (
        inputs.partners.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("name").alias("names"))
        .where(F.col("copies") > 1)
    )


def hold_release_totals(inputs: Inputs) -> DataFrame:
    """What each partner-level income-type hold has released over the whole history."""
    holds = inputs.holds.where(
        (F.col("holding_type") == INCOME_TYPE_HOLD) & F.col("agent_code").isNull()
    ).select(F.col("id").alias("hold_ref_id"), "partner_code", "value_type", "hold_value")
    totals = inputs.releases.groupBy("hold_ref_id").agg(
        F.count(F.lit(1)).alias("releases"),
        money(F.sum("amount")).alias("released_amount"),
        F.min("cutoff_date").alias("first_release"),
        F.max("cutoff_date").alias("last_release"),
    )
    return holds.join(totals, "hold_ref_id", "inner").select(
        F.col("hold_ref_id").alias("hold_id"), "partner_code", "value_type", "hold_value",
        "releases", "released_amount", "first_release", "last_release",
    )


def month_ends(first: dt.date, last: dt.date):
    """Array column of the month ends from ``first``'s month to ``last``'s month."""
    start = F.lit(first.replace(day=1))
    stop = F.lit(last.replace(day=1))
    return F.transform(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d))


def hold_active_periods(inputs: Inputs, first: dt.date, last: dt.date) -> DataFrame:
    """The month-end cutoffs between ``first`` and ``last`` at which each hold is in force.

    The cutoffs are a bounded array per hold (one entry per month), filtered by
    the activity rule; no join against a calendar is needed.
    """
    def active(d):
        return hold_active_at(d)

    cutoffs = F.filter(month_ends(first, last), active)
    holds = inputs.holds.withColumn("active", cutoffs)
    return holds.where(F.size("active") > 0).select(
        F.col("id").alias("hold_id"), "partner_code", "holding_type",
        F.array_min("active").alias("first_active"),
        F.array_max("active").alias("last_active"),
        F.size("active").cast("bigint").alias("active_cutoffs"),
    )


def commission_by_year_type(inputs: Inputs) -> DataFrame:
    """All commission items by pay date, channel and commission type, with claw-backs."""
    items = distinct_items(
        inputs.commissions, "pay_date", "channel", "frequency", "component_year", "com_amount"
    ).withColumn("com_type", commission_type())
    return items.groupBy("pay_date", "channel", "com_type").agg(
        F.count(F.lit(1)).alias("items"),
        money(F.sum("com_amount")).alias("amount"),
        F.count_if(F.col("com_amount") < 0).alias("clawbacks"),
    )


def cutoff_calendar_gaps(inputs: Inputs) -> DataFrame:
    """Month-end settlement cutoffs missing between a partner's first and last one."""
    cal = inputs.cutoff_calendar.where(
        (F.col("cutoff_type") == SETTLEMENT_CUTOFF) & (F.col("cutoff_date") == F.last_day("cutoff_date"))
    ).select("partner_code", "cutoff_date")
    span = cal.groupBy("partner_code").agg(F.min("cutoff_date").alias("first"), F.max("cutoff_date").alias("last"))
    expected = span.select(
        "partner_code",
        F.explode(
            F.transform(
                F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")),
                lambda d: F.last_day(d),
            )
        ).alias("missing_cutoff"),
    )
    have = cal.select("partner_code", F.col("cutoff_date").alias("missing_cutoff")).distinct()
    return expected.join(have, ["partner_code", "missing_cutoff"], "left_anti")


def schemes_due(inputs: Inputs) -> DataFrame:
    """Partner schemes due per calendar cutoff and scheme type."""
    s = inputs.schemes.where(F.col("cnb_type") == PARTNER_SCHEME).select(
        F.col("code").alias("cnb_code"), "bonus_type", F.col("partner_code").alias("scheme_partner")
    )
    j = inputs.scheme_calendar.select("cnb_code", "cutoff_date").join(s, "cnb_code", "inner")
    return j.groupBy("cutoff_date", "bonus_type").agg(
        F.count_distinct("cnb_code").alias("schemes_due"),
        F.count_distinct("scheme_partner").alias("partners"),
        F.count(F.lit(1)).alias("calendar_rows"),
    )


def duplicate_commission_copies(inputs: Inputs) -> DataFrame:
    """Commission items delivered more than once.

    Copies are identical, so grouping by all reported columns finds them with a
    hash aggregate instead of a sort.
    """
    details = ["partner_code", "pay_date", "com_amount", "created_date"]
    copies = inputs.commissions.groupBy("id", *details).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select("id", "copies", *details)


def commission_fanout_audit(inputs: Inputs, run: Run) -> DataFrame:
    """Partners whose commission is paid several times over because several
    eligibility rows match them, with what they earned and what was paid."""
    elig = commission_eligibility(inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping, run)
    counts = elig.groupBy("partner_code").agg(F.count(F.lit(1)).alias("eligibility_rows")).where(
        F.col("eligibility_rows") > 1
    )
    classified = commission_classify(inputs.commissions, run)
    source = classified.groupBy("partner_code").agg(F.sum("com_amount").alias("source_amount"))
    paid = commission_lines(classified, elig, run, AS_WRITTEN).groupBy("partner_code").agg(
        F.sum("amount").alias("paid_amount")
    )
    return counts.join(source, "partner_code", "left").join(paid, "partner_code", "left").select(
        "partner_code", "eligibility_rows",
        money(F.coalesce("source_amount", zero())).alias("source_amount"),
        money(F.coalesce("paid_amount", zero())).alias("paid_amount"),
    )


def opening_fanout_audit(inputs: Inputs, run: Run) -> DataFrame:
    """Partners whose previous summary has several rows (each multiplies the new summary)."""
    prev = previous_cutoff(inputs.cutoff_calendar, run)
    opening = opening_balances(inputs.prior_summaries, prev, run, AS_WRITTEN)
    return (
        opening.groupBy("partner_code")
        .agg(
            F.first("pay_date").alias("prev_cutoff_date"),
            F.count(F.lit(1)).alias("opening_rows"),
            F.count_distinct("channel").alias("channels"),
            money(F.sum("ending_balance")).alias("total_ending_balance"),
            money(F.max("ending_balance")).alias("max_ending_balance"),
        )
        .where(F.col("opening_rows") >= 2)
    )


def ytd_reset_audit(inputs: Inputs) -> DataFrame:
    """Partner cutoffs where the January rule and the calendar-year rule disagree
    about clearing year-to-date income."""
    dates = (
        inputs.cutoff_calendar.where(F.col("cutoff_type") == SETTLEMENT_CUTOFF)
        .select("partner_code", "cutoff_date").distinct()
    )
    w = Window.partitionBy("partner_code").orderBy("cutoff_date")
    with_prev = dates.withColumn("prev_cutoff_date", F.lag("cutoff_date").over(w)).where(
        F.col("prev_cutoff_date").isNotNull()
    )
    month_rule = F.month("cutoff_date") == 1
    year_rule = F.year("prev_cutoff_date") != F.year("cutoff_date")
    return with_prev.select(
        "partner_code", "cutoff_date", "prev_cutoff_date",
        month_rule.alias("month_rule"), year_rule.alias("year_rule"),
    ).where(F.col("month_rule") != F.col("year_rule"))


def agent_adjustment_audit(inputs: Inputs, run: Run) -> DataFrame:
    """Agents' manual entries of the cutoff, which an all-partner run books to the partner."""
    return inputs.adjustments.where(
        (F.col("cutoff_date") == F.lit(run.cutoff)) & F.col("agent_code").isNotNull()
    ).select("id", "partner_code", "agent_code", "channel", "type_code", "amount")


def scope_mismatch_audit(inputs: Inputs) -> DataFrame:
    """Scheme calendar rows naming another partner than their scheme's."""
    s = inputs.schemes.select(F.col("code").alias("cnb_code"), F.col("partner_code").alias("scheme_partner"))
    j = inputs.scheme_calendar.join(s, "cnb_code", "inner")
    differs = ~F.coalesce(F.col("partner_code") == F.col("scheme_partner"), F.lit(False))
    return j.where(differs).select(
        "cnb_code", "cutoff_date", "channel", F.col("partner_code").alias("calendar_partner"), "scheme_partner"
    )


def orphan_releases(inputs: Inputs) -> DataFrame:
    """Releases pointing at no hold rule."""
    ids = inputs.holds.select(F.col("id").alias("hold_ref_id"))
    return inputs.releases.join(ids, "hold_ref_id", "left_anti").select(
        "id", "hold_ref_id", "cutoff_date", "channel", "channel_name", "partner_code", "amount"
    )


def ineligible_commissions(inputs: Inputs, run: Run) -> DataFrame:
    """The cutoff's commission items of partners without an eligible commission scheme."""
    elig = commission_eligibility(inputs.schemes, inputs.scheme_calendar, inputs.gl_mapping, run)
    classified = commission_classify(inputs.commissions, run)
    missing = classified.join(elig.select("partner_code"), "partner_code", "left_anti")
    return missing.groupBy("partner_code").agg(
        F.count(F.lit(1)).alias("items"), money(F.sum("com_amount")).alias("amount")
    )


def blank_string_report(spark: SparkSession, input_dir: str, tables: list[str]) -> DataFrame:
    """Empty, missing, space-only and space-padded values of every string column,
    counted on the inputs as delivered (before ``''`` becomes NULL)."""
    import os

    parts = []
    for name in tables:
        raw = spark.read.parquet(os.path.join(input_dir, f"{name}.parquet"))
        string_cols = [f.name for f in INPUT_SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for c in string_cols:
            v = F.col(c)
            space_only = (v != "") & v.rlike("^ +$")
            padded = (v.startswith(" ") | v.endswith(" ")) & ~v.rlike("^ +$")
            aggs += [
                F.count_if(v == "").alias(f"{c}__blanks"),
                F.count_if(v.isNull()).alias(f"{c}__nulls"),
                F.count_if(space_only).alias(f"{c}__space_only"),
                F.count_if(padded).alias(f"{c}__padded"),
            ]
        counted = raw.agg(*aggs)
        entries = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__blanks").alias("blanks"), F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__space_only").alias("space_only"), F.col(f"{c}__padded").alias("padded"),
            )
            for c in string_cols
        ])
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count", F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "row_count", "blanks", "nulls", "space_only", "padded")


def positive_deduction_audit(inputs: Inputs) -> DataFrame:
    """Manual deductions entered with a positive amount (the summary would add them as income)."""
    m = inputs.gl_mapping.select(
        F.col("type").alias("type_code"), "channel", F.col("type_group").alias("m_group")
    )
    bad = key_violations(inputs.gl_mapping, ["type", "channel"]).select(
        F.col("type").alias("type_code"), "channel"
    )
    used = bad.join(inputs.adjustments.select("type_code", "channel"), ["type_code", "channel"], "left_semi")
    if used.limit(1).collect():
        raise DuplicateLookupKey("an adjustment looks up a type-mapping key with several rows")
    j = inputs.adjustments.join(m, ["type_code", "channel"], "left")
    group = F.coalesce(F.col("type_group"), F.col("m_group"))
    return j.where((F.upper(group) == "OTHER_DEDUCTION") & (F.col("amount") > 0)).select(
        "id", "cutoff_date", "partner_code", "type_code", group.alias("effective_group"), "amount"
    )


def stored_transfer_audit(inputs: Inputs) -> DataFrame:
    """Stored summaries whose transfer is not the ending balance less held money, floored at zero."""
    expected = money(F.greatest(F.col("ending_balance") - F.col("hold_payment_y"), zero()))
    rows = inputs.prior_summaries.withColumn("expected_transfer", expected)
    wrong = F.col("payment_bank_transfer").isNull() | (F.col("payment_bank_transfer") != F.col("expected_transfer"))
    return rows.where(wrong).select(
        "partner_code", "channel", "pay_date", "ending_balance", "hold_payment_y",
        "payment_bank_transfer", "expected_transfer",
    )


def late_commissions(inputs: Inputs) -> DataFrame:
    """Commission items that arrived after their pay date had passed."""
    items = distinct_items(inputs.commissions, "pay_date", "partner_code", "com_amount", "created_date")
    late = items.where(F.col("created_date") >= F.date_add("pay_date", 1).cast("timestamp_ntz"))
    return late.groupBy("pay_date", "partner_code").agg(
        F.count(F.lit(1)).alias("late_items"),
        money(F.sum("com_amount")).alias("late_amount"),
        F.min("created_date").alias("first_late_arrival"),
    )


def arrival_lag_profile(inputs: Inputs) -> DataFrame:
    """How many days after (or before) their pay date fact rows arrive, per table."""
    def lags(df: DataFrame, source: str, pay_col: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.datediff(F.to_date("created_date"), F.col(pay_col)).cast("int").alias("lag_days"),
        )

    rows = (
        lags(distinct_items(inputs.commissions, "pay_date", "created_date"), "commissions", "pay_date")
        .unionByName(lags(inputs.adjustments, "adjustments", "cutoff_date"))
        .unionByName(lags(inputs.bonus_results, "bonus_results", "calculate_date"))
    )
    return rows.groupBy("source", "lag_days").agg(F.count(F.lit(1)).alias("row_count"))


def request_scope_totals(inputs: Inputs, scope: DataFrame) -> DataFrame:
    """Per settlement request, the manual adjustments at its cutoff inside its scope.

    Adjustments are first reduced to one row per cutoff and partner, so the
    requests join a small table however many entries a partner has.
    """
    per_partner = inputs.adjustments.groupBy("cutoff_date", "partner_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    per_cutoff = per_partner.groupBy("cutoff_date").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    listed = scope.where(~F.col("select_all")).join(per_partner, ["cutoff_date", "partner_code"], "inner")
    everyone = scope.where(F.col("select_all")).join(per_cutoff, "cutoff_date", "inner")
    hits = listed.select("request_id", "n", "amt").unionByName(everyone.select("request_id", "n", "amt"))
    totals = hits.groupBy("request_id").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    requests = inputs.run_requests.select("request_id", "cutoff_date")
    return requests.join(totals, "request_id", "left").select(
        "request_id", "cutoff_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows_in_scope"),
        money(F.coalesce(F.col("amt"), zero())).alias("amount_in_scope"),
    )



def settlement_readiness(inputs: Inputs, run: Run) -> DataFrame:
    """Checks to clear before settling a cutoff, one row per check.

    Each row counts the cutoff's items a settlement would pay wrongly or not at
    all, and totals their amount where they carry one: unparseable scheme
    results, results matching no partner scheme, releases pointing at no hold,
    agents' entries an all-partner run books to the partner, commission of
    partners without an eligible scheme, and commission items that arrived
    after the pay date.  All checks are aggregated lazily into one result.
    """
    d = F.lit(run.cutoff)
    results = inputs.bonus_results.where(F.col("calculate_date") == d)
    quarantined = bonus_quarantine(results)
    unmatched = unmatched_bonus_results(inputs, run).where(F.col("reason") != "not a number")
    orphans = orphan_releases(inputs).where(F.col("cutoff_date") == d)
    agents = agent_adjustment_audit(inputs, run)
    ineligible = ineligible_commissions(inputs, run)
    late = late_commissions(inputs).where(F.col("pay_date") == d)

    def check(name: str, df: DataFrame, count, amount) -> DataFrame:
        return df.agg(
            F.lit(name).alias("check"),
            count.cast("bigint").alias("items"),
            money(amount).alias("amount"),
        )

    parts = [
        check("scheme results that are not numbers", quarantined, F.count(F.lit(1)), F.lit(None)),
        check("scheme results matching no partner scheme", unmatched, F.count(F.lit(1)), F.lit(None)),
        check("releases pointing at no hold", orphans, F.count(F.lit(1)), F.sum("amount")),
        check("agents' entries booked to the partner", agents, F.count(F.lit(1)), F.sum("amount")),
        check("commission of partners without an eligible scheme", ineligible, F.sum("items"), F.sum("amount")),
        check("commission items arriving after the pay date", late, F.sum("late_items"), F.sum("late_amount")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(run.cutoff).alias("cutoff_date"), "check",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("amount", zero()).alias("amount"),
    )
