"""Ledger lines of one cutoff: bonuses, commissions and manual entries, then
assembly into one schema, enrichment from the dimensions, and line tax."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.config import AS_WRITTEN, Policy, Run
from settlekit.functions.buckets import TAXABLE
from settlekit.functions.periods import in_periods
from settlekit.functions.text import conform, sql_string
from settlekit.functions.money import one_percent, fraction, money, whole
from settlekit.operators.keys import counted_keys, looked_up_once
from settlekit.operators.scope import in_scope, scope_filter
from settlekit.schemas import LEDGER_SCHEMA, MONEY
from settlekit.sources.inputs import distinct_items, payable_bonus_results

PARTNER_SCHEME = 2
COMMISSION_GROUP = "COMMISSION"
# Commission type by payment pattern: single premium, first year, renewal years.
SINGLE, FIRST_YEAR, RENEWAL = "SG_COM", "FY_COM", "RY_COM"
SINGLE_PREMIUM_FREQUENCY = "00"

ADJUSTMENT_REFERENCES = [f"l{i}" for i in range(1, 11)] + [
    "rfa_no", "memo_no", "memo_name", "scheme_no", "epayment_no", "note",
]


def bonus_lines(bonus_results: DataFrame, schemes: DataFrame, run: Run) -> DataFrame:
    """One line per scheme result paid at the cutoff that belongs to a partner scheme.

    Results are matched to schemes on code, channel and partner; result type is
    not looked at.  The value is rounded to cents, then to whole units.
    """
    results = payable_bonus_results(bonus_results).where(in_periods(F.col("calculate_date"), run))
    results = scope_filter(results, run)
    partner_schemes = scope_filter(schemes.where(F.col("cnb_type") == PARTNER_SCHEME), run).select(
        F.col("code").alias("result_code"), "channel", "partner_code",
        F.col("channel_name").alias("scheme_channel_name"), "bonus_type",
    )
    joined = results.join(partner_schemes, ["result_code", "channel", "partner_code"], "inner")
    return joined.select(
        "cutoff_date",
        "calculate_date",
        F.col("calculate_date").alias("pay_date"),
        "channel",
        F.col("scheme_channel_name").alias("channel_name"),
        "partner_code",
        F.col("bonus_type").alias("type_code"),
        F.col("result_code").alias("bonus_code"),
        money(whole(F.trim(F.col("result_value")).cast("decimal(18,2)"))).alias("amount"),
        F.lit("SYSTEM").alias("data_type"),
    )


def commission_eligibility(
    schemes: DataFrame, scheme_calendar: DataFrame, gl_mapping: DataFrame, run: Run
) -> DataFrame:
    """Partner schemes due at the cutoff whose type maps to the commission group
    on the calendar's channel.  Repeats are kept: every match is one row."""
    s = scope_filter(schemes.where(F.col("cnb_type") == PARTNER_SCHEME), run).select(
        F.col("code").alias("scheme_code"), "partner_code", "channel_name", "bonus_type"
    )
    c = scope_filter(scheme_calendar.where(in_periods(F.col("cutoff_date"), run)), run).select(
        F.col("cnb_code").alias("scheme_code"),
        F.col("cutoff_date").alias("pay_date"),
        F.col("partner_code").alias("calendar_partner"),
        F.col("channel").alias("calendar_channel"),
    )
    g = gl_mapping.where(F.col("type_group") == COMMISSION_GROUP).select(
        F.col("type").alias("bonus_type"), F.col("channel").alias("calendar_channel")
    )
    return (
        s.join(c, "scheme_code", "inner")
        .join(g, ["bonus_type", "calendar_channel"], "inner")
        .select("partner_code", "channel_name", "scheme_code", "calendar_partner", "calendar_channel", "pay_date")
    )


def commission_type():
    return (
        F.when(F.col("frequency") == SINGLE_PREMIUM_FREQUENCY, F.lit(SINGLE))
        .when(F.col("component_year") == 1, F.lit(FIRST_YEAR))
        .when(F.col("component_year") > 1, F.lit(RENEWAL))
    )


def commission_classify(commissions: DataFrame, run: Run) -> DataFrame:
    """Commission items paid at the cutoff, one per id, with their commission type."""
    paid = scope_filter(commissions.where(in_periods(F.col("pay_date"), run)), run)
    cols = ["partner_code", "channel", "cutoff_date", "pay_date", "frequency", "component_year", "com_amount"]
    return distinct_items(paid, *cols).select("id", *cols, commission_type().alias("com_type"))


def commission_lines(
    classified: DataFrame, eligibility: DataFrame, run: Run, policy: Policy = AS_WRITTEN
) -> DataFrame:
    """Commission summed per source cutoff, channel, channel name, partner and type.

    As written every eligibility row of the partner pays the item again.  The
    items are aggregated first and the sums multiplied by the number of
    matching eligibility rows, which gives the same totals without expanding
    the largest table.  With ``dedupe_commission`` each partner has one row
    carrying the least channel name.
    """
    if policy.dedupe_commission:
        matches = eligibility.groupBy("pay_date", "partner_code").agg(
            F.min("channel_name").alias("channel_name"), F.lit(1).cast("bigint").alias("matches")
        )
    else:
        matches = eligibility.groupBy("pay_date", "partner_code", "channel_name").agg(
            F.count(F.lit(1)).alias("matches")
        )
    sums = classified.groupBy("pay_date", "cutoff_date", "channel", "partner_code", "com_type").agg(
        F.sum("com_amount").alias("amount")
    )
    lines = sums.join(matches, ["pay_date", "partner_code"], "inner")
    return lines.select(
        "cutoff_date",
        F.col("cutoff_date").alias("calculate_date"),
        "pay_date",
        "channel",
        "channel_name",
        "partner_code",
        F.col("com_type").alias("type_code"),
        money(F.col("amount") * F.col("matches").cast("decimal(18,0)")).alias("amount"),
        F.lit("SYSTEM").alias("data_type"),
    )


def adhoc_lines(
    adjustments: DataFrame, partners: DataFrame, run: Run, policy: Policy = AS_WRITTEN
) -> DataFrame:
    """The cutoff's manual income and deduction entries as ledger lines.

    Sign, own type group and document references are copied unchanged; the
    partner name is looked up by exact code, and a code with two register rows
    fails the run where its name is used.  As written an all-partner run
    also books agents' entries to the partner, while a scoped run leaves them
    out; ``exclude_agent_adhoc`` leaves them out always.
    """
    rows = adjustments.where(in_periods(F.col("cutoff_date"), run))
    scope = in_scope(run, F.col("partner_code"))
    if scope is not None:
        rows = rows.where(scope & F.col("agent_code").isNull())
    elif policy.exclude_agent_adhoc:
        rows = rows.where(F.col("agent_code").isNull())
    # One row per code, so that no entry is counted twice; reading an ambiguous name fails.
    names = partners.groupBy(F.col("code").alias("partner_code")).agg(F.count(F.lit(1)).alias("_rows"), F.min("name").alias("_name"))
    ambiguous = F.raise_error(F.concat(F.lit("partner code registered more than once: "), "partner_code")).cast("string")
    joined = rows.join(names, "partner_code", "left").withColumn(
        "partner_name", F.when(F.col("_rows") > 1, ambiguous).otherwise(F.col("_name")))
    return joined.select(
        F.col("id").alias("ref_id"),
        "cutoff_date",
        F.col("cutoff_date").alias("calculate_date"),
        F.col("cutoff_date").alias("pay_date"),
        "channel", "channel_name", "partner_code", "partner_name", "type_code", "type_group",
        "amount",
        F.lit("ADHOC").alias("data_type"),
        *ADJUSTMENT_REFERENCES,
    )


def assemble_ledger(parts: Sequence[DataFrame], run: Run) -> DataFrame:
    """Stack line sets into the ledger schema; absent columns are NULL.

    Every line is stamped with the run's user and time.
    """
    stamp = {
        "created_by": sql_string(run.user),
        "created_date": f"TIMESTAMP_NTZ '{run.run_ts.isoformat(sep=' ')}'",
    }
    stamped = [conform(part, LEDGER_SCHEMA, stamp) for part in parts]
    out = stamped[0]
    for p in stamped[1:]:
        out = out.unionByName(p)
    return out


MAPPED_RATE = "mapped_tax_rate"


def enrich_lines(lines: DataFrame, partners: DataFrame, gl_mapping: DataFrame, check: bool = False) -> DataFrame:
    """Complete lines from the partner register and the (type, channel) mapping.

    Partner name, type group, group name, type name and tax flag are filled only
    where the line has none; ``type_desc`` and ``kpi_type`` are overwritten
    from the mapping (NULL without a match); ``contract_type`` is cleared.
    The mapping's rate is carried along for :func:`line_tax`.  With ``check``, reading
    a line that looks up a repeated partner code or mapping key fails the job.
    """
    p = partners.select(F.col("code").alias("p_code"), F.col("name").alias("p_name"))
    m = gl_mapping.select(
        F.col("type").alias("m_type"), F.col("channel").alias("m_channel"),
        F.col("type_name").alias("m_type_name"), F.col("type_group").alias("m_type_group"),
        F.col("type_group_name").alias("m_type_group_name"), F.col("tax_nontax").alias("m_tax_nontax"),
        F.col("tax_rate").alias("m_tax_rate"), F.col("kpi_type").alias("m_kpi_type"),
    )
    if check:
        p, m = counted_keys(p, ["p_code"], "p_rows"), counted_keys(m, ["m_type", "m_channel"], "m_rows")
    joined = lines.join(p, lines["partner_code"] == p["p_code"], "left").join(
        m, (lines["type_code"] == m["m_type"]) & (lines["channel"] == m["m_channel"]), "left"
    )
    if check:
        joined = joined.where(looked_up_once("p_rows", "data_type", "p_code")).where(
            looked_up_once("m_rows", "data_type", "m_type", "m_channel"))
    filled = {
        "partner_name": F.col("p_name"),
        "type_group": F.coalesce("type_group", "m_type_group"),
        "type_group_name": F.coalesce("type_group_name", "m_type_group_name"),
        "type_name": F.coalesce("type_name", "m_type_name"),
        "tax_nontax": F.coalesce("tax_nontax", "m_tax_nontax"),
        "type_desc": F.col("m_type_name"),
        "kpi_type": F.col("m_kpi_type"),
        "contract_type": F.lit(None).cast("string"),
    }
    cols = [filled.get(f.name, F.col(f.name)).alias(f.name) for f in LEDGER_SCHEMA.fields]
    return joined.select(*cols, F.col("m_tax_rate").alias(MAPPED_RATE))


def line_tax(enriched: DataFrame) -> DataFrame:
    """Rate as a fraction and the informational tax of each enriched line.

    ``tax_rate = coalesce(own rate, mapped rate) * 0.01`` whatever the flag;
    ``tax_amount = round(r * amount)`` with ``r`` that fraction for lines
    flagged exactly ``'Taxable'`` and 0 otherwise.  Both use the pre-update
    values, so the rate is scaled once.
    """
    rate = fraction(F.coalesce(F.col("tax_rate").cast("decimal(12,6)"), F.col(MAPPED_RATE).cast("decimal(12,6)")) * one_percent())
    applied = F.when(F.col("tax_nontax") == TAXABLE, rate).otherwise(F.lit(0).cast("decimal(12,6)"))
    out = enriched.withColumns({
        "tax_rate": rate,
        "tax_amount": whole(applied * F.col("amount")).cast(MONEY),
    })
    return out.drop(MAPPED_RATE)
