"""Reports on a settled cutoff, computed from its ledger and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.buckets import TAXABLE, TAXABLE_INCOME_GROUPS
from settlekit.functions.money import zero, money

SUMMARY_KEY = ["pay_date", "channel", "channel_name", "partner_code", "partner_name"]


def tax_by_type_group(ledger: DataFrame) -> DataFrame:
    """Ledger amounts and informational tax per channel, type group and tax flag."""
    return ledger.groupBy("channel", "type_group", "tax_nontax").agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.sum("amount")).alias("amount"),
        money(F.sum("tax_amount")).alias("tax_amount"),
    )


def channel_payout_report(summary: DataFrame) -> DataFrame:
    """Partners settled, taxable income, transfers and debt per channel."""
    return summary.groupBy("channel").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_distinct("partner_code").alias("partners"),
        money(F.sum("taxable_income_m")).alias("taxable_income"),
        money(F.sum("payment_bank_transfer")).alias("transfers"),
        money(F.sum("debt_m")).alias("debt"),
    )


def top_partner_payouts(summary: DataFrame, top: int = 10) -> DataFrame:
    """The partners receiving the largest total transfer (ties by partner code).

    The ranking is a distributed top-k: only ``top`` rows reach the final window.
    """
    totals = (
        summary.where(F.col("partner_code").isNotNull())
        .groupBy("partner_code")
        .agg(money(F.sum("payment_bank_transfer")).alias("total_transfer"))
        .where(F.col("total_transfer") > 0)
    )
    best = totals.orderBy(F.desc("total_transfer"), F.asc("partner_code")).limit(top)
    w = Window.orderBy(F.desc("total_transfer"), F.asc("partner_code"))
    return best.select(
        F.row_number().over(w).cast("int").alias("payout_rank"), "partner_code", "total_transfer"
    )


def unmapped_type_lines(ledger: DataFrame, gl_mapping: DataFrame) -> DataFrame:
    """Ledger lines without a type or without a mapping for their channel."""
    keys = gl_mapping.select(F.col("type").alias("type_code"), "channel").distinct()
    typed_unmapped = ledger.where(F.col("type_code").isNotNull()).join(keys, ["type_code", "channel"], "left_anti")
    lines = ledger.where(F.col("type_code").isNull()).unionByName(typed_unmapped)
    return lines.groupBy("data_type", "channel", "type_code").agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("amount")).alias("amount")
    )


def missing_partner_lookup(ledger: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner codes on the ledger that the partner register does not know."""
    codes = partners.select(F.col("code").alias("partner_code")).distinct()
    missing = ledger.where(F.col("partner_code").isNotNull()).join(codes, "partner_code", "left_anti")
    return missing.groupBy("partner_code").agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("amount")).alias("amount")
    )


def bank_transfer_list(summary: DataFrame) -> DataFrame:
    """Transfers to make: every summary row with money to pay out."""
    return summary.where(F.col("payment_bank_transfer") > 0).select(
        "pay_date", "partner_code", "partner_name", "channel", "channel_name",
        F.col("payment_bank_transfer").alias("amount"),
    )


def partners_in_debt(summary: DataFrame) -> DataFrame:
    """Summary rows ending in debt, with what was carried in."""
    return summary.where(F.col("debt_m") < 0).select(
        *SUMMARY_KEY, "debt_m", "balance_forward", "net_income", "debt_clearance"
    )


def ledger_summary_reconciliation(ledger: DataFrame, summary: DataFrame, opening: DataFrame) -> DataFrame:
    """Each summary row's taxable income against the ledger lines it came from.

    The difference exposes summaries multiplied by repeated opening rows.
    Keys may be NULL (a line without a channel name still forms a row), so they
    are matched null-safely.
    """
    taxable = (
        F.col("type_code").isNotNull()
        & F.upper("type_group").isin(*TAXABLE_INCOME_GROUPS)
        & (F.col("tax_nontax") == TAXABLE)
    )
    led = ledger.where(taxable).groupBy(*SUMMARY_KEY).agg(F.sum("amount").alias("ledger_amount"))
    led = led.select(*[F.col(k).alias(f"l_{k}") for k in SUMMARY_KEY], "ledger_amount")
    cond = None
    for k in SUMMARY_KEY:
        c = summary[k].eqNullSafe(led[f"l_{k}"])
        cond = c if cond is None else cond & c
    rows = opening.groupBy("partner_code").agg(F.count(F.lit(1)).alias("opening_rows"))
    j = summary.join(led, cond, "left").join(rows, "partner_code", "left")
    ledger_income = money(F.coalesce(F.col("ledger_amount"), zero()))
    return j.select(
        *SUMMARY_KEY,
        ledger_income.alias("ledger_taxable_income"),
        F.col("taxable_income_m").alias("summary_taxable_income"),
        F.coalesce(F.col("opening_rows"), F.lit(0)).cast("bigint").alias("opening_rows"),
        money(F.col("taxable_income_m") - ledger_income).alias("difference"),
    )


def dormant_partner_balances(opening: DataFrame, ledger: DataFrame) -> DataFrame:
    """Carried balances of partners without a typed line in the period (dropped as written)."""
    active = ledger.where(F.col("type_code").isNotNull()).select("partner_code")
    return opening.join(active, "partner_code", "left_anti").select(
        "partner_code", "channel", F.col("pay_date").alias("prev_cutoff_date"),
        "ending_balance", "hold_payment_y", "taxable_income_y",
    )


def partner_income_history(summary: DataFrame) -> DataFrame:
    """Each partner's taxable income per settled period with a running total per calendar year.

    A partner's history has one row per period, so the yearly window is small.
    """
    per_period = summary.where(F.col("partner_code").isNotNull()).groupBy("partner_code", "pay_date").agg(
        money(F.sum("taxable_income_m")).alias("taxable_income_m")
    )
    w = Window.partitionBy("partner_code", F.year("pay_date")).orderBy("pay_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_period.select(
        "partner_code", "pay_date", "taxable_income_m",
        money(F.sum("taxable_income_m").over(w)).alias("year_running_income"),
        F.count(F.lit(1)).over(w).alias("periods"),
    )
