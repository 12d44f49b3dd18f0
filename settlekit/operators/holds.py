"""Hold rules: income-type holds booked as negative lines, their releases, and
payout holds rolled into the summary's held total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.config import Run
from settlekit.functions.holds import hold_active_at
from settlekit.functions.periods import cutoff_array, in_periods
from settlekit.functions.money import one_percent, fraction, money, percent_of, whole, z
from settlekit.operators.scope import scope_filter

INCOME_TYPE_HOLD = "02"  # holds one income type of the partner
PAYOUT_HOLD = "01"  # holds part of the partner's payout
FIXED_AMOUNT = "02"  # value_type: hold_value is an amount; anything else is a percent
PERCENT = "01"

HOLD_COLUMNS = [
    "id", "channel", "channel_name", "partner_code", "holding_type", "type_code",
    "value_type", "hold_value", "start_date", "end_date", "release_date",
]


def active_holds(holds: DataFrame, run: Run) -> DataFrame:
    """Partner-level hold rules (both holding types) in force at the cutoff.

    ``pay_date`` is the cutoff; a run over several cutoffs gets one row per
    hold and cutoff at which it is in force (the run's cutoffs are a small
    literal array, so no join against a calendar is needed).
    """
    periods = F.filter(cutoff_array(run), lambda d: hold_active_at(d))
    return scope_filter(holds, run).select(*HOLD_COLUMNS, F.explode(periods).alias("pay_date"))


def hold_base(lines: Sequence[DataFrame]) -> DataFrame:
    """Per partner and income type, the total of the cutoff's bonus, commission
    and adjustment lines across channels: the base of percent holds."""
    stacked = None
    for part in lines:
        p = part.select("pay_date", "partner_code", "type_code", "amount")
        stacked = p if stacked is None else stacked.unionByName(p)
    return stacked.groupBy("pay_date", "partner_code", "type_code").agg(
        money(F.sum("amount")).alias("total_amount")
    )


def component_hold_lines(active: DataFrame, base: DataFrame, run: Run) -> DataFrame:
    """One negative line per active income-type hold.

    A fixed hold books its whole value, earnings or not; a percent hold books
    that percent of a positive base, rounded to whole units, else 0.  Holds on
    the same type each use the whole base.
    """
    holds = active.where(F.col("holding_type") == INCOME_TYPE_HOLD)
    joined = holds.join(base, ["pay_date", "partner_code", "type_code"], "left")
    base_amount = z(F.col("total_amount"))
    held = F.when(F.col("value_type") == FIXED_AMOUNT, F.col("hold_value")).otherwise(
        F.when(base_amount > 0, whole(percent_of(base_amount, F.col("hold_value")))).otherwise(F.lit(0))
    )
    d = F.col("pay_date")
    return joined.select(
        F.col("id").alias("ref_id"),
        d.alias("cutoff_date"), d.alias("calculate_date"), d.alias("pay_date"),
        "channel", "channel_name", "partner_code", "type_code",
        money(-held).alias("amount"),
        F.lit("HOLD_COMP").alias("data_type"),
    )


def release_lines(
    releases: DataFrame, holds: DataFrame, run: Run, holding_type: str = INCOME_TYPE_HOLD
) -> DataFrame:
    """One line per release at the cutoff against a partner-level hold of the given type.

    The hold need not be active; amounts are not checked against what was held.
    Income-type releases carry the hold's type (``RELEASE_COMP``); payout-hold
    releases are untyped (``RELEASE_PARTNER``).
    """
    rel = scope_filter(releases.where(in_periods(F.col("cutoff_date"), run)), run)
    h = holds.where(
        (F.col("holding_type") == holding_type) & F.col("agent_code").isNull()
    ).select(F.col("id").alias("hold_ref_id"), F.col("type_code").alias("hold_type_code"))
    joined = rel.join(h, "hold_ref_id", "inner")
    d = F.col("cutoff_date")
    income = holding_type == INCOME_TYPE_HOLD
    return joined.select(
        F.col("id").alias("ref_id"),
        d.alias("cutoff_date"), d.alias("calculate_date"), d.alias("pay_date"),
        "channel", "channel_name", "partner_code",
        (F.col("hold_type_code") if income else F.lit(None).cast("string")).alias("type_code"),
        money(F.col("amount")).alias("amount"),
        F.lit("RELEASE_COMP" if income else "RELEASE_PARTNER").alias("data_type"),
    )


def partner_hold_lines(active: DataFrame, summary: DataFrame, partners: DataFrame, run: Run) -> DataFrame:
    """One positive line per active payout hold of a registered partner that has a
    summary row on the hold's channel.

    A fixed hold books its value; a percent hold books that percent of positive
    income after tax, rounded to whole units, else 0.
    """
    holds = active.where(F.col("holding_type") == PAYOUT_HOLD).join(
        partners.select(F.col("code").alias("partner_code")), "partner_code", "left_semi"
    )
    s = summary.select(
        "pay_date", "partner_code", "channel",
        F.col("partner_name").alias("summary_partner_name"),
        (F.col("taxable_income_m") - z(F.col("tax_m"))).alias("after_tax"),
    )
    joined = holds.join(s, ["pay_date", "partner_code", "channel"], "inner")
    held = F.when(F.col("value_type") == FIXED_AMOUNT, F.col("hold_value")).otherwise(
        F.when(F.col("after_tax") > 0, whole(percent_of(F.col("after_tax"), F.col("hold_value")))).otherwise(F.lit(0))
    )
    d = F.col("pay_date")
    return joined.select(
        F.col("id").alias("ref_id"),
        d.alias("cutoff_date"), d.alias("calculate_date"), d.alias("pay_date"),
        "channel", "channel_name", "partner_code",
        F.col("summary_partner_name").alias("partner_name"),
        F.lit(None).cast("string").alias("type_code"),
        money(held).alias("amount"),
        F.when(F.col("value_type") == PERCENT, fraction(F.col("hold_value") * one_percent())).alias("percentage"),
        F.lit("HOLD_PARTNER").alias("data_type"),
    )


def apply_partner_holds(summary: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the period's payout holds and releases to each summary row.

    Rows with at least one such line get the period's held and released sums
    and roll the held total forward; other rows keep their opening held total.
    """
    moves = (
        ledger.where(F.col("data_type").isin("HOLD_PARTNER", "RELEASE_PARTNER"))
        .groupBy("pay_date", "partner_code", "channel")
        .agg(
            money(F.sum(F.when(F.col("data_type") == "HOLD_PARTNER", F.col("amount")).otherwise(0))).alias("h"),
            money(F.sum(F.when(F.col("data_type") == "RELEASE_PARTNER", F.col("amount")).otherwise(0))).alias("r"),
            F.lit(True).alias("moved"),
        )
    )
    joined = summary.join(moves, ["pay_date", "partner_code", "channel"], "left")
    moved = F.col("moved").isNotNull()
    return joined.withColumns({
        "hold_payment_m": F.when(moved, F.col("h")).cast("decimal(20,2)"),
        "release_payment": F.when(moved, F.col("r")).cast("decimal(20,2)"),
        "hold_payment_y": F.when(
            moved, money(z(F.col("hold_payment_y")) - z(F.col("r")) + z(F.col("h")))
        ).otherwise(F.col("hold_payment_y")),
    }).drop("h", "r", "moved")
