"""Per-partner summary of a cutoff: openings, buckets, balances, transfer and debt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.config import AS_WRITTEN, Policy, Run
from settlekit.functions.buckets import BUCKET_RULES, bucket_amount, taxable_income_amount
from settlekit.functions.periods import cutoff_array
from settlekit.functions.text import conform, sql_string
from settlekit.functions.money import zero, money, z
from settlekit.operators.scope import scope_filter
from settlekit.schemas import BUCKETS, MONEY, SUMMARY_SCHEMA

SETTLEMENT_CUTOFF = "CNB_CUTOFF"
OPENING_VALUES = ["ending_balance", "payment_bank_transfer", "hold_payment_y", "taxable_income_y", "tax_y"]
AS_WRITTEN_KEY = ["pay_date", "channel", "channel_name", "partner_code", "partner_name"]
CHANNEL_KEY = ["pay_date", "partner_code", "channel"]
_SUMMED = [*BUCKETS, "taxable_income_m"]


def previous_cutoff(cutoff_calendar: DataFrame, run: Run) -> DataFrame:
    """Each partner's latest settlement cutoff strictly before the run's cutoff.

    ``pay_date`` is the cutoff being settled; a run over several cutoffs gets
    one row per partner and cutoff (each calendar row is matched to the run's
    later cutoffs through a small literal array, not a join).
    """
    rows = scope_filter(cutoff_calendar.where(F.col("cutoff_type") == SETTLEMENT_CUTOFF), run)
    later = F.filter(cutoff_array(run), lambda d: d > F.col("cutoff_date"))
    return (
        rows.select("partner_code", "cutoff_date", F.explode(later).alias("pay_date"))
        .groupBy("partner_code", "pay_date")
        .agg(F.max("cutoff_date").alias("prev_cutoff_date"))
    )


def year_to_date_resets(policy: Policy):
    """Whether an opening's year-to-date values are cleared for the period it opens."""
    if policy.ytd_by_year:
        return F.year(F.col("pay_date")) != F.year(F.col("period"))
    return F.month(F.col("period")) == 1


def opening_balances(
    history: DataFrame, previous: DataFrame, run: Run, policy: Policy = AS_WRITTEN
) -> DataFrame:
    """Stored summary rows at each partner's previous cutoff, all channels.

    Year-to-date income and tax are zeroed at a January cutoff as written, or
    when the previous cutoff lies in another year with ``ytd_by_year``.
    ``pay_date`` is the stored row's date and ``period`` the cutoff it opens.
    """
    prev = previous.select(
        "partner_code", F.col("pay_date").alias("period"), F.col("prev_cutoff_date").alias("pay_date")
    )
    rows = history.join(prev, ["partner_code", "pay_date"], "inner")
    reset = year_to_date_resets(policy)
    return rows.select(
        "partner_code", "channel", "channel_name", "pay_date", "ending_balance", "payment_bank_transfer",
        "hold_payment_y",
        F.when(reset, zero()).otherwise(F.col("taxable_income_y")).cast(MONEY).alias("taxable_income_y"),
        F.when(reset, zero()).otherwise(F.col("tax_y")).cast(MONEY).alias("tax_y"),
        "period",
    )


def bucket_lines(ledger: DataFrame) -> DataFrame:
    """Each typed line's amount routed to the bucket its group and tax flag select."""
    typed = ledger.where(F.col("type_code").isNotNull())
    g, f, a = F.col("type_group"), F.col("tax_nontax"), F.col("amount")
    return typed.select(
        "pay_date", "channel", "channel_name", "partner_code", "partner_name", "type_code", "amount",
        *[bucket_amount(g, f, a, rule).alias(name) for name, rule in BUCKET_RULES.items()],
        taxable_income_amount(g, f, a).alias("taxable_income_m"),
    )


def carried_openings(opening: DataFrame, partners: DataFrame) -> DataFrame:
    """Openings summed per settled cutoff, partner and channel, with the names a
    row needs when the period has no line of its own: the stored channel name
    and the registered partner name (the greatest where there are several)."""
    sums = opening.groupBy(F.col("period").alias("pay_date"), "partner_code", "channel").agg(
        F.max("channel_name").alias("o_channel_name"), *[F.sum(c).alias(f"o_{c}") for c in OPENING_VALUES],
    )
    return sums.join(registered_names(partners), "partner_code", "left")


def registered_names(partners: DataFrame) -> DataFrame:
    """The name of each registered partner code, the greatest where there are several."""
    return partners.groupBy(F.col("code").alias("partner_code")).agg(F.max("name").alias("o_partner_name"))


def period_summary(
    bucketed: DataFrame, opening: DataFrame, partners: DataFrame, policy: Policy = AS_WRITTEN
) -> DataFrame:
    """Bucket sums per summary row plus the carried opening.

    As written, rows are keyed by pay date, channel, channel name, partner and
    partner name; every line joins all the partner's openings, so ``k`` opening
    rows count each line ``k`` times and every channel row carries the whole
    opening.  Lines and openings are aggregated before the join and the sums
    multiplied by ``k``: the totals are the same without expanding lines.

    With ``carry_by_channel`` rows are keyed by pay date, partner and channel,
    and openings are summed to that key; ``carry_dormant`` keeps partners and
    channels that only have an opening, named by :func:`carried_openings`.
    """
    if policy.carry_by_channel:
        return summary_by_channel(channel_sums(bucketed), carried_openings(opening, partners), policy)
    if policy.carry_dormant:
        raise ValueError("carry_dormant needs carry_by_channel")
    return summary_as_written(named_sums(bucketed), counted_openings(opening))


def counted_openings(opening: DataFrame) -> DataFrame:
    """How many openings a partner has as written, and the greatest of each value."""
    return opening.groupBy(F.col("period").alias("pay_date"), "partner_code").agg(
        F.count(F.lit(1)).alias("openings"),
        *[F.max(c).alias(f"o_{c}") for c in OPENING_VALUES],
    )


def summary_as_written(sums: DataFrame, carried: DataFrame) -> DataFrame:
    """Summary rows from :func:`named_sums` and one row of :func:`counted_openings` per pay date and partner."""
    joined = sums.join(carried, ["pay_date", "partner_code"], "left")
    k = F.coalesce(F.col("openings"), F.lit(1)).cast("decimal(18,0)")
    taxable_m = money(z(F.col("taxable_income_m") * k))
    return joined.select(
        *AS_WRITTEN_KEY,
        F.col("pay_date").alias("cutoff_date"),
        money(z(F.col("o_ending_balance"))).alias("balance_forward"),
        money(-z(F.col("o_payment_bank_transfer"))).alias("paid"),
        *[money(F.col(b) * k).alias(b) for b in BUCKETS],
        taxable_m.alias("taxable_income_m"),
        money(taxable_m + z(F.col("o_taxable_income_y"))).alias("taxable_income_y"),
        zero().alias("tax_m"),
        zero().alias("tax_y"),
        money(z(F.col("o_hold_payment_y"))).alias("hold_payment_y"),
    )


def named_sums(bucketed: DataFrame) -> DataFrame:
    """Bucket sums per summary row as written; sums of such sums are the same."""
    return bucketed.groupBy(*AS_WRITTEN_KEY).agg(*[F.sum(c).alias(c) for c in _SUMMED])


def channel_sums(bucketed: DataFrame) -> DataFrame:
    """Bucket sums per pay date, partner and channel, with the greatest names.

    The lines are summed per name first: Spark sorts all rows to find the greatest
    text of a group, but not to add up amounts.
    """
    sums = named_sums(bucketed)
    return sums.groupBy(*CHANNEL_KEY).agg(
        F.max("channel_name").alias("channel_name"),
        F.max("partner_name").alias("partner_name"),
        *[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in _SUMMED],
        F.lit(True).alias("has_lines"),
    )


def summary_by_channel(sums: DataFrame, carried: DataFrame, policy: Policy) -> DataFrame:
    """Summary rows from :func:`channel_sums` and one carried opening per pay date, partner and channel."""
    how = "full_outer" if policy.carry_dormant else "left"
    joined = sums.join(carried, ["pay_date", "partner_code", "channel"], how)
    has_lines = F.col("has_lines").isNotNull()
    taxable_m = money(z(F.col("taxable_income_m")))

    def named(column: str):
        return F.when(has_lines, F.col(column)).otherwise(F.col(f"o_{column}")).alias(column)

    def bucket(b: str):
        return money(F.when(has_lines, F.col(b)).otherwise(zero()))

    return joined.select(
        "pay_date",
        "channel", named("channel_name"), "partner_code", named("partner_name"),
        F.col("pay_date").alias("cutoff_date"),
        money(z(F.col("o_ending_balance"))).alias("balance_forward"),
        money(-z(F.col("o_payment_bank_transfer"))).alias("paid"),
        *[bucket(b).alias(b) for b in BUCKETS],
        taxable_m.alias("taxable_income_m"),
        money(taxable_m + z(F.col("o_taxable_income_y"))).alias("taxable_income_y"),
        zero().alias("tax_m"),
        zero().alias("tax_y"),
        money(z(F.col("o_hold_payment_y"))).alias("hold_payment_y"),
    )


def closing_balance(summary: DataFrame) -> DataFrame:
    """Income after tax, net income and ending balance.

    Deductions are stored negative and added; upfront fees and advances reach
    no total.  Cash advances and bank returns are not produced by the
    settlement and count as 0.
    """
    s = summary
    for c in ("cash_advance", "bank_return"):
        if c not in s.columns:
            s = s.withColumn(c, F.lit(None).cast(MONEY))
    after_tax = money(z(F.col("taxable_income_m")) - z(F.col("tax_m")))
    net = money(
        after_tax + z(F.col("other_non_taxable_deduction")) + z(F.col("other_non_taxable_income"))
        + z(F.col("won")) + z(F.col("woff"))
    )
    ending = money(
        z(F.col("balance_forward")) + z(F.col("debt_clearance")) + z(F.col("paid"))
        + z(F.col("cash_advance")) + z(F.col("bank_return")) + z(net)
    )
    return s.withColumns({"income_after_tax": after_tax, "net_income": net, "ending_balance": ending})


def payout_and_debt(summary: DataFrame) -> DataFrame:
    """Bank transfer (ending balance less held money, floored at zero) and debt."""
    s = summary
    if "tax_hold_y" not in s.columns:
        s = s.withColumn("tax_hold_y", F.lit(None).cast(MONEY))
    free = z(F.col("ending_balance")) - z(F.col("tax_hold_y")) - z(F.col("hold_payment_y"))
    return s.withColumns({
        "payment_bank_transfer": money(F.greatest(free, zero())),
        "debt_m": money(F.when(F.col("ending_balance") < 0, F.col("ending_balance")).otherwise(zero())),
    })


def finish_summary(summary: DataFrame, run: Run) -> DataFrame:
    """The stored summary schema; columns the settlement never sets are NULL."""
    stamp = {
        "created_by": sql_string(run.user),
        "created_date": f"TIMESTAMP_NTZ '{run.run_ts.isoformat(sep=' ')}'",
    }
    return conform(summary, SUMMARY_SCHEMA, stamp)
