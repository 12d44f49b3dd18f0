"""Reports over many settled periods: tax statements, hold balances and what a
restatement changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.buckets import TAXABLE
from settlekit.functions.money import money, z, zero
from settlekit.operators.scope import partner_scope
from settlekit.schemas import MONEY
from settlekit.sources.inputs import Inputs


def annual_tax_statement(ledger: DataFrame) -> DataFrame:
    """Taxable income and informational tax per calendar year, partner and type group.

    ``lines_without_tax`` counts lines without a tax amount, so a missing rate shows.
    """
    taxable = ledger.where(F.col("tax_nontax") == TAXABLE)
    return taxable.groupBy(
        F.year("pay_date").alias("tax_year"), "partner_code", F.upper("type_group").alias("type_group")
    ).agg(
        money(F.sum("amount")).alias("income"),
        money(F.sum("tax_amount")).alias("tax_amount"),
        F.count_if(F.col("tax_amount").isNull()).alias("lines_without_tax"),
    )


def hold_balance_history(ledger: DataFrame, holds: DataFrame, releases: DataFrame) -> DataFrame:
    """What each payout hold held and released per period, and what is still held.

    The balance is negative when more was released than held.
    """
    held = ledger.where(F.col("data_type") == "HOLD_PARTNER").select(
        F.col("ref_id").alias("hold_id"), "pay_date", F.col("amount").alias("held"), zero().alias("released"))
    of_release = releases.groupBy(F.col("id").alias("ref_id")).agg(F.min("hold_ref_id").alias("hold_id"))
    released = ledger.where(F.col("data_type") == "RELEASE_PARTNER").join(of_release, "ref_id").select(
        "hold_id", "pay_date", zero().alias("held"), F.col("amount").alias("released"))
    moves = held.unionByName(released).groupBy("hold_id", "pay_date").agg(
        money(z(F.sum("held"))).alias("held"), money(z(F.sum("released"))).alias("released"))
    owners = holds.groupBy(F.col("id").alias("hold_id")).agg(F.min("partner_code").alias("partner_code"))
    so_far = Window.partitionBy("hold_id").orderBy("pay_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.join(owners, "hold_id", "left").select(
        "hold_id", "pay_date", "partner_code", "held", "released",
        money(F.sum(F.col("held") - F.col("released")).over(so_far)).alias("held_balance"),
    )


def restatement_differences(restated: DataFrame, stored: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Restated less stored transfers per partner and period, with a running total:
    a positive total means that the partner was underpaid so far."""
    none = F.lit(None).cast(MONEY)
    amount = F.col("payment_bank_transfer")
    both = restated.select("partner_code", "pay_date", none.alias("s"), amount.alias("r")).unionByName(
        stored.where(F.col("pay_date").isin(*cutoffs)).select("partner_code", "pay_date", amount.alias("s"), none.alias("r")))
    per_period = both.groupBy("partner_code", "pay_date").agg(
        money(F.sum("s")).alias("stored_transfer"), money(F.sum("r")).alias("restated_transfer"))
    so_far = Window.partitionBy("partner_code").orderBy("pay_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.withColumn(
        "difference", money(z(F.col("restated_transfer")) - z(F.col("stored_transfer")))
    ).withColumn("running_difference", money(F.sum("difference").over(so_far)))


def without_late_rows(inputs: Inputs) -> Inputs:
    """The inputs as they were on time: no commission, adjustment or bonus result
    that arrived on or after the day after its pay date."""
    def on_time(df: DataFrame, pay_date: str) -> DataFrame:
        late = F.col("created_date") >= F.date_add(pay_date, 1).cast("timestamp_ntz")
        return df.where(~F.coalesce(late, F.lit(False)))

    return inputs.replace(
        commissions=on_time(inputs.commissions, "pay_date"),
        adjustments=on_time(inputs.adjustments, "cutoff_date"),
        bonus_results=on_time(inputs.bonus_results, "calculate_date"),
    )


def late_data_impact(on_time: DataFrame, complete: DataFrame) -> DataFrame:
    """Settled balances and transfers that late data changed, in its own period or
    through a carried balance; both summaries have one row per period, partner and channel."""
    key = ["pay_date", "partner_code", "channel"]

    def side(summary: DataFrame, is_complete: bool) -> DataFrame:
        return summary.select(*key, "ending_balance", "payment_bank_transfer", F.lit(is_complete).alias("complete"))

    def value(column: str, of_complete: bool):
        return F.max(F.when(F.col("complete") == of_complete, F.col(column)))

    # Grouping instead of an outer join: NULL codes match each other.
    pairs = side(on_time, False).unionByName(side(complete, True)).groupBy(*key).agg(
        value("ending_balance", False).alias("ending_balance_on_time"),
        value("ending_balance", True).alias("ending_balance"),
        value("payment_bank_transfer", False).alias("transfer_on_time"),
        value("payment_bank_transfer", True).alias("transfer"),
        F.count_distinct("complete").alias("sides"),
    )
    same = F.col("ending_balance").eqNullSafe(F.col("ending_balance_on_time")) & F.col("transfer").eqNullSafe(F.col("transfer_on_time"))
    return pairs.where((F.col("sides") == 1) | ~same).drop("sides").withColumn(
        "transfer_change", money(z(F.col("transfer")) - z(F.col("transfer_on_time"))))


def request_history(served: DataFrame, requests: DataFrame) -> DataFrame:
    """How long each row that a request stored was in force, and which request replaced it.

    Requests are served by time, then id.  A row ends with the next request for the same
    cutoff that selects everyone or lists its partner, whatever that one stored; rows
    without a partner only end with requests for everyone.  ``valid_to`` and
    ``replaced_by`` are NULL while a row is in force.
    """
    served = served.join(requests.select("request_id", F.col("requested_at").alias("valid_from")), "request_id")
    this = F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("id"))

    def later_of(*keys: str):
        return Window.partitionBy(*keys).orderBy("requested_at", "request_id").rowsBetween(1, Window.unboundedFollowing)

    scope = partner_scope(requests).join(requests.select("request_id", "requested_at"), "request_id")
    for_all = requests.select("request_id", F.min(F.when(F.coalesce("partner_list", F.lit("")) == "", this)).over(
        later_of("cutoff_date")).alias("next_for_all"))
    # Listings of a partner and the requests that stored its rows, in one order.
    listed = scope.where("NOT select_all").select("cutoff_date", "partner_code", "requested_at", "request_id", F.lit(True).alias("listed"))
    stored = served.where("partner_code IS NOT NULL").select(
        F.col("pay_date").alias("cutoff_date"), "partner_code", F.col("valid_from").alias("requested_at"), "request_id", F.lit(False).alias("listed"))
    steps = listed.union(stored).groupBy("cutoff_date", "partner_code", "requested_at", "request_id").agg(F.bool_or("listed").alias("listed"))
    for_partner = steps.select("request_id", "partner_code", F.min(F.when(F.col("listed"), this)).over(
        later_of("cutoff_date", "partner_code")).alias("next_for_partner"))
    ended = F.least("next_for_all", "next_for_partner")
    return served.join(for_all, "request_id").join(for_partner, ["request_id", "partner_code"], "left").select(
        "request_id", "pay_date", "channel", "channel_name", "partner_code", "partner_name", "ending_balance", "payment_bank_transfer",
        "valid_from", ended["at"].alias("valid_to"), ended["id"].alias("replaced_by"))
