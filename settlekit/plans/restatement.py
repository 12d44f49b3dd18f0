"""Settle a whole history at once, and repair it where its inputs changed.

Period by period, what a partner keeps is ``kept = min(kept before + income, held)``:
everything above the held money is paid out.  With running sums of income and held
money that recursion is ``income so far + min(first kept, lowest held - income so
far)``, so all periods follow from window aggregates over each partner's own rows,
and the number of Spark jobs does not grow with the periods.

Periods outside a partner's own calendar open from it but nothing opens from them.
A partner whose latest cutoff is not among the settled ones opens from the summary
stored for that date, where a new chain of balances starts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.config import CORRECTED, Run
from settlekit.functions.money import money, z, zero
from settlekit.functions.periods import cutoff_array
from settlekit.functions.stats import null_safe_join
from settlekit.operators.holds import PAYOUT_HOLD, active_holds, apply_partner_holds, partner_hold_lines, release_lines
from settlekit.operators.keys import assert_unique_lookups
from settlekit.operators.ledger import assemble_ledger
from settlekit.operators.summary import (
    CHANNEL_KEY, SETTLEMENT_CUTOFF, bucket_lines, channel_sums, closing_balance, finish_summary, payout_and_debt,
    registered_names, summary_by_channel,
)
from settlekit.plans.settle import Settlement, stage_typed_ledger, typed_ledger
from settlekit.schemas import LEDGER_SCHEMA, SUMMARY_SCHEMA, names
from settlekit.sources.inputs import Inputs
from settlekit.sources.store import SettlementStore, Table

CHAIN = ["partner_code", "channel", "opened_from"]
# What a period adds to a partner's balance.
INCOME = ["taxable_income_m", "other_non_taxable_income", "other_non_taxable_deduction", "won", "woff", "debt_clearance"]
STAMPS = ("created_by", "created_date")
BASIS = "partner_code string, lines bigint, digest decimal(38,0)"


def partner_periods(cutoff_calendar: DataFrame, run: Run) -> DataFrame:
    """Every cutoff of the run for every partner of the calendar.

    ``previous`` is the partner's latest cutoff before, ``opened_from`` the latest
    one that the run does not settle, and ``own`` says whether the partner's
    calendar has the cutoff, so that later ones open from it.
    """
    own = cutoff_calendar.where((F.col("cutoff_type") == SETTLEMENT_CUTOFF) & F.col("partner_code").isNotNull()).select(
        "partner_code", F.col("cutoff_date").alias("pay_date"), F.lit(True).alias("own"), F.lit(False).alias("settled"))
    every = own.select("partner_code").distinct().select(
        "partner_code", F.explode(cutoff_array(run)).alias("pay_date"), F.lit(False).alias("own"), F.lit(True).alias("settled"))
    dates = own.union(every).groupBy("partner_code", "pay_date").agg(F.bool_or("own").alias("own"), F.bool_or("settled").alias("settled"))
    before = Window.partitionBy("partner_code").orderBy("pay_date").rowsBetween(Window.unboundedPreceding, -1)
    return dates.select(
        "partner_code", "pay_date", "own", "settled",
        F.max(F.when(F.col("own"), F.col("pay_date"))).over(before).alias("previous"),
        F.max(F.when(F.col("own") & ~F.col("settled"), F.col("pay_date"))).over(before).alias("opened_from"),
    ).where("settled").drop("settled")


def stored_openings(history: DataFrame, periods: DataFrame) -> DataFrame:
    """The stored summaries at which chains start, summed per partner, channel and date."""
    starts = periods.select("partner_code", F.col("opened_from").alias("pay_date")).distinct()
    return history.join(starts, ["partner_code", "pay_date"]).groupBy("partner_code", "channel", F.col("pay_date").alias("opened_from")).agg(
        F.max("channel_name").alias("first_channel_name"), F.lit(True).alias("stored"),
        z(F.sum("ending_balance")).alias("first_balance"), z(F.sum("payment_bank_transfer")).alias("first_transfer"),
        z(F.sum("hold_payment_y")).alias("first_held"), z(F.sum("taxable_income_y")).alias("first_income_y"))


def _before(*partition: str):
    return Window.partitionBy(*partition).orderBy("pay_date").rowsBetween(Window.unboundedPreceding, -1)


def balance_chains(sums: DataFrame, openings: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per pay date, partner and channel that has lines or an opening.

    ``opened`` says whether it opens from an earlier period, and
    ``o_channel_name`` how that period called the channel.
    """
    keys = sums.select("partner_code", "channel").union(openings.select("partner_code", "channel")).distinct()
    income = sum((z(F.col(c)) for c in INCOME[1:]), z(F.col(INCOME[0])))
    lines = sums.select(*CHANNEL_KEY, "channel_name", "taxable_income_m", income.alias("income"), "has_lines")
    rows = keys.join(periods, "partner_code").join(lines, CHANNEL_KEY, "left").join(openings, CHAIN, "left")
    passes_on = F.col("own") & F.col("has_lines").isNotNull()
    name = F.last(F.when(passes_on, F.struct("channel_name")), ignorenulls=True).over(_before(*CHAIN))
    named = rows.withColumns({
        "opened": F.col("stored").isNotNull() | F.coalesce(F.bool_or(passes_on).over(_before(*CHAIN)), F.lit(False)),
        "o_channel_name": F.when(name.isNotNull(), name["channel_name"]).otherwise(F.col("first_channel_name")),
    })
    return named.where(F.col("opened") | F.col("has_lines").isNotNull())


def by_partner(rows: DataFrame) -> DataFrame:
    """Rows dealt by partner into as many partitions as the session shuffles into.

    Balances are mostly zeros, which take little room while they are shuffled but not
    when they are sorted.  Spark merges partitions by their size when shuffled, save
    where their number is given; merged ones may be too large to sort in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "partner_code")


def carried_balances(chains: DataFrame, payout_lines: DataFrame) -> DataFrame:
    """What each opened row of ``chains`` carries over from the period before."""
    sign = F.when(F.col("data_type") == "HOLD_PARTNER", F.col("amount")).otherwise(-F.col("amount"))
    moves = payout_lines.groupBy(*CHANNEL_KEY).agg(z(F.sum(sign)).alias("moved"))
    own, before = F.col("own"), _before(*CHAIN)

    def so_far(column: str, window=before):
        return z(F.sum(F.when(own, z(F.col(column)))).over(window))

    rows = by_partner(chains.join(moves, CHANNEL_KEY, "left")).withColumn("year", F.year("pay_date"))
    rows = rows.withColumns({
        "income_before": so_far("income"), "held_before": so_far("moved") + z(F.col("first_held")),
        "income_y": so_far("taxable_income_m", _before(*CHAIN, "year"))
        + F.when(F.year("opened_from") == F.col("year"), z(F.col("first_income_y"))).otherwise(zero()),
    })
    rows = rows.withColumn("held", F.col("held_before") + z(F.col("moved")))
    lowest = F.min(F.when(own, F.col("held") - F.col("income_before") - z(F.col("income")))).over(before)
    kept = F.col("income_before") + F.least(z(F.col("first_balance")) - z(F.col("first_transfer")), lowest)
    rows = rows.withColumn("balance", kept + z(F.col("income")))
    rows = rows.withColumn("transfer", F.greatest(F.col("balance") - F.col("held"), zero()))

    def last(column: str, first: str):
        return money(F.coalesce(F.last(F.when(own, F.col(column)), ignorenulls=True).over(before), F.col(first)))

    return rows.select(
        *CHANNEL_KEY, "opened", "o_channel_name", last("balance", "first_balance").alias("o_ending_balance"),
        last("transfer", "first_transfer").alias("o_payment_bank_transfer"),
        money(F.col("held_before")).alias("o_hold_payment_y"), money(F.col("income_y")).alias("o_taxable_income_y"),
    ).where("opened").drop("opened")


def settle_history(store: SettlementStore, typed: DataFrame, inputs: Inputs, run: Run) -> tuple[Settlement, list[str]]:
    """Ledger and summary of all cutoffs of ``run`` from their stored typed lines.

    Also returns the staged folders that both read, to be removed after use.
    """
    payout, summary, staged = follow_balances(store, typed, inputs, run)
    return Settlement(typed.unionByName(payout), summary), staged


def follow_balances(store: SettlementStore, typed: DataFrame, inputs: Inputs, run: Run) -> tuple[DataFrame, DataFrame, list[str]]:
    """The payout-hold lines and the summary that :func:`settle_history` adds to typed lines, and the staged folders."""
    staged = []

    def stage(rows: DataFrame) -> DataFrame:
        path, copy = store.stage(rows, rows.schema)
        staged.append(path)
        return copy

    registered = registered_names(inputs.partners)
    periods = stage(partner_periods(inputs.cutoff_calendar, run))
    sums = stage(channel_sums(bucket_lines(typed)))
    chains = stage(balance_chains(sums, stored_openings(inputs.prior_summaries, periods), periods))
    # Payout holds only look at the period's own income, so they come before the balances.
    silent = chains.where("has_lines IS NULL").join(registered, "partner_code", "left").select(
        *CHANNEL_KEY, F.col("o_partner_name").alias("partner_name"), zero().alias("taxable_income_m"))
    rows = sums.select(*CHANNEL_KEY, "partner_name", money(z(F.col("taxable_income_m"))).alias("taxable_income_m")).union(silent)
    held = partner_hold_lines(active_holds(inputs.holds, run), rows.withColumn("tax_m", zero()), inputs.partners, run)
    released = release_lines(inputs.releases, inputs.holds, run, holding_type=PAYOUT_HOLD)
    payout = stage(assemble_ledger([held, released], run))
    carried = carried_balances(chains, payout).join(registered, "partner_code", "left")
    closed = closing_balance(summary_by_channel(sums, carried, CORRECTED))
    summary = finish_summary(payout_and_debt(apply_partner_holds(closed, payout)), run)
    return payout, summary, staged


def _typed(store: SettlementStore, inputs: Inputs, run: Run) -> tuple[str, DataFrame]:
    """The typed lines of all cutoffs, staged and free of ambiguous lookups."""
    path, typed = stage_typed_ledger(store, inputs, run, CORRECTED)
    assert_unique_lookups(typed, inputs.partners, inputs.gl_mapping)
    return path, typed


def restate_at_once(
    spark: SparkSession, inputs: Inputs, cutoffs: Sequence[dt.date], user: str, run_ts: dt.datetime, store: SettlementStore
) -> Settlement:
    """Settle all cutoffs for everyone under the corrected policy into an own store.

    Equals settling them one after the other.  A stored result is read back; an
    interrupted run is done again in full.
    """
    if not set(cutoffs) <= set(store.completed()):
        run = Run(min(cutoffs), user, run_ts).for_cutoffs(cutoffs)
        done = store.completed()
        if done:  # their lines are about to be replaced
            store.mark_completed(*done, reopened=True)
        sums = []

        def keep(rows: DataFrame) -> DataFrame:
            path, copy = store.stage(rows, rows.schema)
            sums.append(path)
            return copy

        # The lines are by far the largest part, so they are written once, straight to the ledger.
        store.ledger.initialise(typed_ledger(inputs, run, CORRECTED, keep=keep))
        typed = store.ledger.read()
        assert_unique_lookups(typed, inputs.partners, inputs.gl_mapping)
        payout, summary, staged = follow_balances(store, typed, inputs, run)
        store.summary.initialise(summary)
        balance_basis(typed, inputs, run).write.mode("overwrite").parquet(f"{store.root}/basis-0")
        store.ledger.append(payout)
        store.mark("bases", 0)
        store.mark_completed(*cutoffs)
        for folder in (*sums, *staged):
            store.remove_staging(folder)
    return Settlement(store.ledger.read(), store.summary.read())


def _digest(rows: DataFrame, *keys: str, leave_out: Sequence[str] = ()) -> DataFrame:
    """Rows per key and the sum of their hashes; equal for the same rows in any order."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns if c not in leave_out]
    return rows.select(*keys, F.xxhash64(*values).cast("decimal(38,0)").alias("digest")).groupBy(*keys).agg(
        F.count("*").alias("lines"), F.sum("digest").cast("decimal(38,0)").alias("digest"))


def balance_basis(typed: DataFrame, inputs: Inputs, run: Run) -> DataFrame:
    """A digest per partner of all that its balances follow from: lines, cutoffs,
    stored openings, payout holds and releases, and the registered name."""
    periods = partner_periods(inputs.cutoff_calendar, run)
    parts = [
        _digest(typed, "partner_code", leave_out=STAMPS),
        _digest(periods, "partner_code"),
        _digest(stored_openings(inputs.prior_summaries, periods), "partner_code"),
        _digest(active_holds(inputs.holds, run).where(F.col("holding_type") == PAYOUT_HOLD), "partner_code"),
        _digest(release_lines(inputs.releases, inputs.holds, run, holding_type=PAYOUT_HOLD), "partner_code"),
        _digest(registered_names(inputs.partners), "partner_code"),
    ]
    together = parts[0]
    for p in parts[1:]:
        together = together.union(p)
    return together.groupBy("partner_code").agg(F.sum("lines").alias("lines"), F.sum("digest").cast("decimal(38,0)").alias("digest"))


def _different(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose digests are not the same on both sides, or that only one side has."""
    both = old.select(*keys, "lines", "digest").union(new.select(*keys, "lines", "digest"))
    return both.groupBy(*keys).agg(F.count("*").alias("sides"), F.count_distinct("lines", "digest").alias("versions")).where(
        "sides = 1 OR versions > 1").select(*keys)


def _replace_groups(store: SettlementStore, table: Table, fresh: DataFrame, partners: DataFrame, keys: Sequence[str]) -> list[str]:
    """Replace the stored rows of those ``keys`` of the given partners whose content differs from ``fresh``.

    Equal rows keep their stamps, and pay dates without a difference are not written.
    """
    stored = null_safe_join(table.read(), partners, ["partner_code"], "left_semi")
    path, changed = store.stage(_different(
        _digest(stored, *keys, leave_out=STAMPS), _digest(fresh, *keys, leave_out=STAMPS), keys),
        fresh.select(*keys).schema)
    dates = [r["pay_date"] for r in changed.select("pay_date").distinct().collect()]  # one per period
    if not dates:
        return [path]
    kept = null_safe_join(table.read().where(F.col("pay_date").isin(dates)), changed, keys, "left_anti")
    rows_path, rows = store.stage(kept.unionByName(null_safe_join(fresh, changed, keys, "left_semi")), table.schema)
    table.overwrite_periods(dates, rows)
    return [path, rows_path]


def repair(
    spark: SparkSession, inputs: Inputs, cutoffs: Sequence[dt.date], user: str, run_ts: dt.datetime, store: SettlementStore
) -> Settlement:
    """Bring a store of :func:`restate_at_once` up to date with changed inputs or added cutoffs.

    Only partners whose basis changed are settled again, through all periods, and
    only rows that come out different are replaced and carry the repair's user and
    time.  Repeating a repair, also an interrupted one, changes nothing more.
    """
    run = Run(min(cutoffs), user, run_ts).for_cutoffs(cutoffs)
    path, typed = _typed(store, inputs, run)
    bases = store.marked("bases")
    version = bases.agg(F.max("id")).first()[0]
    old = spark.read.schema(BASIS).parquet(f"{store.root}/basis-{version}")
    balance_basis(typed, inputs, run).write.mode("overwrite").parquet(f"{store.root}/basis-{version + 1}")
    new = spark.read.schema(BASIS).parquet(f"{store.root}/basis-{version + 1}")
    partners_path, partners = store.stage(_different(old, new, ["partner_code"]), new.select("partner_code").schema)
    staged = [path, partners_path]
    if not partners.isEmpty():
        def of_changed(rows: DataFrame) -> DataFrame:
            return null_safe_join(rows, partners, ["partner_code"], "left_semi")

        touched = inputs.replace(**{
            name: of_changed(getattr(inputs, name)) for name in ("cutoff_calendar", "prior_summaries", "holds", "releases")})
        # A release may name another partner's hold.
        touched = touched.replace(holds=inputs.holds)
        settled, folders = settle_history(store, of_changed(typed), touched, run)
        summary_path, summary = store.stage(settled.summary, SUMMARY_SCHEMA)
        staged += [*folders, summary_path]
        staged += _replace_groups(store, store.ledger, settled.ledger.select(*names(LEDGER_SCHEMA)), partners, ["pay_date", "partner_code"])
        staged += _replace_groups(store, store.summary, summary, partners, CHANNEL_KEY)
    store.mark("bases", version + 1)
    store.mark_completed(*cutoffs)
    for folder in staged:
        store.remove_staging(folder)
    return Settlement(store.ledger.read(), store.summary.read())
