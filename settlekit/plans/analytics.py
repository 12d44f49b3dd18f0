"""Estimates, samples and forecasts over the settlement data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.money import money
from settlekit.functions.stats import null_safe_join, group_median
from settlekit.operators.summary import SETTLEMENT_CUTOFF
from settlekit.sources.inputs import Inputs, distinct_items

SAMPLE_SEED = 20240630


def approx_distinct_payees(inputs: Inputs, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct partners earning commission per pay date and channel (HyperLogLog++)."""
    return inputs.commissions.groupBy("pay_date", "channel").agg(
        F.approx_count_distinct("partner_code", rsd).cast("double").alias("distinct_partners")
    )


def commission_amount_quantiles(inputs: Inputs, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile commission per pay date from a mergeable sketch.

    The item count is exact; the quantiles are data values whose rank is within
    ``1/accuracy`` of the target rank.
    """
    items = distinct_items(inputs.commissions, "pay_date", "com_amount").where(F.col("com_amount").isNotNull())
    q = items.groupBy("pay_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("com_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "pay_date", "items",
        money(F.col("q")[0]).alias("p50"), money(F.col("q")[1]).alias("p90"), money(F.col("q")[2]).alias("p99"),
    )


def heavy_commission_partners(inputs: Inputs, min_share: float = 0.01) -> DataFrame:
    """Partners holding at least ``min_share`` of all commission items, with their share.

    Counts are combined map-side per partner, so a partner with a large share
    never lands in one task; only the overall total comes to the driver.
    """
    items = distinct_items(inputs.commissions, "partner_code")
    per_partner = items.groupBy("partner_code").agg(F.count(F.lit(1)).alias("n"))
    total = per_partner.agg(F.sum("n")).collect()[0][0] or 0
    if total == 0:
        return per_partner.where(F.lit(False)).select("partner_code", F.lit(0.0).alias("share"))
    return per_partner.where(F.col("partner_code").isNotNull()).select(
        "partner_code", (F.col("n") / F.lit(float(total))).alias("share")
    ).where(F.col("share") >= min_share)


AUDIT_COLUMNS = ["data_type", "ref_id", "cutoff_date", "pay_date", "channel", "partner_code", "type_code", "amount", "tax_amount"]


def audit_sample_lines(ledger: DataFrame, per_source: int = 50, seed: int = SAMPLE_SEED) -> DataFrame:
    """A uniform random sample without replacement of ``per_source`` lines per data type.

    Every line gets a random key and the smallest keys per type are kept.  The
    per-type limit is applied inside each partition before the shuffle, so at
    most ``per_source`` lines per partition and type travel.
    """
    keyed = ledger.select(*AUDIT_COLUMNS).withColumn("_r", F.rand(seed))
    w = Window.partitionBy("data_type").orderBy("_r")
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_source).select(*AUDIT_COLUMNS)


def adjustment_outliers(inputs: Inputs, min_rows: int = 5, spread: int = 5) -> DataFrame:
    """Manual adjustments far from what the same partner usually enters for that type.

    Per (partner, type): the exact median amount and the median absolute
    deviation from it (MAD); an entry is an outlier in a group of at least
    ``min_rows`` entries with MAD above zero when it lies more than ``spread``
    MADs from the median.
    """
    keys = ["partner_code", "type_code"]
    rows = inputs.adjustments.where(F.col("amount").isNotNull()).select("id", *keys, "amount")
    med = group_median(rows, keys, "amount").withColumnRenamed("median", "group_median")
    dev = null_safe_join(rows, med.select(*keys, "group_median"), keys, "inner").withColumn(
        "dev", F.abs(F.col("amount") - F.col("group_median"))
    )
    mad = group_median(dev, keys, "dev").select(*keys, F.col("median").alias("group_mad"))
    stats = null_safe_join(med, mad, keys, "inner").where(
        (F.col("n") >= min_rows) & (F.col("group_mad") > 0)
    )
    flagged = null_safe_join(rows, stats, keys, "inner").where(
        F.abs(F.col("amount") - F.col("group_median")) > F.lit(spread) * F.col("group_mad")
    )
    return flagged.select(
        "id", *keys, "amount",
        F.col("group_median").cast("double").alias("group_median"),
        F.col("group_mad").cast("double").alias("group_mad"),
    )


def transfers_per_period(history: DataFrame) -> DataFrame:
    """Each partner's transfer per settled period, channels summed; unknown amounts and partners are left out."""
    known = history.where(F.col("partner_code").isNotNull() & F.col("payment_bank_transfer").isNotNull())
    return known.groupBy("partner_code", "pay_date").agg(money(F.sum("payment_bank_transfer")).alias("transfer"))


def payout_forecast_accuracy(history: DataFrame, periods: int = 3) -> DataFrame:
    """:func:`payout_forecast`'s error for every period that has an earlier one, and
    that of repeating the latest earlier transfer.

    Each forecast sees earlier periods only.  Both mean errors are also reported
    as the observed metrics ``payout_forecast_error``.
    """
    by_date = Window.partitionBy("partner_code").orderBy("pay_date")
    actual, forecast, latest = F.col("transfer"), F.col("forecast_transfer"), F.col("latest")
    compared = transfers_per_period(history).withColumns({
        "forecast_transfer": money(F.avg("transfer").over(by_date.rowsBetween(-periods, -1))),
        "latest": F.lag("transfer").over(by_date),
    }).where(latest.isNotNull())
    return compared.select(
        "partner_code", "pay_date", actual.alias("actual_transfer"), "forecast_transfer",
        money(F.abs(forecast - actual)).alias("absolute_error"), money(F.abs(latest - actual)).alias("naive_error"),
    ).observe(
        "payout_forecast_error",
        F.avg("absolute_error").alias("mean_absolute_error"), F.avg("naive_error").alias("mean_naive_error"))


def payout_forecast(history: DataFrame, cutoff_calendar: DataFrame, periods: int = 3) -> DataFrame:
    """Each partner's next bank transfer, forecast as the mean transfer of its last
    ``periods`` settled periods (channels summed), with the next settlement date,
    from the calendar or, past its end, from the partner's rhythm.

    A partner's history is one row per period, so the per-partner window is small.
    """
    per_period = transfers_per_period(history)
    w = Window.partitionBy("partner_code").orderBy(F.desc("pay_date"))
    recent = per_period.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= periods)
    fc = recent.groupBy("partner_code").agg(
        F.max("pay_date").alias("last_pay_date"),
        F.count(F.lit(1)).alias("periods_used"),
        money(F.avg("transfer")).alias("forecast_transfer"),
        money(F.max_by("transfer", "pay_date")).alias("last_transfer"),
    )
    cal = cutoff_calendar.where(F.col("cutoff_type") == SETTLEMENT_CUTOFF).select("partner_code", "cutoff_date")
    nxt = fc.select("partner_code", "last_pay_date").join(cal, "partner_code", "inner").where(
        F.col("cutoff_date") > F.col("last_pay_date")
    ).groupBy("partner_code").agg(F.min("cutoff_date").alias("next_pay_date"))
    # Past the calendar's end a partner keeps its rhythm: month ends, and the 15th if it has settled on one.
    twice = cal.groupBy("partner_code").agg(F.bool_or(F.dayofmonth("cutoff_date") == 15).alias("mid_month"))
    last = F.col("last_pay_date")
    month_end, following = F.last_day(last), F.date_add(F.last_day(last), 15)
    usual = F.when(last < month_end, month_end).when(F.col("mid_month"), following).otherwise(F.last_day(following))
    return fc.join(nxt, "partner_code", "left").join(twice, "partner_code", "left").select(
        "partner_code", "last_pay_date", F.coalesce("next_pay_date", usual).alias("next_pay_date"), "periods_used", "last_transfer", "forecast_transfer"
    )
