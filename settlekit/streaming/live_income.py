"""Each partner's taxable income per pay date while bonuses, commissions and adjustments still arrive.

Arriving lines are kept in a journal, one folder per micro-batch and in it one per pay
date.  The journal is also the memory of commission ids: a copy is looked up in the
earlier lines of its own pay date, so nothing has to stay in executor memory and no
copy is ever too late.  The income of the pay dates that a batch touches is then added
up again from their journal lines.  Both steps overwrite what they write, so a batch
that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.config import Run
from settlekit.functions.buckets import TAXABLE, TAXABLE_INCOME_GROUPS
from settlekit.functions.money import money, z
from settlekit.operators.ledger import bonus_lines, commission_eligibility, commission_type
from settlekit.schemas import MONEY
from settlekit.sources.inputs import Inputs
from settlekit.streaming.sources import read_stream, read_table

KEY = ["pay_date", "partner_code", "channel"]
INCOME_SCHEMA = T.StructType([
    T.StructField("pay_date", T.DateType()),
    T.StructField("partner_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("income", MONEY),
])
JOURNAL_SCHEMA = T.StructType([
    T.StructField("partner_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("item", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("batch", T.LongType()),
    T.StructField("pay_date", T.DateType()),
])
EVERY_DATE = Run(dt.date.max, "", dt.datetime.max, every_date=True)


def income_lines(bonus_results: DataFrame, commissions: DataFrame, adjustments: DataFrame, dimensions: Inputs) -> DataFrame:
    """The taxable income lines of fact rows, streaming or not, each looked at alone.

    ``item`` is the commission id, NULL for other lines; copies of a commission are
    still in.  Agents' adjustments are left out.  A line that looks up a (type, channel)
    mapped twice fails the job.
    """
    schemes, mapping = dimensions.schemes, dimensions.gl_mapping
    eligible = commission_eligibility(schemes, dimensions.scheme_calendar, mapping, EVERY_DATE).select("pay_date", "partner_code").distinct()
    no_item, no_group = F.lit(None).cast("bigint").alias("item"), F.lit(None).cast("string").alias("type_group")
    lines = (
        bonus_lines(bonus_results, schemes, EVERY_DATE).select(*KEY, "type_code", no_group, no_item, "amount")
        .union(commissions.join(eligible, ["pay_date", "partner_code"], "left_semi").select(
            *KEY, commission_type().alias("type_code"), no_group, F.col("id").alias("item"), F.col("com_amount").alias("amount")))
        .union(adjustments.where("agent_code IS NULL").select(
            F.col("cutoff_date").alias("pay_date"), "partner_code", "channel", "type_code", "type_group", no_item, "amount"))
    )
    mapped = mapping.groupBy(F.col("type").alias("type_code"), "channel").agg(
        F.count(F.lit(1)).alias("rows"), F.max("type_group").alias("mapped_group"), F.max("tax_nontax").alias("flag"))
    group = F.upper(F.coalesce("type_group", "mapped_group"))
    ambiguous = F.raise_error(F.concat(F.lit("mapped more than once: "), "type_code", F.lit(" in channel "), "channel"))
    counted = F.when(F.col("rows") > 1, ambiguous.cast("boolean")).otherwise((F.col("flag") == TAXABLE) & group.isin(*TAXABLE_INCOME_GROUPS))
    return lines.join(mapped, ["type_code", "channel"]).where(counted).select(*KEY, "item", "amount")


def add_up(lines: DataFrame) -> DataFrame:
    """Income per pay date, partner and channel; NULL amounts add nothing."""
    return lines.groupBy(*KEY).agg(money(z(F.sum("amount"))).alias("income"))


def run_live_income(
    spark: SparkSession, input_dir: str, dimensions: Inputs, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Take in all fact files available now and return the income table under ``out_dir``.

    Calling it again with the same folders continues with the files that are new.
    """
    arriving = income_lines(
        *(read_stream(spark, input_dir, name, files_per_batch) for name in ("bonus_results", "commissions", "adjustments")), dimensions)
    journal, income = f"{out_dir}/journal", f"{out_dir}/income"

    def book(batch: DataFrame, batch_id: int) -> None:
        # Equal lines become one row; those of a commission are copies, others all count.
        times = F.when(F.col("item").isNull(), F.count(F.lit(1))).otherwise(1).cast("decimal(10,0)")
        lines = batch.groupBy(*KEY, "item", "amount").agg(times.alias("times")).select(
            *KEY, "item", money(F.col("amount") * F.col("times")).alias("amount")).persist()
        try:
            dates = [r["pay_date"] for r in lines.select("pay_date").distinct().collect()]  # one per period
            if not dates:
                return
            stored = read_table(batch.sparkSession, journal, JOURNAL_SCHEMA).where(F.col("pay_date").isin(dates))
            known = stored.where((F.col("batch") < batch_id) & F.col("item").isNotNull()).select(*KEY, "item")
            lines.join(known, [*KEY, "item"], "left_anti").write.mode("overwrite").partitionBy("pay_date").parquet(f"{journal}/batch={batch_id}")
        finally:
            lines.unpersist()
        booked = read_table(batch.sparkSession, journal, JOURNAL_SCHEMA).where(F.col("pay_date").isin(dates))
        add_up(booked).hint("rebalance", F.col("pay_date")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("pay_date").parquet(income)

    query = (
        arriving.writeStream.foreachBatch(book)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, income, INCOME_SCHEMA)
