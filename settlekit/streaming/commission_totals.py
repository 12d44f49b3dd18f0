"""Running commission totals per pay date, partner and channel as items stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.money import money
from settlekit.streaming.sources import read_stream, read_table, upsert_by_key

TOTALS_SCHEMA = T.StructType([
    T.StructField("pay_date", T.DateType()),
    T.StructField("partner_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("items", T.LongType()),
    T.StructField("amount", T.DecimalType(20, 2)),
    T.StructField("last_arrival", T.TimestampNTZType()),
])
KEY = ["pay_date", "partner_code", "channel"]


def commission_totals(items: DataFrame) -> DataFrame:
    """Totals over a (streaming or static) commission feed, each id counted once.

    Re-delivered copies are dropped by id with no time limit, so a copy that
    arrives much later still counts once; late items are never dropped.
    """
    return items.dropDuplicates(["id"]).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("items"),
        money(F.sum("com_amount")).alias("amount"),
        F.max("created_date").alias("last_arrival"),
    )


def run_commission_totals(
    spark: SparkSession, input_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every commission file available now and return the totals table.

    Each micro-batch upserts the groups it changed into ``out_dir`` (partitioned
    by pay date); the checkpoint makes a restart resume without double counting.
    """
    totals = commission_totals(read_stream(spark, input_dir, "commissions", files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, out_dir, TOTALS_SCHEMA, KEY, "pay_date", f"{checkpoint}/_staging/{batch_id}")

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, out_dir, TOTALS_SCHEMA)
