"""Ledger lines for manual adjustments as they are entered, for every cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.keys import DuplicateLookupKey, key_violations
from settlekit.streaming.sources import read_stream

LINE_COLUMNS = [
    "ref_id", "cutoff_date", "calculate_date", "pay_date", "channel", "channel_name", "partner_code",
    "partner_name", "type_code", "type_group", "amount", "data_type",
]


def adjustment_line(entries: DataFrame, partners: DataFrame) -> DataFrame:
    """Each entry as the ledger line a settlement of its own cutoff books for it
    (all partners, agents' entries included)."""
    names = partners.select(F.col("code").alias("partner_code"), F.col("name").alias("partner_name"))
    return entries.join(names, "partner_code", "left").select(
        F.col("id").alias("ref_id"),
        "cutoff_date",
        F.col("cutoff_date").alias("calculate_date"),
        F.col("cutoff_date").alias("pay_date"),
        "channel", "channel_name", "partner_code", "partner_name", "type_code", "type_group", "amount",
        F.lit("ADHOC").alias("data_type"),
    )


def run_adjustment_lines(
    spark: SparkSession, input_dir: str, partners: DataFrame, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a line per adjustment as adjustments stream in, exactly once.

    Each micro-batch writes its lines to its own folder, overwritten when the
    batch is replayed after a failure, so every line lands once also across
    restarts.  A batch whose lines would look up a partner code registered
    twice fails instead of duplicating lines.
    """
    dup_codes = key_violations(partners, ["code"]).select(F.col("code").alias("partner_code"))
    entries = read_stream(spark, input_dir, "adjustments", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        bad = batch.select("partner_code").join(dup_codes, "partner_code", "left_semi").limit(1).collect()
        if bad:
            raise DuplicateLookupKey(f"partner code {bad[0]['partner_code']!r} has several rows")
        adjustment_line(batch, partners).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    query = (
        entries.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_lines(spark, out_dir)


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(out_dir).select(*LINE_COLUMNS)
    except AnalysisException:
        empty = "ref_id bigint, cutoff_date date, calculate_date date, pay_date date, channel string, " \
            "channel_name string, partner_code string, partner_name string, type_code string, " \
            "type_group string, amount decimal(20,2), data_type string"
        return spark.createDataFrame([], empty)
