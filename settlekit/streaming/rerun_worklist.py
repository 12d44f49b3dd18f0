"""Pay dates and partners that received data after their pay date, from the fact streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.streaming.sources import read_stream, read_table, upsert_by_key

WORKLIST_SCHEMA = T.StructType([
    T.StructField("pay_date", T.DateType()),
    T.StructField("partner_code", T.StringType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("last_arrival", T.TimestampNTZType()),
    T.StructField("sources", T.StringType()),
])
KEY = ["pay_date", "partner_code"]


def _late(df: DataFrame, source: str, pay_col: str, *once: str) -> DataFrame:
    late = df.where(F.col("created_date") >= F.date_add(F.col(pay_col), 1).cast("timestamp_ntz"))
    if once:  # after the filter, so that only late ids are remembered
        late = late.dropDuplicates(list(once))
    return late.select(
        F.lit(source).alias("source"), F.col(pay_col).alias("pay_date"), "partner_code", "created_date"
    )


def late_rows(commissions: DataFrame, adjustments: DataFrame, bonus_results: DataFrame) -> DataFrame:
    """Fact rows that arrived on or after the day after their pay date (a commission id once)."""
    return (
        _late(commissions, "commissions", "pay_date", "id")
        .unionByName(_late(adjustments, "adjustments", "cutoff_date"))
        .unionByName(_late(bonus_results, "bonus_results", "calculate_date"))
    )


def worklist(late: DataFrame) -> DataFrame:
    return late.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("created_date").alias("last_arrival"),
        F.array_join(F.sort_array(F.collect_set("source")), ",").alias("sources"),
    )


def run_rerun_worklist(
    spark: SparkSession, input_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Watch commissions, adjustments and bonus results; keep the worklist current.

    A row is updated in place (its pay date's partition is rewritten) whenever
    more late rows arrive for it.
    """
    late = late_rows(
        read_stream(spark, input_dir, "commissions", files_per_batch),
        read_stream(spark, input_dir, "adjustments", files_per_batch),
        read_stream(spark, input_dir, "bonus_results", files_per_batch),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, out_dir, WORKLIST_SCHEMA, KEY, "pay_date", f"{checkpoint}/_staging/{batch_id}")

    query = (
        worklist(late).writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, out_dir, WORKLIST_SCHEMA)
