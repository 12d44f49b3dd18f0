"""Fact tables read as streams, and the idempotent upsert used by the sinks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from settlekit.functions.text import blank_to_null
from settlekit.schemas import INPUT_SCHEMAS


def read_stream(spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One input table of ``input_dir`` as a stream, typed, with ``''`` as NULL.

    The table is everything named ``<name>*.parquet``: files, or folders of part
    files.  A table of which nothing exists yet is an error.
    """
    path = f"{input_dir}/{name}*.parquet"
    spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)  # raises if there is no such table
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return blank_to_null(reader.parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    except AnalysisException:
        return spark.createDataFrame([], schema)


def upsert_by_key(
    batch: DataFrame, path: str, schema: T.StructType, keys: Sequence[str], partition: str, staging_root: str
) -> None:
    """Replace the rows of ``batch``'s keys in a table partitioned by ``partition``.

    Only the partitions the batch touches are rewritten: their surviving rows
    and the batch rows are staged, then those partitions are overwritten.
    Applying the same batch twice gives the same table, which makes the sink
    exactly-once when a micro-batch is replayed after a failure.
    """
    spark = batch.sparkSession
    cols = [f.name for f in schema.fields]
    batch = batch.select(*cols)
    touched = batch.select(partition).distinct()
    existing = read_table(spark, path, schema).join(touched, partition, "left_semi")
    cond = None
    for k in keys:
        c = existing[k].eqNullSafe(batch[k])
        cond = c if cond is None else cond & c
    kept = existing.join(batch, cond, "left_anti")
    staged = f"{staging_root}/{uuid.uuid4().hex}"
    kept.unionByName(batch).write.mode("overwrite").parquet(staged)
    (
        spark.read.schema(schema).parquet(staged).select(*cols)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition).parquet(path)
    )
