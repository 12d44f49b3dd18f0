"""Find documents with equal texts, however many copies a text has.

A text that makes up a large share of the corpus would gather in one task if all
copies were dealt by their digest.  Each task therefore keeps a few counters of
frequent digests (Misra-Gries); their merged counts name every digest that could be
so frequent.  Those few are counted exactly without moving their rows, and what
stays of them is sent to all tasks.  All other digests are rare enough to be dealt
and compared as usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.llm.tables import free_name, read_table, stored

# A digest with more than 2 / COUNTERS of all rows is always found to be frequent,
# and at most COUNTERS digests are.
COUNTERS = 1024
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case; NULL counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).cast("binary"), 256))


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``digest`` of at most ``counters`` frequent ones, among them all with more than 2 / ``counters`` of the rows."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            kept = kept.add(batch["digest"].value_counts(), fill_value=0)
            if len(kept) >= counters:
                # Taking the same number off every counter frees all but the largest.
                kept = kept - kept.nlargest(counters).iloc[-1]
                kept = kept[kept > 0]
        yield pd.DataFrame({"digest": kept.index.astype(object), "n": kept.to_numpy().astype("int64")})

    n_rows = rows.count()
    merged = rows.select("digest").mapInPandas(summarise, "digest binary, n bigint").groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") * counters > n_rows).select("digest")


def resolve(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to stored rows of ``digest``, ``doc_id`` and a unique ``row``.

    Of equal digests the row with the largest doc_id stays (NULL only if there is
    no other); of repeated rows one stays.
    """
    kept = F.max(F.struct("doc_id", "row"))
    frequent = frequent_digests(rows, counters)
    # At most `counters` rows, so safe to broadcast both times.
    winners = rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(F.count("*").alias("group_size"), kept.alias("keep"))
    winners = stored(winners, "frequent-texts")
    common = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").withColumns(
        {"group_size": F.count("*").over(group), "keep": kept.over(group)})
    return common.unionByName(others).withColumns(
        {"keep_id": F.col("keep.doc_id"), "kept": F.col("keep.row") == F.col("row")}).drop("keep")


def copy_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document row.

    NULL and empty texts are copies of each other.  An empty table gives no rows.
    """
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")), "text-digests")
    return resolve(rows).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns."""
    whole = free_name(docs, "_document")
    rows = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(whole), "doc_id",
        F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")), "digested-documents")
    return resolve(rows).where("kept").select(f"{whole}.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Name the document that stays for every text of a corpus, letters A-Z compared without case."""
    return copy_report(read_table(spark, folder, "documents"))
