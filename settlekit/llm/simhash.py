"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most ``d`` bits apart have a value within ``d/2`` bits of
both.  Every distinct fingerprint therefore sends out all values of its ball of
half that radius; fingerprints that meet at a value are close, and close ones
always meet.  At a value only fingerprints of its own ball can meet, so no group
grows with the data, however many copies a text has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.llm.components import connected_components
from settlekit.llm.tables import free_name, read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 without words.

    Words are lower-cased (A-Z) and split at ASCII white space.  A text shorter
    than a shingle counts as one shingle.
    """
    words = (text or b"").translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    set_in = np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), CHUNK):
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], SEED) for s, e in zip(starts[k:k + CHUNK], ends[k:k + CHUNK])])
        set_in += np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(starts)).tobytes(), "big", signed=True)


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """The SimHash of a string column as bigint."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def _ball(bits: int) -> list[int]:
    """All 64-bit masks with at most ``bits`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in chosen) for k in range(bits + 1) for chosen in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs at most ``max_bits`` apart.

    At each value every fingerprint that came there is linked to the smallest
    one of the smaller ball, not to all others: this joins the same components
    with fewer rows, and each such link spans at most ``max_bits`` too.
    """
    inner, outer = _ball(max_bits // 2), _ball(max_bits - max_bits // 2)
    spread = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(F.lit(outer)).alias("mask"))
    spread = spread.select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("value"), (F.bit_count("mask") <= max_bits // 2).alias("inner"))
    hub = F.min(F.when(F.col("inner"), F.col("a"))).over(Window.partitionBy("value"))
    met = spread.select("a", hub.alias("b")).where("a <> b")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document row with the near-duplicate group it is in.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` (a key without
    further meaning) and ``component_id``, the smallest doc_id that links lead
    to, the document's own included.  Texts without words share fingerprint 0.
    Repeated rows stay; a group of NULL doc_ids has a NULL component_id.
    """
    prints = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    clusters = connected_components(close_pairs(firsts.select("fingerprint"), max_bits))
    grouped = firsts.join(clusters, firsts["fingerprint"] == clusters["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", F.xxhash64("fingerprint")).alias("group"))
    smallest = stored(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "simhash-components")
    names = stored(stored(grouped, "simhash-members").join(smallest, "group").select(
        F.col("fingerprint").alias("of"), "group", "component_id"), "simhash-groups")
    return prints.join(names, prints["fingerprint"] == names["of"]).drop("of")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The document with the smallest doc_id stays (NULL only if there is no
    other); of rows that share it, one with the smallest text hash.
    """
    groups = duplicate_groups(docs, shingle_words, max_bits)
    rows = groups.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    best = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "copies")).alias("best"))
    names = {c: free_name(docs, f"_{c}") for c in ("doc_id", "text_hash", "copies")}
    chosen = stored(best.select(*[F.col(f"best.{c}").alias(name) for c, name in names.items()]), "simhash-kept")
    # Hashing the narrow side leaves the texts unsorted.
    kept = docs.join(chosen.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(chosen[names["doc_id"]])
                     & (F.xxhash64(docs["text"]) == chosen[names["text_hash"]]))
    if chosen.where(F.col(names["copies"]) > 1).isEmpty():
        return kept.drop(*names.values())
    repeated = kept.where(F.col(names["copies"]) > 1).dropDuplicates(["doc_id", "text"])
    return kept.where(F.col(names["copies"]) == 1).union(repeated).drop(*names.values())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the near-duplicate group it is in."""
    groups = duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
