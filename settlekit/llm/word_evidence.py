"""A word-based text classifier learned and applied with DataFrame expressions.

For each class a word carries the log odds that a document of the class uses it.
Only words that clearly speak for some class are kept, all of them, so long texts
do not gather evidence from their length alone.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.tables import split_words, stored

# At most this many labelled documents are learned from, chosen by a hash of their id.
MAX_LABELLED = 20_000
MIN_Z = 5.0
MIN_LOG_ODDS = 3.0
# One text alone shows no habit of its class.
MIN_TEXTS = 2
PRIOR_COUNT = 1.0
# Texts are copies if they share this part of their words.  Those that agree in all
# min-hashes of a band are compared; copies miss each other in every band about 3 times in 1,000 at most.
SAME_WORDS = 0.8
BANDS, BAND_HASHES = 8, 3


def word_hashes(text: Column) -> Column:
    """The distinct words of a text, case folded, as 64-bit hashes."""
    return F.array_distinct(F.transform(split_words(F.lower(text)), lambda w: F.xxhash64(w)))


@dataclass(frozen=True)
class WordModel:
    """Prior log odds of each class that had examples, and the telling words.

    ``telling`` has one row per word hash with ``odds``, its log odds per class in
    the order of ``priors``; Spark ships it to the texts or shuffles both sides,
    as its stored size asks for.
    """

    priors: dict[str, float]
    telling: DataFrame

    def log_odds(self, docs: DataFrame) -> DataFrame:
        """``row_key`` and ``odds`` (per class in order) of every document that uses a telling word.

        Only the words that the table knows leave the task that reads a text.
        """
        words = docs.select(row_key(), F.explode(F.array_distinct(split_words(F.lower("text")))).alias("word"))
        known = words.select("row_key", F.xxhash64("word").alias("word")).join(self.telling, "word")
        # A repeated row brings its words again; each counts once.
        once = known.groupBy("row_key", "word").agg(F.first("odds").alias("odds"))
        return once.groupBy("row_key").agg(F.array(*[
            F.sum(F.get("odds", F.lit(k))) + F.lit(prior) for k, prior in enumerate(self.priors.values())]).alias("odds"))

    def with_log_odds(self, rows: DataFrame, docs: DataFrame, name: str) -> DataFrame:
        """``rows`` with ``name``, the log odds of the document whose ``row_key`` they carry."""
        found = self.log_odds(docs).select(F.col("row_key").alias("_of"), F.col("odds").alias("_odds"))
        silent = F.array(*map(F.lit, self.priors.values())).cast("array<double>")
        joined = rows.join(found, rows["row_key"] == found["_of"], "left")
        return joined.withColumn(name, F.coalesce("_odds", silent)).drop("_of", "_odds")


def row_key() -> Column:
    """A document row's key: equal rows share it, copies of a text under other ids do not."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def _smallest(hashes: Column, seed: int) -> Column:
    """The word that comes first in an order that the seed gives; hashes are random, so flipping their bits reorders them."""
    mask = random.Random(seed).getrandbits(63)
    return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(mask))))


def distinct_texts(texts: DataFrame) -> DataFrame:
    """One row (``label``, ``id``, ``words``) for each group of copies with the same label.

    A text goes if it shares nearly all words with the first text of one of its bands.
    """
    exact = stored(texts.groupBy("label", F.xxhash64(F.array_sort("words")).alias("id")).agg(F.first("words").alias("words")), "labelled-words")
    bands = [F.xxhash64(F.lit(b), *[_smallest(F.col("words"), b * BAND_HASHES + k) for k in range(BAND_HASHES)]) for b in range(BANDS)]
    banded = stored(exact.select("label", "id", F.explode(F.array(*bands)).alias("band")), "labelled-bands")
    firsts = banded.groupBy("label", "band").agg(F.min("id").alias("first"))
    met = banded.join(firsts, ["label", "band"]).where("id <> first").select("label", "id", "first").distinct()
    others = exact.select("label", F.col("id").alias("first"), F.col("words").alias("others"))
    shared = F.size(F.array_intersect("words", "others"))
    copies = met.join(exact, ["label", "id"]).join(others, ["label", "first"]).where(
        shared >= SAME_WORDS * (F.size("words") + F.size("others") - shared)).select("label", "id").distinct()
    return exact.join(copies, ["label", "id"], "left_anti").select("label", "id", "words")


def learn(docs: DataFrame, labelled: DataFrame, classes: list[str], max_labelled: int = MAX_LABELLED) -> WordModel:
    """Learn from the documents that ``labelled`` (``doc_id``, ``label``) names.

    NULL and unknown labels are left out; a doc_id labelled twice counts with
    its first label in order.  A class without examples is not in the model, so
    it has no words and takes no part in what the others get.
    """
    known = labelled.where(F.col("label").isin(classes) & F.col("doc_id").isNotNull())
    sample = stored(known.groupBy("doc_id").agg(F.min("label").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "labelled-sample")
    # Bounded by max_labelled rows of two small columns, so safe to broadcast.
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", word_hashes(F.col("text")).alias("words"))
    # Copies of a text are no further evidence.
    examples = stored(distinct_texts(examples), "labelled-texts")
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    size = sum(sizes.values())
    present = [c for c in classes if c in sizes]
    per_class = [F.count_if(F.col("label") == c).alias(f"n{k}") for k, c in enumerate(present)]
    # Words with the same value here occur in exactly the same texts.
    texts = F.bit_xor(F.xxhash64("label", "id")).alias("texts")
    counts = examples.select("label", "id", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), texts, *per_class)

    def weight(k: int, name: str) -> Column:
        """Log odds of the word for one class, 0 unless the evidence is firm."""
        a, b = F.col(f"n{k}") + PRIOR_COUNT, F.col("n") - F.col(f"n{k}") + PRIOR_COUNT
        inside, outside = sizes[name] + 2 * PRIOR_COUNT, size - sizes[name] + 2 * PRIOR_COUNT
        odds = F.log(a / inside) - F.log(b / outside)
        firm = F.abs(odds) >= MIN_Z * F.sqrt(1 / a + 1 / b)
        # Only words that the class itself used speak for it, or a class with few examples gets every rare word.
        return F.when(firm & ((odds < 0) | (F.col(f"n{k}") >= MIN_TEXTS)), odds).otherwise(F.lit(0.0))

    weighed = counts.select("word", "texts", F.array(*[weight(k, c) for k, c in enumerate(present)]).cast("array<double>").alias("odds"))
    # The words of a passage that many texts share are one piece of evidence, not fifty.
    telling = stored(weighed.where(F.exists("odds", lambda o: o >= MIN_LOG_ODDS)).groupBy("texts").agg(
        F.min("word").alias("word"), F.first("odds").alias("odds")).drop("texts"), "telling-words")

    # Start from how common the class is among texts without any word that speaks for it.
    speaks = [F.bool_or(F.get("odds", F.lit(k)) >= MIN_LOG_ODDS).alias(f"speaks{k}") for k in range(len(present))]
    heard = examples.select("label", "id", F.explode("words").alias("word")).join(telling, "word").groupBy("label", "id").agg(F.count("*").alias("n"), *speaks)
    spoken = heard.agg(F.count("*"), *[
        n for k, c in enumerate(present) for n in (F.count_if(f"speaks{k}"), F.count_if(F.col(f"speaks{k}") & (F.col("label") == c)))]).first()[1:]

    def prior(k: int, name: str) -> float:
        own, every = sizes[name] - spoken[2 * k + 1], size - spoken[2 * k]
        return math.log((own + PRIOR_COUNT) / (every - own + PRIOR_COUNT))

    return WordModel({c: prior(k, c) for k, c in enumerate(present)}, telling)
