"""Document quality from the text and from the site it came from.

A word classifier gives each document its own evidence.  Sites and their sections
add what their other documents show: each level's mean is drawn towards the level
above, the more so the fewer documents it has, and up to the corpus mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.mixing import domain_labels
from settlekit.llm.tables import read_table, stored
from settlekit.llm.word_evidence import MAX_LABELLED, learn, row_key

GOOD = "clean"
CLASSES = [GOOD, "rough", "toxic"]
# From broad to narrow; each level is a column of the documents.
LEVELS = ("source", "lang")
KEEP_ABOVE = 0.5


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def _shrunk(groups: DataFrame, parent: Column, mean: float) -> DataFrame:
    """Add ``prior``: the group's mean pulled towards ``parent`` by the strength the groups themselves suggest.

    By the method of moments for beta-distributed rates: the less the groups'
    means differ, the more documents a group needs to stand on its own.
    """
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.lit(mean), 2)) / F.sum("n")).first()[0] or 0.0
    strength = min(1e4, max(1.0, mean * (1 - mean) / spread - 1)) if spread else 1e4
    return groups.withColumn("prior", (F.col("total") + strength * parent) / (F.col("n") + strength))


def site_priors(evidence: DataFrame, levels: tuple[str, ...]) -> tuple[DataFrame, float]:
    """The shrunk chance of a good document for each combination of ``levels``, and the corpus mean."""
    finest = stored(evidence.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("own").alias("total")), "site-counts")
    n, total = finest.agg(F.sum("n"), F.sum("total")).first()
    mean = min(0.999, max(0.001, total / n)) if n else 0.5
    above, parent = None, F.lit(mean)
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        groups = finest.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        if above is not None:
            upper = above.select(*[F.col(k).alias(f"up_{k}") for k in keys[:-1]], F.col("prior").alias("upper"))
            same = [F.col(k).eqNullSafe(F.col(f"up_{k}")) for k in keys[:-1]]
            groups, parent = groups.join(upper, same), F.col("upper")
        above = stored(_shrunk(stored(groups, "site-groups"), parent, mean).select(*keys, "prior"), "site-priors")
    return above, mean


def rate_documents(docs: DataFrame, labelled: DataFrame, levels: tuple[str, ...] = LEVELS, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``text_quality``, ``site_quality``, ``quality`` (all 0 to 1) and ``kept`` of every document row.

    ``quality`` is the classifier's evidence with the site's chance in place of the
    classifier's own starting point.  NULL and blank texts rest on their site
    alone; a NULL level is a group of its own; an empty table gives no rows.
    """
    model = learn(docs, labelled, CLASSES, max_labelled)
    keys = [f"level_{k}" for k in range(len(levels))]
    rows = docs.select(row_key(), "doc_id", *[F.col(c).alias(k) for c, k in zip(levels, keys)])
    # Without a good example nothing speaks for or against a document.
    own = F.get("odds", F.lit(list(model.priors).index(GOOD))) if GOOD in model.priors else F.lit(0.0)
    evidence = stored(model.with_log_odds(rows, docs, "odds").withColumn("odds", own), "quality-evidence")
    priors, _ = site_priors(evidence.withColumn("own", _chance(F.col("odds"))), tuple(keys))
    sites = priors.select(*[F.col(k).alias(f"of_{k}") for k in keys], "prior")
    both = evidence.join(sites, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys], "left")
    quality = _chance(F.col("odds") - model.priors.get(GOOD, 0.0) + _log_odds(F.col("prior")))
    return both.select("doc_id", _chance(F.col("odds")).alias("text_quality"), F.col("prior").alias("site_quality"),
                       quality.alias("quality"), (quality > KEEP_ABOVE).alias("kept"))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document by its words and by the other documents of its source and language."""
    return rate_documents(read_table(spark, folder, "documents"), domain_labels(read_table(spark, folder, "labels")))
