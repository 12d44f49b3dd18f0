"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs for repetition, symbols or word length reject ordinary text of one
language and pass junk of another.  Here every document is measured once, the
measures of each (language, source) go into mergeable quantile sketches, and a
document is rejected only where a measure lies far outside what its own group
shows.  Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.tables import free_name, read_table, split_words, stored

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Measure -> how far past the quartiles a document may lie whatever the group's
# spread, so that a group of near-identical texts does not reject its neighbours.
SLACK = {"chars_per_word": 1.5, "symbols_per_word": 0.15, "repeat_share": 0.4, "dup_lines_per_word": 0.05}
FENCE = 3.0
# A source's own quartiles count as much as its language's once it has this many documents.
LANGUAGE_WEIGHT = 100


def _repeat_words(words: str) -> list[tuple[str, Column]]:
    """Named steps counting the words inside windows that occur twice or more.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) puts equal
    windows side by side; a repeated window then covers its own words less those
    that the next repeated window covers.
    """
    n = F.size(words)
    grams = F.when(n >= WINDOW, F.transform(
        F.slice(words, F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(F.col(words), i + 1), F.get(F.col(words), i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))
    ordered = F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.array_sort(F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    same = F.filter("_ordered", lambda x, i: (
        F.coalesce(F.get(F.col("_ordered"), i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(F.col("_ordered"), i + 1)["h"] == x["h"], F.lit(False))
    ))
    covered = F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_at"), i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, k: total + k,
    )
    return [("_grams", grams), ("_ordered", ordered),
            ("_at", F.array_sort(F.transform(same, lambda x: x["i"]))), ("n_repeat_words", covered)]


def measure(texts: DataFrame) -> DataFrame:
    """Add the word, symbol, line and repetition counts of column ``text``.

    ``texts`` must not hold the names added here; callers pass a projection.
    NULL and blank texts have zero of everything.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = texts.withColumn("_words", split_words(F.col("text")))
    for name, step in _repeat_words("_words"):
        out = out.withColumn(name, step)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    out = out.withColumn("_lines", lines)
    return out.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    }).drop("_words", "_grams", "_ordered", "_at", "_lines")


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "chars_per_word": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "dup_lines_per_word": F.col("n_dup_lines") / n,
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limit of each measure per language and source.

    Sketches are built per (lang, source) from the documents that pass the base
    rules and merged per language.  A source's quartiles are blended with its
    language's, the less so the more such documents it has; like the variance of a
    mixture, the blended range also covers part of the distance between the two.
    A limit lies ``FENCE`` quartile ranges, and at least the measure's slack, past
    the quartile.
    """
    ratios = _ratios()
    passing = measured.where(~_base_failed()).select("lang", "source", *[c.alias(k) for k, c in ratios.items()])
    by_source = stored(passing.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in ratios]), "quality-sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(k).alias(f"{k}_lang") for k in ratios])
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    quartiles = {f"{k}_{q}": F.kll_sketch_get_quantile_double(k, F.lit(q / 100)) for m in SLACK for k in (m, f"{m}_lang") for q in (25, 75)}
    both = both.select("lang", "source", (F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)).alias("own"), *[c.alias(k) for k, c in quartiles.items()])
    own, limits = F.col("own"), []
    for k, slack in SLACK.items():
        (middle, width), (lang_middle, lang_width) = (
            ((F.col(f"{m}_25") + F.col(f"{m}_75")) / 2, F.col(f"{m}_75") - F.col(f"{m}_25")) for m in (k, f"{k}_lang"))
        centre = own * middle + (1 - own) * lang_middle
        spread = F.sqrt(own * width * width + (1 - own) * lang_width * lang_width + own * (1 - own) * F.pow(middle - lang_middle, F.lit(2)))
        reach = spread / 2 + F.greatest(FENCE * spread, F.lit(slack))
        limits += [(centre - reach).alias(f"{k}_min"), (centre + reach).alias(f"{k}_max")]
    return stored(both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits), "quality-limits")


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A group without any document that passes the base rules has no limits; its
    documents all fail the base rules anyway.
    """
    limits = group_limits(measured)
    within = F.lit(True)
    for k, ratio in _ratios().items():
        within = within & F.coalesce(ratio.between(F.col(f"{k}_min"), F.col(f"{k}_max")), F.lit(True))
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("base_failed", _base_failed()).withColumn("kept", ~F.col("base_failed") & within).drop(*limits.columns)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and the verdict; repeated rows stay."""
    narrow = docs.select("doc_id", "lang", "source", "text")
    measured = stored(measure(narrow).drop("text"), "quality-measures")
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    The texts are stored beside their measures, so they are neither measured
    twice nor shuffled to meet the verdict.
    """
    row = free_name(docs, "_row")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row), "lang", "source", "text")
    measured = stored(measure(whole).drop("text"), "quality-measures")
    return judge(measured).where("kept").select(f"{row}.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of a corpus by the adaptive quality rules."""
    return quality_report(read_table(spark, folder, "documents"))
