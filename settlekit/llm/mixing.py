"""Mix a corpus to target weights over domains that documents only partly belong to.

A classifier learned from a labelled table gives every document a probability
for each domain.  Projected-gradient least squares then finds a nonnegative rate
per document, as near to 1 as possible, so that the expected tokens of each
domain match the targets.  All steps are DataFrame expressions and aggregates;
only one number per domain and iteration reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.tables import free_name, read_table, split_words, stored
from settlekit.llm.word_evidence import MAX_LABELLED, learn, row_key

# Share of all tokens wanted from each domain of the labelled table.
# Some toxic text shows no telling word, so every document keeps a small share of that domain.
TARGETS = {"clean": 0.95, "rough": 0.02, "toxic": 0.03}
MAX_STEPS = 30
TOLERANCE = 1e-3


def domain_labels(labels: DataFrame) -> DataFrame:
    """Domains of the labelled documents: toxic, else clean or rough by quality."""
    label = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "rough"))
    return labels.select("doc_id", label.alias("label"))


def with_shares(docs: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_tokens`` (words) and ``shares``, the probability of each domain in order, of every document row.

    A domain without labelled examples has share 0 and changes no other share.
    """
    model = learn(docs, labelled, domains, max_labelled)
    measured = docs.select(row_key(), "doc_id", F.size(split_words(F.col("text"))).alias("n_tokens"))
    # Stored here, so that each text is split and weighed once whatever follows.
    weighed = stored(model.with_log_odds(measured, docs, "shares"), "mixing-odds")
    chances = {c: 1 / (1 + F.exp(-F.get("shares", F.lit(k)))) for k, c in enumerate(model.priors)}
    every = sum(chances.values(), F.lit(0.0))
    return weighed.withColumn("shares", F.array(*[chances[c] / every if c in chances else F.lit(0.0) for c in domains]))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after gradient steps: start at 1, subtract, never fall below 0."""
    rate = F.lit(1.0)
    if steps:
        rate = F.aggregate(
            F.array(*[F.array(*map(F.lit, s)) for s in steps]), rate,
            lambda r, step: F.greatest(F.lit(0.0), r - sum(F.get(step, F.lit(k)) * F.get(F.col("shares"), F.lit(k)) for k in range(len(steps[0])))))
    return rate


def _domain_tokens(members: DataFrame, rate: Column, n_domains: int) -> list[float]:
    """Expected tokens of each domain if documents are taken at ``rate``."""
    sums = [F.sum(rate * F.col("n_tokens") * F.get("shares", F.lit(k))) for k in range(n_domains)]
    return [x or 0.0 for x in members.agg(*sums).first()]


def fit_rates(members: DataFrame, targets: dict[str, float], max_steps: int = MAX_STEPS) -> Column:
    """The rate of each row of ``members`` (``n_tokens``, ``shares``) as an expression over ``shares``.

    Domains that the corpus does not have leave the fit, and the others keep their
    proportions.  The token budget is such that the domain with the largest target
    keeps its size.  Each step compares the expected tokens of every domain with its target
    and moves all rates against the gradient of the squared differences, each
    scaled by the domain's size, until the totals stay within ``TOLERANCE``.  Rates follow from the steps, which are one
    number per domain, so nothing is rewritten between steps.
    """
    sizes = now = _domain_tokens(members, F.lit(1.0), len(targets))
    wanted = [w if size else 0.0 for w, size in zip(targets.values(), sizes)]
    if not sum(wanted):
        return F.lit(1.0)
    wanted = [w / sum(wanted) for w in wanted]
    main = wanted.index(max(wanted))
    budget = sizes[main] / wanted[main]
    steps: list[list[float]] = []
    moved = budget
    while len(steps) < max_steps and moved > TOLERANCE * budget:
        steps.append([(n - w * budget) / size if size else 0.0 for n, w, size in zip(now, wanted, sizes)])
        before, now = now, _domain_tokens(members, _rate(steps), len(wanted))
        moved = max(abs(a - b) for a, b in zip(before, now))
    return _rate(steps)


def copies(rate: Column, *key: str) -> Column:
    """Whole copies for a rate: its floor, and one more where the fraction exceeds a hash of the key.

    The hash is spread evenly over 0 to 1, so the expected copies equal the rate.
    """
    draw = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (rate - F.floor(rate) > draw).cast("int")).cast("int")


def mixing_report(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``share_<domain>``, ``rate`` and ``copies`` of every document row.

    NULL and blank texts have no tokens and the domains' prior shares.  Repeated
    rows get equal rates.  An empty corpus gives an empty result.
    """
    members = with_shares(docs, labelled, list(targets), max_labelled)
    rated = members.withColumn("rate", fit_rates(members, targets))
    shares = [F.get("shares", F.lit(k)).alias(f"share_{name}") for k, name in enumerate(targets)]
    return rated.select("doc_id", "n_tokens", *shares, "rate", copies(F.col("rate"), "doc_id").alias("copies"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The corpus mixed to the targets: each document as often as its rate says, with all its columns."""
    members = with_shares(docs, labelled, list(targets), max_labelled)
    key, times = free_name(docs, "_key"), free_name(docs, "_times")
    taken = members.select(F.col("row_key").alias(key), copies(fit_rates(members, targets), "doc_id").alias(times)).where(F.col(times) > 0)
    # Hashing the narrow side leaves the texts unsorted.
    kept = docs.join(taken.distinct().hint("shuffle_hash"), F.xxhash64(docs["doc_id"], docs["text"]) == F.col(key))
    copy = free_name(docs, "_copy")
    return kept.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(key, times, copy)


def domain_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document of a corpus so that clean, rough and toxic text meet their target weights."""
    return mixing_report(read_table(spark, folder, "documents"), domain_labels(read_table(spark, folder, "labels")))
