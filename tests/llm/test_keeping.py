"""Operators that decide which documents stay: rules, near-duplicates, benchmark passages, mixing."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.llm import decontamination, mixing, quality_rules, simhash, word_evidence
from settlekit.llm.components import connected_components
from tests.llm.conftest import prose

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "a b a b a b a b"), (6, "x y\nx y\n \nx y"), (7, "é ü #a $b | <c>"),
       (7, "é ü #a $b | <c>"), (None, prose(1)), (8, "long " * 30_000), (9, "no break stays one word")]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = {t for t, n in Counter(triples).items() if n > 1}
    covered = {k + j for k, t in enumerate(triples) if t in often for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_a_plain_count(documents):
    rows = quality_rules.quality_report(documents(ODD)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((i, *counts(t)) for i, t in ODD)
    assert {r.doc_id for r in rows if r.kept} == {None}


def test_quality_limits_follow_the_group(documents):
    good = [(k, prose(k)) for k in range(40)]
    decorated = [(100, " ".join(w + "###" for w in prose(7).split()))]
    kept = quality_rules.keep_good_documents(documents(good + decorated))
    assert {r.doc_id for r in kept.collect()} == set(range(40))
    # Where every text is written that way, it is ordinary.
    usual = documents([(k, " ".join(w + "###" for w in prose(k).split())) for k in range(40)], source="forum")
    assert quality_rules.keep_good_documents(usual).count() == 40


def test_a_small_source_keeps_its_style(documents):
    plain = documents([(k, prose(k)) for k in range(300)])
    styled = documents([(k, " ".join(w + "###" for w in prose(k).split())) for k in range(300, 340)], source="forum")
    # One such text alone shows no style of its source.
    single = documents([(900, " ".join(w + "###" for w in prose(900).split()))], source="shop")
    kept = quality_rules.keep_good_documents(plain.union(styled).union(single))
    assert {r.doc_id for r in kept.collect()} == set(range(340))


def plain_simhash(text):
    import xxhash

    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_simhash():
    for _, text in ODD:
        assert simhash.simhash(None if text is None else text.encode()) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_close_fingerprints_form_the_components_of_all_pairs(spark, bits):
    rng = np.random.default_rng(bits)
    values = [0, 1, 3, 7, 15]
    for base in rng.integers(0, 2**63, 12).tolist():
        values += [base ^ sum(1 << int(b) for b in rng.choice(62, k, replace=False)) for k in (0, 1, 2, 3, 4)]
    values = sorted(set(values))
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), bits)
    found = {r.node: r.component for r in connected_components(links).collect()}
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits and root[a] != root[b]:
                old, new = root[a], root[b]
                root = {v: new if r == old else r for v, r in root.items()}

    def groups(names):
        return {frozenset(v for v in values if names.get(v, v) == names.get(w, w)) for w in values}

    assert groups(found) == groups(root)


def test_long_chains_are_one_component(spark):
    links = spark.range(300).selectExpr("id a", "id + 1 b")
    assert connected_components(links).select("component").distinct().count() == 1
    assert connected_components(links.where("a < 0")).count() == 0


def test_one_document_of_each_near_duplicate_group_stays(documents):
    docs = documents([(5, prose(1)), (3, prose(1)), (3, prose(1)), (9, prose(2)), (None, prose(2)), (11, None), (12, " "), (None, prose(3))])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([3, 9, 11, None])
    groups = {(r.doc_id, r.component_id) for r in simhash.duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 9), (None, 9), (11, 11), (12, 11), (None, None)}
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_benchmark_windows_are_found_wherever_they_overlap(spark, documents):
    item = "The quick brown fox jumps over the lazy dog near a quiet river"
    benchmark = spark.createDataFrame([(1, item), (1, item), (20, "Yes, minister!"), (3, None), (4, "..."), (None, "só café")], "item_id bigint, text string")
    cut = "x the QUICK-brown fox, jumps over the lazy dog near a quiet pond"
    docs = documents([(1, cut), (2, "the quick brown fox jumps over the lazy dog"), (3, f"{item} yes minister"), (4, None), (5, "yes ministers"), (6, "só café 1")])
    rows = {r.doc_id: r.hits for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert [rows[i].n_hit for i in range(1, 7)] == [12, 0, 15, 0, 0, 2]
    assert [rows[i].item_ids for i in range(1, 7)] == [[1], [], [1, 20], [], [], []]
    assert [cut[s.start:s.end] for s in rows[1].spans] == [cut[2:-5]]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, 4, 5}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 6


def test_a_large_benchmark_is_scanned_in_parts(spark, documents, monkeypatch):
    text = prose(3).split()
    items = [(k, " ".join(text[5 * k:5 * k + 5 + k % 4])) for k in range(12)] + [(None, text[70])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents([(1, prose(3)), (2, " ".join(text[7:40])), (2, " ".join(text[7:40])), (3, "nothing here"), (4, None), (None, text[70])])

    def found():
        return sorted(map(str, decontamination.benchmark_hits(docs, benchmark, 4).collect()))

    whole = found()
    monkeypatch.setattr(decontamination, "PART_BYTES", 100)
    assert decontamination.benchmark_parts(benchmark) > 3
    assert found() == whole
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, 4).collect()} == {3, 4}


def test_mixing_brings_domains_to_their_targets(spark, documents):
    docs = documents([(k, prose(k) + (" vile" if k % 4 == 0 else " kind")) for k in range(400)] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(k, "bad" if k % 4 == 0 else "good") for k in range(0, 400)] + [(5, None), (None, "bad")], "doc_id bigint, label string")
    targets = {"good": 0.9, "bad": 0.1}
    rows = [r for r in mixing.mixing_report(docs, labels, targets).collect()]
    assert len(rows) == 402
    taken = {k: sum(r.rate * r.n_tokens * r[f"share_{k}"] for r in rows) for k in targets}
    assert abs(taken["bad"] / sum(taken.values()) - 0.1) < 0.01
    kept = [r for r in rows if r.doc_id < 400 and r.doc_id % 4]
    assert abs(sum(r.copies - r.rate for r in kept)) < 3 * len(kept) ** 0.5 / 2
    mixed = mixing.mix(docs, labels, targets)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(docs.limit(0), labels, targets).count() == 0
    assert mixing.mix(docs, labels.limit(0), targets).count() > 0


def test_expected_copies_equal_the_rate(spark):
    rates = spark.range(40_000).selectExpr("id as doc_id", "array(0.02D, 0.2D, 0.99D, 1.0D, 2.6D)[id % 5] as rate")
    means = rates.withColumn("copies", mixing.copies(F.col("rate"), "doc_id")).groupBy("rate").agg(F.avg("copies").alias("mean")).collect()
    assert all(abs(r["mean"] - r["rate"]) < 0.025 for r in means)


def test_a_domain_without_examples_changes_nothing(spark, documents):
    docs = documents([(k, prose(k) + (" vile" if k % 4 == 0 else " kind")) for k in range(200)])
    labels = spark.createDataFrame([(k, "bad" if k % 4 == 0 else "good") for k in range(200)], "doc_id bigint, label string")

    def rated(targets):
        return {r.doc_id: r for r in mixing.mixing_report(docs, labels, targets).collect()}

    two, three = rated({"good": 0.9, "bad": 0.1}), rated({"good": 0.72, "unseen": 0.2, "bad": 0.08})
    assert all(r.share_unseen == 0 and np.isclose(r.rate, two[k].rate) and np.isclose(r.share_bad, two[k].share_bad) for k, r in three.items())


def test_every_telling_word_counts(spark, documents):
    rng = np.random.default_rng(5)
    telling = [f"bad{k}" for k in range(600)]
    own = {k: [f"u{k}x{j}" for j in range(400)] for k in range(100)}
    docs = documents([(k, " ".join([*own[k], *rng.choice(telling, 300, replace=False)])) for k in own] + [(k, f"a{k} b{k} c{k}") for k in range(100, 1500)])
    labels = spark.createDataFrame([(k, "bad" if k < 100 else "good") for k in range(1500)], "doc_id bigint, label string")
    model = word_evidence.learn(docs, labels, ["good", "bad"])
    single = spark.createDataFrame([(k, w) for k, w in enumerate([*telling, "other", "other"])], "doc_id bigint, text string")
    rows = model.with_log_odds(single.select(word_evidence.row_key(), "text"), single, "odds").collect()
    odds = {r.text: r.odds for r in rows}
    assert len(rows) == 602
    assert odds["other"] == list(model.priors.values())
    assert all(odds[w][1] > model.priors["bad"] + 3 for w in telling)


def test_a_class_with_one_example_gets_no_rare_words(spark, documents):
    docs = documents([(k, f"{prose(k, 20)} u{k} v{k}") for k in range(1200)])
    labels = spark.createDataFrame([(k, "rare" if k == 0 else "usual") for k in range(1200)], "doc_id bigint, label string")
    assert word_evidence.learn(docs, labels, ["usual", "rare"]).telling.count() == 0


def test_only_copies_count_as_one_labelled_text(spark):
    common = [f"common{k}" for k in range(100)]
    texts = [[*common, *[f"own{k}x{j}" for j in range(40)]] for k in range(60)]
    copies = [[*t[:-1], "changed"] for t in texts[:10]] + texts[:5]
    rows = spark.createDataFrame([("good", " ".join(t)) for t in texts + copies] + [("bad", " ".join(texts[0]))], "label string, text string")
    left = word_evidence.distinct_texts(rows.select("label", word_evidence.word_hashes(F.col("text")).alias("words"))).collect()
    assert Counter(r.label for r in left)["bad"] == 1
    own = {word for r in left if r.label == "good" for word in r.words}
    assert len(own) >= 100 + 60 * 39 and 60 <= len(left) - 1 <= 62
