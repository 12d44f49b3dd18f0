"""Operators that compare rows with each other: token alignment, exact copies, hard negatives."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from settlekit.llm import exact_copies, hard_negatives, token_alignment
from tests.llm.conftest import prose

# Made-up texts: blanks, characters of several bytes, special tokens as plain text, and one very long word.
TEXTS = [(1, "The river, é 漢字 😀🏽  x\n\ny"), (2, None), (3, ""), (4, " "), (5, "<|endoftext|> <s> <0x41> <unk>"), (6, "a b\tc ▁d"),
         (7, prose(1)), (7, prose(1)), (None, prose(2)), (8, "ﬁ Å é"), (9, "ab" * 60_000), (10, "़" * 40)]


def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, token_alignment.BYTE_LEVEL_FILE), os.path.join(folder, token_alignment.PIECES_FILE)


def plain_groups(text, aligner):
    """Groups found by counting decoded bytes alone."""
    if not text:
        return []
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append((end, [i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
        start = end
    return groups


def test_token_groups_and_links_equal_a_plain_count(documents):
    paths = vocabularies()
    aligner = token_alignment.load_aligner(*paths)
    texts = [t for t in TEXTS if t[0] != 9]
    wanted = [(i, plain_groups(t, aligner)) for i, t in texts]
    assert sum(1 for _, g in wanted if g) >= 6
    found = [(r.doc_id, [(g.end, list(g.a), list(g.b)) for g in r.groups]) for r in token_alignment.align(documents(texts), *paths).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    held = [Counter((x, y) for _, a, b in groups for x in a for y in b) for _, groups in wanted]
    counts = Counter(pair for h in held for pair in h)
    most = {x: max(n for (a, _), n in counts.items() if a == x) for x, _ in counts}
    expected = Counter()
    for (i, groups), h in zip(wanted, held):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for _, a, b in groups)
        expected[i, sum(len(a) for _, a, _ in groups), len(groups), sum(h.values()), sum(n for p, n in h.items() if counts[p] == most[p[0]]),
                 sum(n * counts[p] for p, n in h.items()), hashlib.sha256(written.encode()).hexdigest() if groups else ""] += 1
    rows = token_alignment.link_counts(documents(texts), *paths).collect()
    assert Counter((r.doc_id, r.n_a, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows) == expected
    assert token_alignment.link_counts(documents(texts).limit(0), *paths).count() == 0


def test_token_ids_alone_are_enough_to_align(monkeypatch):
    aligner = token_alignment.Aligner(*vocabularies())
    pieces = aligner.b

    class OnlyIds:
        def encode(self, texts, num_threads):
            return pieces.encode(texts, num_threads=num_threads)

    monkeypatch.setattr(aligner, "b", OnlyIds())
    texts = ["漢字 é", "a river"]
    assert [found.ends.tolist() for found in aligner.align(texts)] == [[end for end, _, _ in plain_groups(t, token_alignment.load_aligner(*vocabularies()))] for t in texts]


def test_links_of_wide_groups_are_counted_by_distinct_ids(monkeypatch):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 200)
    found = token_alignment.Alignment(a, b, np.sort(rng.integers(0, 5, 300)), np.sort(rng.integers(0, 5, 200)), np.arange(5))
    plain = [x.tolist() for x in token_alignment.links(found)]
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 10)
    assert [x.tolist() for x in token_alignment.links(found)] == plain


def test_the_last_of_equal_texts_stays(documents):
    texts = [*TEXTS, (20, "THE RIVER, é 漢字 😀🏽  X\n\nY"), (21, "É"), (22, "é"), *[(k, "Same text") for k in range(100, 160)]]
    groups = {}
    for i, t in texts:
        groups.setdefault("".join(c.lower() if c < "\x80" else c for c in t or ""), []).append(i)
    expected = Counter((i, max((j for j in ids if j is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                       for t, ids in groups.items() for i in ids)
    docs = documents(texts)
    rows = exact_copies.copy_report(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert Counter(r.doc_id for r in rows if r.kept) == Counter(max((j for j in ids if j is not None), default=None) for ids in groups.values())
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies.copy_report(docs.limit(0)).count() == 0


def test_few_counters_find_every_frequent_digest(spark):
    values = [b"a"] * 500 + [b"b"] * 300 + [f"{k}".encode() for k in range(400)]
    rows = spark.createDataFrame([(bytearray(v), k, k) for k, v in enumerate(values)], "digest binary, doc_id bigint, row bigint").repartition(5)
    frequent = {bytes(r.digest) for r in exact_copies.frequent_digests(rows, 8).collect()}
    assert {b"a", b"b"} <= frequent and len(frequent) <= 8
    sizes = {bytes(r.digest): (r.group_size, r.keep_id) for r in exact_copies.resolve(rows, 8).collect()}
    assert sizes[b"a"] == (500, 499) and sizes[b"b"] == (300, 799) and sizes[b"7"] == (1, 807)


def plain_negatives(rows):
    """Each anchor against all rows, in full."""
    out = set()
    for anchor, label, vector in rows:
        if anchor % 5 == 0:
            scored = sorted(((-int(np.dot(vector, v)), i, other) for i, other, v in rows if len(v) == len(vector)))
            positives = [(-s, i) for s, i, other in scored if other == label and i != anchor][:hard_negatives.POSITIVES]
            for score, positive in positives:
                inside = [(-s, i) for s, i, other in scored if other != label and 50 * score <= -100 * s <= 95 * score]
                out |= {(anchor, positive, k + 1, i, score, s) for k, (s, i) in enumerate(inside[:hard_negatives.NEGATIVES])}
    return out


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 70))
    rows = [(k, int(rng.integers(0, 3)), np.floor(40 * (centres[k % 4] + rng.normal(size=70))).astype(int).tolist()) for k in range(200)]
    rows += [(200 + k, k % 3, rows[11][2]) for k in range(20)] + [(300 + k, k % 2, [k, 5, 9 - k]) for k in range(12)] + [(400, 0, [0] * 70)]
    odd = [rows[0], (None, 1, [1, 2]), (5000, None, [1] * 70), (5005, 1, None), (5010, 1, [1, None]), (5015, 1, [])]
    vectors = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<bigint>").withColumn("anchor_id", F.lit("clash"))
    found = hard_negatives.mine(vectors.repartition(3), F.col("id") % 5 == 0)
    got = [(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows) and len(got) > 100
    assert hard_negatives.mine(vectors.limit(0), F.col("id") % 5 == 0).count() == 0
