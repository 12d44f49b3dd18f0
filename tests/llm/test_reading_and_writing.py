"""Operators that read or write text: archives, pages, languages, scores and training files."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np

from settlekit.llm import backoff_scores, html_text, language_id, site_quality, training_order, warc
from settlekit.sources.store import new_work_dir
from tests.llm.conftest import prose

PAGE = "<p>" + "page " * 40


def test_archives_store_equal_payloads_once(spark):
    rows = [(4, "http://a/1", PAGE), (2, "http://a/2", PAGE), (9, None, PAGE), (5, "u\r\nWARC-Type: x", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", ""), (None, "u", "ü\r\n\r\nWARC/1.1" * 9000), (2, "http://a/2", PAGE)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = new_work_dir(spark, "archives")
    warc.write_archives(warc.archive_records(pages), folder)
    back = warc.read_archives(spark, folder)
    got = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_length) for r in back.collect())
    size = lambda t: len((t or "").encode())
    want = sorted((f"<urn:page:{'' if i is None else i}>", *(("revisit", "<urn:page:2>") if t == PAGE and i != 2 else ("response", "")), size(t)) for i, _, t in rows)
    assert got == want
    for r in back.where("record_type = 'response'").collect():
        assert r.payload_digest == "sha256:" + hashlib.sha256(r.payload).hexdigest() and len(r.payload) == r.payload_length
    chosen = warc.read_archives(spark, folder, with_payload=False).where("record_type = 'revisit' and target_uri = 'http://a/1'")
    assert [(r.record_id, r.payload) for r in chosen.collect()] == [("<urn:page:4>", None)]


def test_public_archives_are_read(spark, tmp_path):
    import gzip

    def record(kind, block, more=""):
        return f"WARC/1.0\r\nwarc-type:{kind}\r\nWARC-RECORD-ID: <urn:{kind}>\r\n{more}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    body = b"page " * 30_000
    packed = gzip.compress(body)
    chunked = b"%x\r\n" % len(packed) + packed + b"\r\n0\r\n\r\n"
    records = [record("warcinfo", b"software: none\r\n"), record("response", b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked),
               record("metadata", b"")]
    # As usual, each record is compressed on its own.
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc").write_bytes(b"".join(records))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted((r.record_type, r.payload or b"") for r in rows) == sorted(2 * [("warcinfo", b"software: none\r\n"), ("response", body), ("metadata", b"")])
    only = warc.read_archives(spark, str(tmp_path), with_payload=False).where("record_type = 'metadata'")
    assert [r.record_id for r in only.collect()] == 2 * ["<urn:metadata>"]


def test_filters_reach_the_archive_reader():
    from pyspark.sql.datasource import EqualTo, GreaterThan

    reader = warc.WarcReader("/nowhere", True)
    left = GreaterThan(("payload_length",), 5)
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), left])) == [left]
    assert reader.wanted == {"record_type": {"revisit"}}


def test_main_text_is_the_article():
    article = "<article><h1>A &amp; B</h1><p>First <b>bo</b>ld,\n  line<br>two<p>Sh.<div class='share-bar'>Share</div><p>&lt;End&gt;</article>"
    page = f"<html><head><title>T</title></head><nav><a href=x>Home</a></nav><script>'</p><article>'</script>{article}<div id=comments>Nice!</div><footer>me"
    assert html_text.main_text(page) == "A & B First bold, line two Sh. <End>"
    assert [html_text.main_text(t) for t in (None, "", "<nav>menu</nav>", "<p", "<!-- open")] == [""] * 5


def test_main_text_without_a_marked_article_lies_between_surge_and_dive():
    body = f"<h1>Head</h1><p>{'long ' * 60}</p><p>Short.</p><p>{'more ' * 50}</p>"
    page = f"<ul><li><a href=1>One</a><li><a href=2>Two</a></ul><div class=menu>x</div>{body}<div class=sidebar>{'side ' * 80}</div><p>Tiny</p>"
    assert html_text.main_text(page) == f"Head {('long ' * 60).strip()} Short. {('more ' * 50).strip()}"


def test_main_text_goes_on_after_an_advert():
    body = "".join(f"<p>{w * 60}</p>" for w in ("long ", "more "))
    page = f"<p>Opening.</p>{body}<div class='ad'>Buy!</div><p>Closing words.</p><div class=notice>!</div><p>End.</p><div id=comments>Nice</div><p>Tiny</p>"
    assert html_text.main_text(page) == " ".join(["Opening.", *("long " * 60).split(), *("more " * 60).split(), "Closing words. End."])
    assert html_text.main_text("<nav>menu</nav><p>A short page.</p>") == "A short page."


def test_a_name_alone_never_hides_the_text_of_a_page():
    body = f"<p>{'body ' * 90}</p><p>End.</p>"
    for wrapper in ("class='layout has-sidebar'", "class='post social-policy'", "id=notice-of-meeting"):
        assert html_text.main_text(f"<p>Top</p><div {wrapper}><ul class=menu><li>Home</ul>{body}</div>").endswith("body " * 90 + "End.")
    assert html_text.main_text(f"<svg/>{body}<svg><text>no</text></svg>") == "body " * 90 + "End."
    assert html_text.main_text(f"<p>Short text.</p><div class=comments>{body}</div>") == "Short text."


def test_main_text_beside_teaser_articles_is_kept():
    teasers = "<article><a href=1>Other news</a><p>In short.</p></article>" * 3
    assert html_text.main_text(f"{teasers}<div><p>{'body ' * 90}</p><p>End.</p></div>{teasers}") == "body " * 90 + "End."
    # Where articles hold the text, short ones count too.
    assert html_text.main_text(f"<article>{'post ' * 90}</article><article>Yes.</article>") == "post " * 90 + "Yes."


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": "tha ing ere ond wha sti".split(), "bb": "cio ñes que ado lla mie".split()}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(30))
    train = [(lang, text(lang)) for lang in parts for _ in range(40)] + [(None, "x"), ("aa", None), ("cc", "123")]
    languages = language_id.learn_languages(spark.createDataFrame(train, "lang string, text string"))
    assert list(languages) == ["aa", "bb"]
    test = [(lang, text(lang)) for lang in parts for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 !?")]
    found = language_id.identify(spark.createDataFrame(test, "want string, text string"), languages).collect()
    assert all(r.want == r.prediction.lang and 0 <= r.prediction.score <= 1 for r in found)
    assert language_id.identify(spark.createDataFrame([("a",)], "text string"), {}).first().prediction.lang == "und"


def test_backoff_scores_equal_the_formula(documents):
    docs = documents([(1, "a b a b"), (2, "A b c"), (3, "a"), (4, None), (2, "A b c")])
    rows = sorted(((r.doc_id, r.n_words, r.log_score) for r in backoff_scores.score(docs).collect()), key=str)
    # 11 words: a 5, b 4, c 2.  Pairs elsewhere: "a b" 2 of 3 for document 1; 3 of 4 for document 2, "b c" 1 of 3.
    one = (2 * math.log(2 / 3) + math.log(0.4 * 5 / 11)) / 3
    two = (math.log(3 / 4) + math.log(1 / 3)) / 2
    assert [r[:2] for r in rows] == [(1, 4), (2, 3), (2, 3), (3, 1), (4, 0)]
    assert np.allclose([r[2] for r in rows[:3]], [one, two, two]) and rows[3][2] is None and rows[4][2] is None
    assert backoff_scores.score(docs.limit(0)).count() == 0


def test_rare_words_are_counted_one_by_one(documents, monkeypatch):
    monkeypatch.setattr(backoff_scores, "BUCKET_KEYS", 16)
    # Made-up noise: words that no other text has, in a corpus where they are rarer than one in 65,536.
    noise = " ".join(f"q{k}" for k in range(50))
    docs = documents([(1, "the river " * 70_000), (2, noise), (3, "odd pair"), (None, "odd pair"), (5, "odd one")])
    scores = {r.doc_id: r.log_score for r in backoff_scores.score(docs).collect()}
    assert np.isclose(scores[2], math.log(0.4 / 140_056))
    assert np.isclose(scores[3], math.log(1 / 2)) and np.isclose(scores[None], scores[3])


def test_backoff_scores_equal_a_plain_model(documents, monkeypatch):
    monkeypatch.setattr(backoff_scores, "CHUNK_WORDS", 40)
    monkeypatch.setattr(backoff_scores, "BUCKET_KEYS", 16)
    rng = random.Random(12)
    texts = {k: [rng.choice("abcdefgh") for _ in range(rng.randrange(0, 30))] for k in range(40)}
    words = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in zip(t, t[1:]))
    expected = {}
    for k, t in texts.items():
        own, own_pairs = Counter(t[:-1]), Counter(zip(t, t[1:]))
        scores = [(pairs[p] - own_pairs[p]) / max(words[p[0]] - own[p[0]], 1) or 0.4 * words[p[1]] / sum(words.values()) for p in zip(t, t[1:])]
        expected[k] = np.mean(np.log(scores)) if scores else None
    rows = backoff_scores.score(documents([(k, " ".join(t)) for k, t in texts.items()]).repartition(3)).collect()
    assert len(rows) == 40
    assert all(r.log_score is None if expected[r.doc_id] is None else np.isclose(r.log_score, expected[r.doc_id]) for r in rows)


def test_sites_lend_their_quality_to_their_documents(spark, documents):
    text = lambda k, bad: prose(k) + (" vile" if bad else " kind")
    good = documents([(k, text(k, k % 10 == 0)) for k in range(200)], source="good")
    bad = documents([(k, text(k, k % 10 != 0)) for k in range(200, 400)], source="bad")
    silent = documents([(900, None)], source="good").union(documents([(901, None)], source="bad")).union(documents([(902, "")], lang=None, source=None))
    labels = spark.createDataFrame([(k, "toxic" if (k % 10 == 0) == (k < 200) else "clean") for k in range(400)], "doc_id bigint, label string")
    rows = {r.doc_id: r for r in site_quality.rate_documents(good.union(bad).union(silent), labels).collect()}
    assert len(rows) == 403 and all(rows[k].kept == ((k % 10 == 0) != (k < 200)) for k in range(400))
    assert rows[900].quality > rows[902].quality > rows[901].quality
    assert site_quality.rate_documents(good.limit(0), labels).count() == 0


def test_every_slot_is_taken_once():
    for total in (1, 2, 5, 64, 1000, 4097):
        assert sorted(training_order.permute(np.arange(total), total)) == list(range(total))


def test_training_files_hold_every_text(spark, documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS_FILE)
    texts = [(k, prose(k, 5 + k)) for k in range(60)] + [(60, None), (61, ""), (62, "<|endoftext|> ü\n\n  x"), (None, "wörd " * 50_000), (5, prose(5, 10))]
    folder = new_work_dir(spark, "order")
    index = training_order.write_training_order(documents(texts).repartition(3), folder, ranks, 64)
    rows = {r.slot: r for r in index.collect()}
    read = list(training_order.read_sequences(folder))
    total = len(read)
    assert sorted(rows) == list(range(total))
    slots = training_order.permute(np.arange(total), total)
    stream = np.concatenate([read[s][:rows[s].n_tokens] for s in slots]).tolist()
    encoding, found, start = training_order.load_encoding(ranks), [], 0
    for k, token in enumerate(stream):
        if token == encoding.n_vocab:
            found.append(encoding.decode(stream[start:k]))
            start = k + 1
    assert sorted(found) == sorted(t for _, t in texts if t)
    assert {d for r in rows.values() for d in r.doc_ids} == {i for i, t in texts if t}
    resumed = list(training_order.read_sequences(folder, total // 2))
    assert all((a == b).all() for a, b in zip(resumed, read[total // 2:])) and len(resumed) == total - total // 2
    assert training_order.write_training_order(documents(texts).limit(0), new_work_dir(spark, "order"), ranks, 64).count() == 0
