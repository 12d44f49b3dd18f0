"""Find benchmark passages in documents with Aho-Corasick automata.

Benchmark texts are cut into windows of consecutive words.  All windows go into
one automaton, which every task builds from the same small broadcast and runs
once over each normalised text; matches are mapped back to the original text.
A large benchmark is split into parts with an automaton each, and what they find
in a document is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.tables import free_name, read_table, stored

WINDOW_WORDS = 10
# About so many bytes of benchmark texts are broadcast and searched for at once.  In each
# worker their windows and automaton take nearly 500 times as much memory.
PART_BYTES = 1 << 19

# Bytes of words: digits, letters (A-Z lower-cased) and everything beyond ASCII; the rest separates.
WORD_BYTES = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

SCAN_TYPE = "n_words bigint, n_hit bigint, item_ids array<bigint>, spans array<struct<start:int,end:int>>"
# Spans of one part, with the numbers of their first word and of the word after the last.
PART_TYPE = SCAN_TYPE.replace("end:int", "end:int,first:int,after:int")


class WindowScanner:
    """Matches the windows of benchmark items in texts.

    Texts are searched as bytes with single blanks between words, so a window
    with a blank at both ends only matches whole words.  The automaton is built
    at its first use in each worker and never sent over the network.
    """

    def __init__(self, items: list[tuple[int | None, bytes | None]], window_words: int = WINDOW_WORDS):
        windows: dict[bytes, tuple[int, set]] = {}
        for item_id, text in items:
            words = (text or b"").translate(WORD_BYTES).split()
            size = min(window_words, len(words))
            for k in range(len(words) - size + 1 if words else 0):
                windows.setdefault(b" ".join(words[k:k + size]), (size, set()))[1].add(item_id)
        self.windows = windows
        self._automaton = None

    def __getstate__(self):
        return {"windows": self.windows, "_automaton": None}

    def _built(self):
        if self._automaton is None:
            automaton = ahocorasick.Automaton()
            for window, found in self.windows.items():
                automaton.add_word(f" {window.decode('latin-1')} ", found)
            if self.windows:
                automaton.make_automaton()
            self._automaton = automaton
        return self._automaton

    def scan(self, text: bytes | None) -> tuple[int, int, list[int], list[tuple[int, int, int, int]]]:
        """Words, words hit, ids of the items found, and hit spans as character offsets of ``text`` and as word numbers."""
        spaced = (text or b"").translate(WORD_BYTES)
        words = spaced.split()
        automaton = self._built()
        if not self.windows or not words:
            return len(words), 0, [], []
        line = f" {b' '.join(words).decode('latin-1')} "
        matches = [(end, size, ids) for end, (size, ids) in automaton.iter(line)]
        if not matches:
            return len(words), 0, [], []
        blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        after = np.searchsorted(blanks, [m[0] for m in matches])
        np.add.at(steps, after - [m[1] for m in matches], 1)
        np.add.at(steps, after, -1)
        hit = np.cumsum(steps[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
        return len(words), int(hit.sum()), sorted(set().union(*[m[2] for m in matches]) - {None}), self._offsets(text, spaced, edges)

    @staticmethod
    def _offsets(text: bytes, spaced: bytes, edges: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Character offsets and word numbers of runs of words given as first word, word after the last, first word, ..."""
        in_word = np.concatenate(([0], np.frombuffer(spaced, dtype=np.uint8) != 32, [0])).astype(np.int8)
        turns = np.diff(in_word)
        starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        # UTF-8 continuation bytes start no character.
        chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
        return [(int(chars[starts[a]]), int(chars[ends[b - 1]]), int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]


def benchmark_parts(benchmark: DataFrame) -> int:
    """In how many parts of about ``PART_BYTES`` the benchmark is searched for."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-size // PART_BYTES))


def benchmark_scanners(benchmark: DataFrame, parts: int, window_words: int = WINDOW_WORDS) -> Iterator[WindowScanner]:
    """One scanner for each part of the items, built when it is asked for."""
    for part in range(parts):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = chosen.select("item_id", F.col("text").cast("binary").alias("text")).collect()
        yield WindowScanner([(r.item_id, None if r.text is None else bytes(r.text)) for r in items], window_words)


def _scan(spark: SparkSession, scanner: WindowScanner, kind: str) -> Column:
    """What one scanner finds in column ``text``, as ``SCAN_TYPE`` or ``PART_TYPE``."""
    known, fields = spark.sparkContext.broadcast(scanner), 2 if kind == SCAN_TYPE else 4

    @F.pandas_udf(kind)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [known.value.scan(t) for t in texts]
        return pd.DataFrame([(*f[:3], [s[:fields] for s in f[3]]) for f in found], columns=["n_words", "n_hit", "item_ids", "spans"])

    return scan(F.col("text").cast("binary"))


def _joined(spans: list) -> list[list[int]]:
    """Spans of several parts as [first, after, start, end]; those that overlap or touch are one."""
    runs: list[list[int]] = []
    for first, after, start, end in sorted((s["first"], s["after"], s["start"], s["end"]) for s in spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1], runs[-1][3] = max(after, runs[-1][1]), max(end, runs[-1][3])
        else:
            runs.append([first, after, start, end])
    return runs


def _hits_by_parts(docs: DataFrame, scanners: Iterator[WindowScanner], name: str) -> DataFrame:
    """Scan stored documents with one scanner after the other and merge what they find."""
    @F.pandas_udf(SCAN_TYPE)
    def merged(n_words: pd.Series, item_ids: pd.Series, spans: pd.Series) -> pd.DataFrame:
        runs = [_joined(s) for s in spans]
        return pd.DataFrame({"n_words": n_words, "n_hit": [sum(r[1] - r[0] for r in found) for found in runs],
                             "item_ids": item_ids, "spans": [[tuple(r[2:]) for r in found] for found in runs]})

    row, of, hits = (free_name(docs, n) for n in ("_row", "_of_row", "_merged"))
    whole = stored(docs.withColumn(row, F.monotonically_increasing_id()), "scanned-documents")
    parts = None
    for scanner in scanners:
        found = whole.select(F.col(row).alias("row"), _scan(docs.sparkSession, scanner, PART_TYPE).alias("found")).select("row", "found.*")
        # The first part keeps every document with its number of words, the others only add hits.
        found = stored(found if parts is None else found.where("n_hit > 0"), "benchmark-hits")
        parts = found if parts is None else parts.union(found)
    together = parts.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.flatten(F.collect_list("spans")).alias("spans"))
    together = together.select(F.col("row").alias(of), merged("n_words", "item_ids", "spans").alias(hits))
    return whole.join(together, F.col(row) == F.col(of)).withColumn(name, F.col(hits)).drop(row, of, hits)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, name: str = "hits") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    A document word is hit if it lies inside any occurrence of a window of
    ``window_words`` item words; a shorter item is one window.  ``spans`` are
    [start, end) character offsets of the original text.  NULL and wordless texts
    have no hits, items without words match nothing, and an item without an id
    hits words but is not listed.
    """
    n_parts = benchmark_parts(benchmark)
    scanners = benchmark_scanners(benchmark, n_parts, window_words)
    if n_parts > 1:
        return _hits_by_parts(docs, scanners, name)
    return docs.withColumn(name, _scan(docs.sparkSession, next(scanners), SCAN_TYPE))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    hits = free_name(docs, "_hits")
    return benchmark_hits(docs, benchmark, window_words, hits).where(F.col(hits)["n_hit"] == 0).drop(hits)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report for every document which benchmark items it repeats and how much of it they cover."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform(F.col("hits.item_ids"), lambda i: i.cast("string")))
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"), "hits.spans")
