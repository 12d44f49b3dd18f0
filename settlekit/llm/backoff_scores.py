"""Score documents with a stupid-backoff language model of the corpus itself.

Every word and word pair of the corpus is counted, however rare.  Chunks of
documents ask for the counts of their own words and pairs: the questions are dealt
by key hash, added up there, and the totals go back to the chunk that asked.
A document's own pairs are left out of the counts it is scored with, so copies of
a text support each other but no text supports itself.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.files import Upload, open_store
from settlekit.llm.tables import read_table, split_words, stored
from settlekit.sources.store import new_work_dir

BACKOFF = 0.4
# A chunk asks once for what its documents share, so a common pair costs a question per chunk, not per document.
CHUNK_WORDS = 1 << 19
# Keys that are added up together, on average; the number of buckets follows the corpus.
BUCKET_KEYS = 1 << 20
PAIR_MIX = np.int64(0x1E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers with bytes of equal weight side by side, so that compression finds the zeros."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


class Chunk(NamedTuple):
    """Some documents: ids (0 where ``unnamed``), lengths in words, distinct word hashes, and the texts as places in them."""

    doc_ids: np.ndarray
    unnamed: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def load(cls, folder: str, number: int) -> "Chunk":
        store, path = open_store(f"{folder}/chunk-{number}")
        with store.open_input_stream(path, compression=None) as f:
            with np.load(io.BytesIO(zstandard.decompress(f.read()))) as parts:
                return cls(*(parts[name] for name in cls._fields))


def write_chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents in chunks to ``folder``; return ``chunk`` and ``n_words`` of each.

    Later steps read a chunk where they need it, so its texts are never shuffled.
    """
    def write(rows: list) -> pd.DataFrame:
        words, tokens = np.unique(np.concatenate([r.hashes for r in rows]).astype(np.int64), return_inverse=True)
        chunk = Chunk(np.array([r.doc_id for r in rows]), np.array([r.unnamed for r in rows]),
                      np.array([len(r.hashes) for r in rows]), words, tokens.astype(np.int32))
        data = io.BytesIO()
        np.savez(data, **chunk._asdict())
        out = Upload(f"{folder}/chunk-{rows[0].row}", uuid.uuid4().hex)
        out.write(zstandard.compress(data.getvalue(), 3))
        out.finish()
        return pd.DataFrame({"chunk": [rows[0].row], "n_words": [len(tokens)]})

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                waiting.append(row)
                size += len(row.hashes) + 1
                if size >= CHUNK_WORDS:
                    yield write(waiting)
                    waiting, size = [], 0
        if waiting:
            yield write(waiting)

    hashes = F.transform(split_words(F.lower("text")), lambda w: F.xxhash64(w))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("doc_id"),
        F.col("doc_id").isNull().alias("unnamed"), hashes.alias("hashes")).mapInPandas(chunks, "chunk bigint, n_words bigint")


def _keys(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys of a chunk's words and pairs, how often each occurs, the place in them
    of every word and then of every pair, and where each pair begins.

    Keys are 64-bit hashes; two of a corpus meet about as rarely as random numbers do.
    """
    hashes = words[tokens]
    begins = np.ones(len(tokens), dtype=bool)
    begins[np.cumsum(lengths)[lengths > 0] - 1] = False
    first = np.flatnonzero(begins)
    pairs = hashes[first] * PAIR_MIX + hashes[first + 1]
    keys, places, uses = np.unique(np.concatenate([hashes, pairs]), return_inverse=True, return_counts=True)
    return keys, uses, places, first


def corpus_counts(chunks: DataFrame, folder: str, n_words: int) -> DataFrame:
    """``chunk``, ``bucket``, ``totals``: corpus counts of each chunk's keys; buckets in order give the order of the keys."""
    bits = max(1, (2 * n_words // BUCKET_KEYS).bit_length())

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["chunk"]:
                chunk = Chunk.load(folder, number)
                keys, uses, _, _ = _keys(chunk.words, chunk.tokens, chunk.lengths)
                if len(keys):
                    buckets, starts = np.unique(keys >> (64 - bits), return_index=True)
                    # Sorted keys travel as their first and the steps between them.
                    yield pd.DataFrame({
                        "chunk": number, "bucket": buckets, "keys": [packed(np.diff(k, prepend=0)) for k in np.split(keys, starts[1:])],
                        "uses": [packed(u) for u in np.split(uses, starts[1:])]})

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpacked(k)) for k in asked["keys"]]
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, weights=np.concatenate([unpacked(u) for u in asked["uses"]])).astype(np.int64)[places]
        return pd.DataFrame({"chunk": asked["chunk"], "bucket": asked["bucket"],
                             "totals": [packed(t) for t in np.split(totals, np.cumsum([len(k) for k in keys])[:-1])]})

    asked = chunks.select("chunk").mapInPandas(ask, "chunk bigint, bucket bigint, keys binary, uses binary")
    return asked.groupBy("bucket").applyInPandas(add_up, "chunk bigint, bucket bigint, totals binary")


def _repeats(values: np.ndarray) -> np.ndarray:
    """How often each value occurs, at each of its places."""
    _, places, times = np.unique(values, return_inverse=True, return_counts=True)
    return times[places]


def score(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (mean natural log score per word pair) of every document row.

    A pair scores the share of its first word's other occurrences that continue
    with the second; if no other text has the pair, ``BACKOFF`` times the second
    word's share of all words.  Texts of fewer than two words have a NULL score.
    """
    folder = new_work_dir(docs.sparkSession, "document-chunks")
    chunks = stored(write_chunks(docs, folder), "document-chunk-list")
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0

    def scored(counts: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk.load(folder, counts["chunk"].iloc[0])
        lengths = chunk.lengths
        _, _, places, first = _keys(chunk.words, chunk.tokens, lengths)
        totals = np.concatenate([np.zeros(0, dtype=np.int64), *map(unpacked, counts.sort_values("bucket")["totals"].dropna())])
        of = np.repeat(np.arange(len(lengths)), lengths)[first]
        pair, context, second = places[len(chunk.tokens):], places[first], places[first + 1]
        other = totals[pair] - _repeats(of * len(totals) + pair)
        context_uses = totals[context] - _repeats(of * len(totals) + context)
        share = np.where(other > 0, other / np.maximum(context_uses, 1), BACKOFF * totals[second] / max(n_words, 1))
        log_total = np.bincount(of, weights=np.log(share), minlength=len(lengths))
        return pd.DataFrame({
            "doc_id": pd.Series(chunk.doc_ids, dtype="Int64").mask(pd.Series(chunk.unnamed, dtype=bool)), "n_words": lengths,
            "log_score": np.where(lengths > 1, log_total / np.maximum(lengths - 1, 1), np.nan)})

    # A chunk without any word asks for nothing, but its documents are scored too.
    silent = chunks.where("n_words = 0").select("chunk", F.lit(0).cast("bigint").alias("bucket"), F.lit(None).cast("binary").alias("totals"))
    counts = corpus_counts(chunks, folder, n_words).union(silent)
    return counts.groupBy("chunk").applyInPandas(scored, "doc_id bigint, n_words bigint, log_score double")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how usual the word sequences of every document are in the corpus."""
    return score(read_table(spark, folder, "documents"))
