"""Align the tokens of two tokenizers over the same texts.

The decoded bytes of the tokens, one after the other, are the text itself, so their
lengths add up to the byte at which each token ends, also inside a character that
several tokens share.  Wherever a token of each side ends at the same byte, a group
ends, and the tokens of one group are linked.  How many documents link two token ids tells which ids stand for the same
piece of text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.llm.tables import read_table, stored

BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts are encoded together up to so many characters.
BATCH_CHARS = 1 << 20
# A group with more links than this is counted by its distinct ids.
WIDE_GROUP = 1 << 14
# A table of counts up to this many rows goes to all executors, a larger one is joined by shuffling.
MAX_BROADCAST_ROWS = 1 << 20


class Alignment(NamedTuple):
    """Token ids of both sides, the group of each token, and the byte at which each group ends.

    Bytes are counted in the text with a blank before it.
    """

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    ends: np.ndarray


def byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1
    characters mean themselves, the other bytes follow from U+0100 on in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(0x100 + k): b for k, b in enumerate(hidden)}}


class Aligner:
    """The two tokenizers, with the bytes of every token."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_path)
        alphabet = byte_alphabet()
        size = self.a.get_vocab_size()
        self.a_bytes = [bytes(alphabet.get(c, 0x3F) for c in self.a.id_to_token(i) or "") for i in range(size)]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))

    def align(self, texts: list[str]) -> Iterator[Alignment | None]:
        """The alignment of each text; None where a tokenizer does not keep every byte."""
        spaced = [f" {t}" for t in texts]
        ours = self.a.encode_batch_fast(spaced, add_special_tokens=False)  # no spans, which take long and are not read
        theirs = self.b.encode(texts, num_threads=1)
        for text, a, b_ids in zip(spaced, ours, theirs):
            a_ids, raw = a.ids, text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a_ids)) != raw or b"".join(map(self.b_bytes.__getitem__, b_ids)) != raw:
                yield None
                continue
            a_ids, b_ids = np.array(a_ids), np.array(b_ids)
            a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
            ended = np.zeros(len(raw) + 1, dtype=bool)
            ended[b_ends] = True
            ends = a_ends[ended[a_ends]]
            yield Alignment(a_ids, b_ids, np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends), ends)


@lru_cache(maxsize=2)
def load_aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    return Aligner(byte_level_path, pieces_path)


def _alignments(batch: pd.DataFrame, aligner: Aligner) -> Iterator[tuple[object, Alignment | None]]:
    """Each row of a batch with the alignment of its ``text``; None for NULL and empty texts."""
    waiting, size = [], 0

    def flush() -> Iterator:
        aligned = aligner.align([r.text for r in waiting if r.text])
        for r in waiting:
            yield r, next(aligned) if r.text else None

    for row in batch.itertuples(index=False):
        waiting.append(row)
        size += len(row.text or "")
        if size > BATCH_CHARS:
            yield from flush()
            waiting, size = [], 0
    yield from flush()


def align(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """``doc_id`` and ``groups`` of every document row: the byte ``end`` of each group and the ids ``a`` and ``b`` in it.

    NULL and empty texts, and texts that a tokenizer changes, have no groups.
    """
    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load_aligner(byte_level_path, pieces_path)
        for batch in batches:
            for row, found in _alignments(batch, aligner):
                groups = []
                if found:
                    cut_a, cut_b = (np.flatnonzero(np.diff(g)) + 1 for g in (found.group_a, found.group_b))
                    groups = [{"end": int(e), "a": a.tolist(), "b": b.tolist()} for e, a, b in
                              zip(found.ends, np.split(found.a, cut_a), np.split(found.b, cut_b))]
                yield pd.DataFrame({"doc_id": pd.Series([row.doc_id], dtype="Int64"), "groups": [groups]})

    return docs.select("doc_id", "text").mapInPandas(aligned, "doc_id bigint, groups array<struct<end:bigint,a:array<int>,b:array<int>>>")


@lru_cache(maxsize=2)
def _written_ids(size: int) -> list[str]:
    """Every id followed by ``,``, then every id followed by ``|``, then by ``;``."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def written_groups(found: Alignment) -> str:
    """The ids of each group as ``a1,a2|b1``, groups joined by ``;``."""
    place = np.concatenate((2 * found.group_a, 2 * found.group_b + 1))
    order = np.argsort(place, kind="stable")
    place, ids = place[order], np.concatenate((found.a, found.b))[order]
    size = 1 << max(16, int(ids.max()).bit_length())
    # The mark after an id: "," inside a side, "|" after the first side, ";" after the second.
    mark = np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2)
    return "".join(map(_written_ids(size).__getitem__, (mark * size + ids).tolist()))[:-1]


def links(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked id pairs, as ``a * 2**32 + b``, and how many links each has."""
    n = len(found.ends)
    a_in, b_in = np.bincount(found.group_a, minlength=n), np.bincount(found.group_b, minlength=n)
    wide = a_in * b_in > WIDE_GROUP
    a, group = found.a.astype(np.int64), found.group_a
    narrow = ~wide[group]
    a, group = a[narrow], group[narrow]
    partners = b_in[group]
    place = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    first = np.cumsum(b_in) - b_in
    pairs = [(np.repeat(a, partners) << 32) + found.b[np.repeat(first[group], partners) + place]]
    times = [np.ones(len(pairs[0]), dtype=np.int64)]
    for g in np.flatnonzero(wide):
        (a, a_times), (b, b_times) = (np.unique(ids[of == g], return_counts=True) for ids, of in ((found.a, found.group_a), (found.b, found.group_b)))
        pairs.append(((a.astype(np.int64) << 32)[:, None] + b).ravel())
        times.append(np.outer(a_times, b_times).ravel())
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(at, weights=np.concatenate(times), minlength=len(distinct)).astype(np.int64)


MEASURED = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def link_counts(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """How well the tokens of every document row agree with what the whole corpus links.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and
    links.  A pair's count is the number of rows that hold it linked; ``count_sum``
    adds it up over the links, and ``n_best`` counts the links whose pair is the
    most frequent of its first id, ties included.  ``groups_sha256`` is the digest of
    :func:`written_groups`.  Texts without an alignment have zeros and ''.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load_aligner(byte_level_path, pieces_path)
        none = np.zeros(0, dtype=np.int64)
        for batch in batches:
            rows = []
            for row, found in _alignments(batch, aligner):
                doc_id = None if pd.isna(row.doc_id) else int(row.doc_id)
                if found is None:
                    rows.append((row.row, doc_id, 0, 0, 0, 0, "", none, none))
                    continue
                pairs, times = links(found)
                digest = hashlib.sha256(written_groups(found).encode()).hexdigest()
                rows.append((row.row, doc_id, len(found.a), len(found.b), len(found.ends), int(times.sum()), digest, pairs, times))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURED.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = stored(numbered.mapInPandas(measured, MEASURED), "token-links")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(of_a)), "link-counts")
    known = F.broadcast(counts) if counts.count() <= MAX_BROADCAST_ROWS else counts
    linked = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = linked.join(known, "pair").groupBy(F.col("row").alias("of_row")).agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("best"), F.sum(F.col("times") * F.col("n")).alias("total"))
    zero = F.lit(0).cast("bigint")
    return rows.drop("pairs", "times").join(sums, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("best", zero).alias("n_best"),
        F.coalesce("total", zero).alias("count_sum"), "groups_sha256")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary of the folder in TOKENIZER_DIR over every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return link_counts(
        read_table(spark, folder, "documents"), os.path.join(vocabularies, BYTE_LEVEL_FILE), os.path.join(vocabularies, PIECES_FILE))
