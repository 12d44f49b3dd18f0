"""Write a corpus as token ids in training order.

Documents are encoded, joined by an end-of-text id and cut into sequences of one
length.  A keyed Feistel permutation gives every sequence its slot in the global
order; no table of random numbers is kept and the order can be computed again
from the key.  Slots are stored in shards of fixed-size records, so a reader
finds any slot by multiplication and can resume anywhere.
"""

from __future__ import annotations

import base64
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.files import Upload, open_store
from settlekit.llm.tables import read_table, stored
from settlekit.sources.store import new_work_dir

SEQUENCE_TOKENS = 4096
SHARD_BYTES = 256 << 20
# A small corpus still gets this many shards, so that it is written and read in parallel.
MIN_SHARDS = 64
KEY = 0x5EED
ROUNDS = 4
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token spans a blank that follows a word, so long texts are encoded in parts cut there.
PART_CHARS = 100_000
COLUMNS = ["part", "position", "n_tokens", "doc_ids", "tokens"]
CUT = re.compile(r"(?<=\S)(?= \S)")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file; its size is the free end-of-text id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    ids: list[int] = []
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + PART_CHARS) if len(text) - start > PART_CHARS else None
        end = cut.start() if cut else len(text)
        ids += encoding.encode_ordinary(text[start:end])
        start = end
    return ids


def permute(index: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """The slot of each sequence number below ``total``; every slot is taken once.

    The permutation acts on the next even number of bits; a result outside the
    range is permuted again until it falls inside.
    """
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, walking = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while walking.any():
        x = out[walking]
        left, right = x >> half, x & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key + r * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[walking] = x = (left << half) | right
        walking[walking] = x >= total
    return out.astype(np.int64)


def sequences(docs: DataFrame, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the token stream of each partition into sequences: ``part``, ``position``, ``n_tokens``, ``doc_ids``, ``tokens``.

    ``tokens`` holds compressed little-endian ids.  Every document is followed by
    the end-of-text id; NULL and empty texts add nothing.  Only the last sequence
    of a partition may be short.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, pack = load_encoding(ranks_path), zstandard.ZstdCompressor(level=12)
        end, kind = encoding.n_vocab, id_type(encoding.n_vocab)
        part, position = TaskContext.get().partitionId(), 0
        ids, owners, at = [], [], 0  # tokens, (doc_id, first, last) places in them, and how many are written

        def take(n: int) -> tuple:
            nonlocal at, position
            inside = [d for d, first, last in owners if first < at + n and last >= at]
            row = (part, position, n, inside, pack.compress(np.array(ids[at:at + n], dtype=kind).tobytes()))
            at, position = at + n, position + 1
            return row

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if text:
                    first = len(ids)
                    ids += [*encode(encoding, text), end]
                    owners.append((None if pd.isna(doc_id) else int(doc_id), first, len(ids) - 1))
                    while len(ids) - at >= sequence_tokens:
                        rows.append(take(sequence_tokens))
                    if at:
                        owners = [(d, first - at, last - at) for d, first, last in owners if last >= at]
                        ids, at = ids[at:], 0
            yield pd.DataFrame(rows, columns=COLUMNS)
        if ids:
            yield pd.DataFrame([take(len(ids))], columns=COLUMNS)

    return docs.select("doc_id", "text").mapInPandas(
        cut, "part int, position bigint, n_tokens int, doc_ids array<bigint>, tokens binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary < 1 << 16 else "<u4"


def write_training_order(docs: DataFrame, folder: str, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS, key: int = KEY) -> DataFrame:
    """Write the shards and ``order.json`` to ``folder``; return where each sequence went.

    One row per sequence: ``slot``, ``shard``, ``byte_offset``, ``n_tokens`` and
    the ``doc_ids`` it holds text of.  An empty corpus gives no shards.
    """
    cuts = stored(sequences(docs, ranks_path, sequence_tokens), "token-sequences")
    firsts, total = {}, 0
    for row in cuts.groupBy("part").count().orderBy("part").collect():  # one row per task
        firsts[row["part"]], total = total, total + row["count"]
    end = load_encoding(ranks_path).n_vocab
    kind = id_type(end)
    stride = sequence_tokens * np.dtype(kind).itemsize
    shards = min(max(1, total), max(MIN_SHARDS, -(-total * stride // SHARD_BYTES)))
    per_shard = max(1, -(-total // shards))

    @F.pandas_udf("bigint")
    def slot(part: pd.Series, position: pd.Series) -> pd.Series:
        return pd.Series(permute((part.map(firsts) + position).to_numpy(), total, key))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, shard, out = zstandard.ZstdDecompressor(), None, None
        for batch in batches:
            for number, tokens in zip(batch["shard"], batch["tokens"]):
                if number != shard:
                    if out:
                        out.finish()
                    shard, out = number, Upload(shard_uri(folder, number), uuid.uuid4().hex)
                ids = unpack.decompress(tokens)
                out.write(ids + np.full((stride - len(ids)) // np.dtype(kind).itemsize, end, dtype=kind).tobytes())
            yield batch.assign(byte_offset=batch["slot"] % per_shard * stride).drop(columns="tokens")
        if out:
            out.finish()

    placed = cuts.withColumn("slot", slot("part", "position")).select(
        "slot", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"), "n_tokens", "doc_ids", "tokens")
    written = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot").mapInPandas(
        write, "slot bigint, shard int, byte_offset bigint, n_tokens int, doc_ids array<bigint>")
    index = stored(written, "token-index")
    order = Upload(f"{folder}/order.json", uuid.uuid4().hex)
    order.write(json.dumps({"sequences": total, "sequence_tokens": sequence_tokens, "id_type": kind,
                            "end_of_text": end, "per_shard": per_shard, "key": key}).encode())
    order.finish()
    return index


def shard_uri(folder: str, number: int) -> str:
    return f"{folder}/shard-{number:06d}.bin"


def read_sequences(folder: str, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
    """The sequences of slots ``start`` to ``stop`` in order, padded with the end-of-text id."""
    store, path = open_store(folder)
    with store.open_input_stream(f"{path}/order.json") as f:
        order = json.loads(f.read())
    kind, per_shard = np.dtype(order["id_type"]), order["per_shard"]
    stride, stop = order["sequence_tokens"] * kind.itemsize, min(order["sequences"], stop if stop is not None else order["sequences"])
    while start < stop:
        shard, skip = divmod(start, per_shard)
        count = min(per_shard - skip, stop - start)
        with store.open_input_file(shard_uri(path, shard)) as f:
            f.seek(skip * stride)
            for _ in range(count):
                yield np.frombuffer(f.read(stride), dtype=kind)
        start += count


def materialise(docs: DataFrame) -> DataFrame:
    """Write ``docs`` in training order to a new shared folder with the vocabulary in TOKENIZER_DIR."""
    folder = new_work_dir(docs.sparkSession, "training-order")
    return write_training_order(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def corpus_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Encode a whole corpus and write it to shards in a permuted training order."""
    return materialise(read_table(spark, folder, "documents"))
