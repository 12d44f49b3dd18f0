"""Hard negatives for training embedding models.

For an anchor vector and one of its positives, a good negative has another label
and scores close to the positive, but safely below it.  Every anchor has to meet
every row for that, so meetings are made cheap: vectors are rotated and coded with
a few bits per dimension, each level of signs together with how far the vector
reaches along them.  Popcounts of two codes estimate the inner product, and what
the codes leave over bounds the error (Cauchy-Schwarz).  Only rows whose interval
still reaches the wanted range are scored with their exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.llm.tables import read_table, stored

POSITIVES, NEGATIVES = 5, 3
# Negatives score between these percentages of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 50, 95
# Signs are coded again for what the levels before left over; each level about halves it.
LEVELS = 4
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
SEED = 7
BLOCK = ("size int, ids array<bigint>, labels array<int>, vectors binary, codes binary, reach binary, "
         "positive_ids array<array<bigint>>, positive_scores array<array<bigint>>")
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0]


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of each rotated vector as ``[level, word, row]``, and ``reach``:
    per level the vector's length along its signs, then the length of the rest and of the vector."""
    rows, size = vectors.shape
    padded = -(-size // 64) * 64
    rest = np.pad(vectors.astype(float), ((0, 0), (0, padded - size))) @ rotation(padded)
    codes, reach, length = [], [], np.linalg.norm(rest, axis=1)
    for _ in range(LEVELS):
        positive = rest > 0
        codes.append(np.packbits(positive, axis=1).view("<u8").T)
        along = np.abs(rest).mean(axis=1)
        reach.append(along * padded**0.5)
        rest = rest - np.where(positive, along[:, None], -along[:, None])
    return np.stack(codes), np.stack([*reach, np.linalg.norm(rest, axis=1), length])


class Block:
    """Vectors of one size with their codes, as packed by :func:`blocks`."""

    def __init__(self, row, prefix: str = ""):
        def get(name: str):
            return getattr(row, prefix + name)

        self.size, self.ids, self.labels = get("size"), np.asarray(get("ids")), np.asarray(get("labels"))
        n = len(self.ids)
        self.vectors = np.frombuffer(get("vectors"), dtype="<i8").reshape(n, self.size)
        self.codes = np.frombuffer(get("codes"), dtype="<u8").reshape(LEVELS, -1, n)
        self.reach = np.frombuffer(get("reach"), dtype="<f8").reshape(LEVELS + 2, n)
        self.positive_ids, self.positive_scores = get("positive_ids"), get("positive_scores")

    def bounds(self, other: "Block", k: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of each row with row ``k`` of ``other``."""
        differ = np.bitwise_count(self.codes[None] ^ other.codes[:, None, :, k, None]).sum(axis=2, dtype=np.int32)
        agree = 1 - differ * (2 / (64 * self.codes.shape[1]))
        estimate = np.einsum("k,lr,klr->r", other.reach[:LEVELS, k], self.reach[:LEVELS], agree)
        rest, length = self.reach[LEVELS], self.reach[LEVELS + 1]
        own_rest, own_length = other.reach[LEVELS:, k]
        # <a, v> less the estimate is <a, rest of v> plus <rest of a, coded part of v>; the last term covers rounding.
        error = own_length * rest + own_rest * (length + rest) + 1e-9 * own_length * length + 1e-6
        return estimate - error, estimate + error


def blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Pack ``id``, ``label``, ``vector`` and the positives known so far into blocks of one vector size."""
    def pack(waiting: list) -> pd.DataFrame:
        vectors = np.array([r.vector for r in waiting], dtype="<i8")
        codes, reach = sign_codes(vectors)
        return pd.DataFrame({
            "size": [vectors.shape[1]], "ids": [[r.id for r in waiting]], "labels": [[r.label for r in waiting]],
            "vectors": [vectors.tobytes()], "codes": [codes.tobytes()], "reach": [reach.tobytes()],
            "positive_ids": [[r.positive_ids for r in waiting]], "positive_scores": [[r.positive_scores for r in waiting]]})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                same_size = waiting.setdefault(len(row.vector), [])
                same_size.append(row)
                if len(same_size) == block_rows:
                    yield pack(waiting.pop(len(row.vector)))
        yield from map(pack, waiting.values())

    return stored(rows.mapInPandas(packed, BLOCK), "vector-blocks")


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores, ties by smaller id; a row that came twice counts once."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1]))[:len(ids)]
    return ids[new][:n], scores[new][:n]


def _meet(rows: DataFrame, anchors: DataFrame, search: Callable, n: int) -> DataFrame:
    """Let every anchor block meet every row block and keep the ``n`` best rows per anchor and positive.

    Each task carries its best so far from block to block, so it passes on a few
    rows per anchor however many it meets.
    """
    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

        def found() -> pd.DataFrame:
            out = [(*key, int(i), int(s)) for key, pair in best.items() for i, s in zip(*pair)]
            best.clear()
            return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "id", "score"]).astype(
                {"positive_id": "Int64", "positive_score": "Int64"})

        for batch in batches:
            for pair in batch.itertuples(index=False):
                block, chunk = Block(pair), Block(pair, "anchor_")
                if block.size == chunk.size:
                    for k in range(len(chunk.ids)):
                        search(block, chunk, k, best)
                if len(best) > 1 << 20:
                    yield found()
        yield found()

    named = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])
    # Blocks of rows meet blocks of anchors: a stated set of queries against all rows.
    pairs = rows.crossJoin(named).mapInPandas(met, FOUND).distinct()
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n)


def _search_positives(block: Block, chunk: Block, k: int, best: dict) -> None:
    """The best rows with the anchor's label, itself left out."""
    key = (int(chunk.ids[k]), None, None)
    ids, scores = best.get(key, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    wanted = (block.labels == chunk.labels[k]) & (block.ids != chunk.ids[k])
    if len(scores) == POSITIVES:
        wanted &= block.bounds(chunk, k)[1] >= scores[-1]
    at = np.flatnonzero(wanted)
    if len(at):
        best[key] = _best(np.append(ids, block.ids[at]), np.append(scores, block.vectors[at] @ chunk.vectors[k]), POSITIVES)


def _search_negatives(block: Block, chunk: Block, k: int, best: dict) -> None:
    """For each positive the best rows of other labels inside its range of scores."""
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    ranges = []
    for positive, score in zip(chunk.positive_ids[k], chunk.positive_scores[k]):
        key = (int(chunk.ids[k]), int(positive), int(score))
        so_far = best.get(key, none)
        low, high = -(-LOW_PERCENT * int(score) // 100), HIGH_PERCENT * int(score) // 100
        if len(so_far[1]) == NEGATIVES:
            low = max(low, int(so_far[1][-1]))
        if low <= high:
            ranges.append((key, so_far, low, high))
    if not ranges:
        return
    lowest, highest = block.bounds(chunk, k)
    reached = np.zeros(len(block.ids), dtype=bool)
    for _, _, low, high in ranges:
        reached |= (highest >= low) & (lowest <= high)
    at = np.flatnonzero(reached & (block.labels != chunk.labels[k]))
    ids, scores = block.ids[at], block.vectors[at] @ chunk.vectors[k]
    for key, so_far, low, high in ranges:
        inside = (scores >= low) & (scores <= high)
        if inside.any():
            best[key] = _best(np.append(so_far[0], ids[inside]), np.append(so_far[1], scores[inside]), NEGATIVES)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole numbers.
    The positives of an anchor are the ``POSITIVES`` highest scoring other rows of
    its label; each gets its ``NEGATIVES`` highest scoring rows of other labels
    between ``LOW_PERCENT`` and ``HIGH_PERCENT`` of its own score.  Ties go to the
    smaller id, and a repeated row counts once.  Rows with a NULL take no part, and
    only vectors of one size are compared.  An anchor without positives or suitable
    negatives gives no row, nor does an empty table.
    """
    complete = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    unknown = F.array().cast("array<bigint>")
    rows = complete.select("id", "label", "vector", unknown.alias("positive_ids"), unknown.alias("positive_scores"))
    packed, anchors = blocks(rows, BLOCK_ROWS), rows.where(is_anchor)
    positives = _meet(packed, blocks(anchors, BLOCK_ANCHORS), _search_positives, POSITIVES)
    known = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("id", "score"))).alias("found"))
    ready = anchors.select("id", "label", "vector").join(known, "id").select(
        "id", "label", "vector", F.col("found.id").alias("positive_ids"), F.col("found.score").alias("positive_scores"))
    negatives = _meet(packed, blocks(ready, BLOCK_ANCHORS), _search_negatives, NEGATIVES)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for every fiftieth vector of ``embeddings``.

    Every seventh row takes the next label, so that neighbours of other labels
    exist.  Components are scaled by 256 and cut to whole numbers; a vector with a
    component that is missing or not finite takes no part.
    """
    rows = read_table(spark, folder, "embeddings")
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | F.abs(x).isin(float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(usable).select(
        F.col("vec_id").alias("id"), label.cast("int").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return mine(vectors, F.col("id") % 50 == 0)
