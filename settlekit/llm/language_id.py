"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter triple is the product of
its letters' vectors, each rotated by its place; a text is the sum of its triples,
and a language the sum of its texts.  A text belongs to the language whose vector
points most nearly in the same direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.tables import read_table

SIZE = 1024
# Letters are told apart by their code point modulo this number; 0 stands for what lies between words.
LETTERS = 1024
SEED = 7
# Learn from at most this many documents of each language.
MAX_PER_LANGUAGE = 2_000
KNOWN_TRIPLES = 1 << 14
UNKNOWN = "und"


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """The symbol of every code point (0 unless a letter), and the letters' vectors."""
    symbols = np.array([1 + c % (LETTERS - 1) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.int64)
    return symbols, np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, SIZE))


class Profiler:
    """Turns texts into vectors; remembers the vectors of triples it has met."""

    def __init__(self) -> None:
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((KNOWN_TRIPLES, SIZE), dtype=np.float32)

    def _places(self, triples: list[int]) -> list[int]:
        letters = _alphabet()[1]
        new = [t for t in triples if t not in self.rows]
        if len(self.rows) + len(new) > len(self.vectors):
            self.rows, new = {}, triples
        for t in new:
            a, b, c = t // LETTERS**2, t // LETTERS % LETTERS, t % LETTERS
            self.vectors[len(self.rows)] = np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c]
            self.rows[t] = len(self.rows)
        return [self.rows[t] for t in triples]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The sum of the text's letter triples, scaled to length 1; None without a letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
        symbols = np.concatenate(([0], _alphabet()[0][codes], [0]))
        symbols = symbols[np.concatenate(([True], (symbols[1:] != 0) | (symbols[:-1] != 0)))]
        if len(symbols) < 3:
            return None
        triples, counts = np.unique((symbols[:-2] * LETTERS + symbols[1:-1]) * LETTERS + symbols[2:], return_counts=True)
        total = np.zeros(SIZE, dtype=np.float32)
        for k in range(0, len(triples), KNOWN_TRIPLES):
            places = self._places(triples[k:k + KNOWN_TRIPLES].tolist())
            total += counts[k:k + KNOWN_TRIPLES].astype(np.float32) @ self.vectors[places]
        return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_languages(labelled: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """One unit vector per value of ``lang`` from rows of ``lang`` and ``text``.

    Languages with more texts than the bound are thinned by a hash of the text.
    NULL languages and texts without letters teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    share: Column = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, max_per_language / n)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * float(1 << 20))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, profiler = {}, Profiler()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                vector = profiler.profile(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pd.DataFrame({"lang": list(sums), "vector": [v.astype(float).tolist() for v in sums.values()]})

    parts = chosen.select("lang", "text").mapInPandas(bundle, "lang string, vector array<double>")
    totals = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    vectors = {lang: np.zeros(SIZE, dtype=np.float32) for lang in sorted(counts)}
    for row in totals.collect():  # SIZE numbers per language
        vectors[row["lang"]][row["at"]] = row["x"]
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if v.any()}


def identify(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """Add ``prediction`` (``lang``, ``score``) from column ``text`` alone.

    The score is the cosine to the language's vector, at least 0.  NULL texts,
    texts without a letter and an empty ``languages`` give 'und' and 0.  Ties go
    to the first language in alphabetical order.
    """
    names, matrix = list(languages), np.array(list(languages.values()), dtype=np.float32).reshape(len(languages), SIZE)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            out = []
            for text in texts:
                vector = profiler.profile(text)
                if vector is None or not names:
                    out.append((UNKNOWN, 0.0))
                else:
                    cosines = matrix @ vector
                    out.append((names[int(cosines.argmax())], min(1.0, max(0.0, float(cosines.max())))))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return docs.withColumn("prediction", predict("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages = learn_languages(docs.where(~held_out).select("lang", "text"))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), languages)
    return found.select("doc_id", "held_out", F.col("prediction.lang").alias("lang_pred"), F.col("prediction.score").alias("score"))
