"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams by rank. A document
gets the language whose profile its own ranking is closest to: the sum, over the
document's most frequent n-grams, of how far each is out of place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a language's profile and in a document's.
PROFILE, DOCUMENT = 600, 300
#: Documents a language that its profile is learned from.
SAMPLE = 2000
#: Parts in which a language's documents are ordered first.
PARTS = 64
UNKNOWN = "und"
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower case of each letter by code point; a space for all other characters."""
    table = np.full(0x110000, 32, np.uint64)
    for c in (*range(0xD800), *range(0xE000, 0x33500)):
        if (x := chr(c)).isalpha():
            low = x.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _top_ngrams(text: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's most frequent 1- to 3-grams of letters with their counts.

    An n-gram is its characters packed into 21 bits each. Ties go to the smaller
    value. Words are taken with one space on each side.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(text), _PIECE):  # n-grams across two pieces of a very long text count with the first
        piece = text[at : at + _PIECE + 2]
        c = _letters()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        c = np.concatenate((np.array([32], np.uint64), c, np.array([32], np.uint64)))
        c = c[(c != 32) | np.concatenate(([True], c[:-1] != 32))]
        letter, two = c != 32, c[:-1] << np.uint64(21) | c[1:]
        three = two[:-1] << np.uint64(21) | c[2:]
        grams = np.concatenate((c[letter], two[letter[:-1] | letter[1:]], three[letter[1:-1]]))
        found.append(np.unique(grams, return_counts=True))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams, counts = found[0]
    if len(found) > 1:
        grams, where = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([x[1] for x in found])).astype(np.int64)
    if len(grams) > most:
        least = np.partition(counts, -most)[-most]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    order = np.argsort(-counts, kind="stable")[:most]
    return grams[order], counts[order]


@dataclass(frozen=True)
class LanguageModel:
    """Ranked n-grams of each language."""

    profiles: dict[str, np.ndarray]

    def identifier(self):
        """A column function: text to (language, score).

        The score is one minus the distance over the largest possible one. A
        null text or one without a letter is ``und`` with score 0; so is any
        text if no language was learned. Equal distances go to the first
        language by name.
        """
        names = sorted(self.profiles)
        known = np.unique(np.concatenate([self.profiles[n] for n in names] or [np.zeros(0, np.uint64)]))
        ranks = np.full((len(known) + 1, len(names)), PROFILE, np.int64)
        for j, n in enumerate(names):
            ranks[np.searchsorted(known, self.profiles[n]), j] = np.arange(len(self.profiles[n]))
        missing = ranks == PROFILE

        @F.arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            langs, scores = [], []
            for text in texts.to_pylist():
                grams, _ = _top_ngrams(text or "", DOCUMENT)
                if not len(grams) or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, grams)
                at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
                away = np.abs(ranks[at] - np.arange(len(grams))[:, None])
                away[missing[at]] = PROFILE
                distance = away.sum(0)
                best = int(distance.argmin())
                langs.append(names[best])
                scores.append(float(1 - distance[best] / (PROFILE * len(grams))))
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return identify


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE) -> LanguageModel:
    """Profiles from up to ``per_language`` documents of each non-null language, by the hash of their identifier."""
    ids = docs.select("doc_id", F.col(lang).alias("__lang")).where("doc_id is not null and __lang is not null")
    chosen = ids.withColumn("__part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS)))
    for keys in (["__lang", "__part"], ["__lang"]):  # the first of each part, then of those the first of all
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("__place", place).where(F.col("__place") <= per_language)
    chosen = chosen.select("doc_id", "__lang")
    sample = docs.select("doc_id", F.col(text).alias("__text")).join(F.broadcast(chosen), "doc_id")

    def count(batches):
        for batch in batches:
            for name, value in zip(batch["__lang"].to_pylist(), batch["__text"].to_pylist(), strict=True):
                grams, counts = _top_ngrams(value or "", 1 << 40)
                names = pa.array([name] * len(grams), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        sample.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= PROFILE)
        .toPandas().sort_values(["lang", "rank"])
    )
    return LanguageModel({name: rows["gram"].to_numpy().astype(np.uint64) for name, rows in top.groupby("lang")})
