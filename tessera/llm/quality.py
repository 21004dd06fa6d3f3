"""Text quality by supervised subword embeddings.

A document is the mean of learned vectors of its words, word pairs and the
character n-grams inside words, all hashed into one table; a softmax layer on
that mean gives the class. Table and layer are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled documents.

At scoring time the layer is folded into the table: one number per bucket is
left, so a document costs one lookup per word and n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordhash import SPACES, mixed, text_groups, word_hashes

BUCKET_BITS = 14
#: Most labelled documents that the model learns from.
SAMPLE = 3000


def _features(data: np.ndarray, starts: np.ndarray):
    """Position and bucket of every word, word pair and 3- and 4-gram of bytes within a word.

    An n-gram may take in the white space on either side of its word, so
    beginnings and endings of words have n-grams of their own. A word after
    itself makes the same pair whatever the word.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    space = SPACES[data]
    flat = np.where(space, np.uint8(32), data).astype(np.uint64)
    at, words = word_hashes(data)
    yield at, (words >> shift).astype(np.int32)
    row = np.searchsorted(starts, at, side="right")
    inner = row[1:] == row[:-1]
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * np.uint64(3) + words[:-1])
    yield at[1:][inner], (mixed(pairs[inner]) >> shift).astype(np.int32)
    three = flat[:-2] | flat[1:-1] << np.uint64(8) | flat[2:] << np.uint64(16)
    at = np.flatnonzero(~space[1:-1])
    yield at, (mixed(three[at]) >> shift).astype(np.int32)
    if len(data) > 3:
        at = np.flatnonzero(~(space[1:-2] | space[2:-1]))
        yield at, (mixed(three[at] | flat[at + 3] << np.uint64(24)) >> shift).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of class 1 by bucket, averaged over a document's features, and an offset."""

    by_bucket: np.ndarray
    offset: float

    def scorer(self):
        """A column function: text to the probability of class 1."""
        by_bucket, offset = self.by_bucket, self.offset

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            out = []
            for _, data, starts in text_groups(texts):
                total, count = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
                for at, bucket in _features(data, starts):
                    edges = np.searchsorted(at, starts - 1)
                    sums = np.concatenate(([0.0], np.cumsum(by_bucket[bucket], dtype=np.float64)))
                    total += sums[edges[1:]] - sums[edges[:-1]]
                    count += np.diff(edges)
                out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + offset))))
            return pa.array(np.concatenate(out) if out else np.zeros(0))

        return quality_score


def _bucket_counts(texts: pa.Array) -> pa.Array:
    """Features a bucket of each text, as 32-bit floats that add up to 1."""
    out = []
    for _, data, starts in text_groups(texts):
        found = list(_features(data, starts))
        for i in range(len(starts) - 1):
            counts = np.zeros(1 << BUCKET_BITS)
            for at, bucket in found:
                a, b = np.searchsorted(at, (starts[i] - 1, starts[i + 1] - 1))
                counts += np.bincount(bucket[a:b], minlength=1 << BUCKET_BITS)
            seen = np.flatnonzero(counts)
            share = (counts[seen] / max(counts.sum(), 1)).astype("<f4")
            out.append(seen.astype("<i4").tobytes() + share.tobytes())
    return pa.array(out, pa.binary())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE) -> DataFrame:
    """Up to ``most`` labelled documents, by the hash of their identifier.

    Labels of one document that disagree, null labels and labels without a
    document are left out. The result's ``label`` takes the place of a column of
    that name in ``docs``.
    """
    agreed = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("__max"))
        .where(F.col("label") == F.col("__max"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "label")
    return docs.drop("label").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def train_quality(sample: DataFrame, text: str = "text", dim: int = 16, epochs: int = 12, steps: int = 1500, rate: float = 40.0, seed: int = 7) -> QualityModel:
    """Fit the embedding table and softmax layer on rows with ``text`` and ``label`` (0 or 1).

    It passes over the rows ``epochs`` times, or as often as ``steps`` batches need.
    With no rows of one of the classes every score is the share of class 1, or
    a half if there are no rows at all.
    """
    rows = sample.select("doc_id", "label", F.arrow_udf(_bucket_counts, "binary")(text).alias("counts")).toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    label = rows["label"].to_numpy().astype(int)[order]
    packed = rows["counts"].to_pylist()
    del rows
    docs = [(np.frombuffer(x, "<i4", len(x) // 8), np.frombuffer(x, "<f4", offset=len(x) // 2)) for x in (packed[i] for i in order)]
    if len(set(label.tolist())) < 2:
        share = float(label.mean()) if len(label) else 0.5
        return QualityModel(np.zeros(1 << BUCKET_BITS), float(np.log((share + 1e-3) / (1 - share + 1e-3))))

    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    batch = 64
    epochs = max(epochs, -(-steps * batch // len(docs)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(rng.permutation(len(docs)), -(-len(docs) // batch)):
            x = np.zeros((len(chosen), 1 << BUCKET_BITS), np.float32)
            for row, i in enumerate(chosen):
                x[row, docs[i][0]] = docs[i][1]
            mean = x @ table
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(chosen)), label[chosen]] -= 1
            p /= len(chosen)
            back = p @ layer.T
            layer -= step / 20 * (mean.T @ p)
            bias -= step / 20 * p.sum(0)
            table -= step * (x.T @ back)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Documents that score at least ``least``; all columns stay as they are."""
    return docs.where(model.scorer()(text) >= least)
