"""Near-duplicate documents by SuperMinHash signatures.

Each word shingle of a document draws a random order of the signature's slots
and puts a value into each slot: its rank in that order plus a random fraction.
A slot keeps the smallest value it gets. As one shingle's ranks all differ,
slots are correlated and estimate similarity with less variance than independent
hashes. Ranks are taken level by level, and a document stops as soon as
every slot holds a value below the next rank.

Documents that agree in a band of slots belong to one family of candidates.
Within a family, full shingle sets are compared block by block, and each
comparison returns only links that join something new (union-find), so a family
of n documents gives under n links a block pair and never all pairs.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import stored
from tessera.llm.wordhash import lower_ascii, mixed, text_groups, word_hashes

#: Slots in a band.
ROWS = 5
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-6
#: Documents in a part of a family, and shingles in it on average; two parts are compared at once.
BLOCK, SHINGLES = 512, 4_000_000
_COLUMNS = 8192


def band_count(threshold: float) -> int:
    """Bands that leave a pair at the threshold apart with chance ``MISS`` at most."""
    return ceil(log(MISS) / log(1 - threshold**ROWS))


def shingle_sets(texts: pa.Array, words: int):
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case. A text with fewer words than a shingle has its whole sequence as
    its only one; a null text or one without words has none.
    """
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, starts in text_groups(texts):
        at, hashes = word_hashes(lower_ascii(data))
        edges = np.searchsorted(at, starts - 1)
        whole = sum((hashes[i : len(hashes) - words + 1 + i] * factors[i] for i in range(words)), np.uint64(0)) if len(hashes) >= words else hashes[:0]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(mixed(whole[a : b - words + 1]))
            elif b > a:
                yield mixed((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


def super_minhash(shingles: np.ndarray, slots: int) -> np.ndarray:
    """Signature of a non-empty set: per slot the smallest rank (upper 32 bits) and fraction."""
    best = np.full(slots, np.iinfo(np.uint64).max)
    state, order = shingles, None
    rows = np.arange(len(shingles))
    for rank in range(slots):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        slot = rank + ((state >> np.uint64(32)) % np.uint64(slots - rank)).astype(np.int64)
        if rank == 0:
            first = slot
        else:
            if order is None:  # few documents get here with many shingles
                order = np.tile(np.arange(slots, dtype=np.int16), (len(shingles), 1))
                order[rows, first], order[:, 0] = 0, first
            chosen = order[rows, slot].copy()
            order[rows, slot] = order[:, rank]
            slot = chosen.astype(np.int64)
        np.minimum.at(best, slot, np.uint64(rank << 32) | (state & np.uint64(0xFFFFFFFF)))
        if int(best.max()) >> 32 <= rank:
            break
    return best


def _sign(words: int, bands: int):
    slots = bands * ROWS
    factors = mixed(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)

    def sign(texts: pa.Array) -> pa.Array:
        count, sets, keys = [], [], []
        for shingles in shingle_sets(texts, words):
            count.append(len(shingles))
            if not len(shingles):
                sets.append(None)
                keys.append(None)
                continue
            a, b = shingles.sum(), mixed(shingles * np.uint64(3) + np.uint64(len(shingles))).sum()
            sets.append(a.tobytes() + b.tobytes())
            band = (super_minhash(shingles, slots).reshape(bands, ROWS) * factors).sum(1)
            keys.append(mixed(band + np.arange(bands, dtype=np.uint64)).astype(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(count, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n_shingles", "set", "bands"],
        )

    return F.arrow_udf(sign, "n_shingles long, set binary, bands array<long>")


def _joining_links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join the sets' components, among all pairs at the threshold."""
    n, size = len(sets), np.array([len(s) for s in sets])
    owner, (_, column, shared) = np.repeat(np.arange(n), size), np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = shared[column] > 1
    owner, column = owner[keep], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (at, at + _COLUMNS))
        present = np.zeros((n, min(_COLUMNS, int(column[-1]) + 1 - at)), np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        common += present @ present.T
    percent = round(threshold * 100)
    near = 100 * common.astype(np.int64) >= percent * (size[:, None] + size - common.astype(np.int64))
    links, left = [], np.ones(n, bool)
    for root in range(n):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            i = queue.pop()
            new = np.flatnonzero(near[i] & left)
            left[new] = False
            links += [(i, int(j)) for j in new]
            queue += new.tolist()
    return links


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(id, n_shingles, component): every row of ``docs`` with its group's smallest identifier.

    Two documents are linked if their shingle sets' intersection is at least
    ``threshold`` (in whole hundredths) of their union; a group is what links
    connect. Documents without words are linked with nothing. Rows that share an
    identifier count as one document with several texts; a row without one is
    in no group and has a null component.
    """
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(ids.withColumn("s", _sign(words, band_count(threshold))("text")).select("id", "s.*"), "near_copies")
    known = signed.where("id is not null")

    # Documents with the same set are one class, named by its smallest identifier.
    classes = stored(
        known.where("set is not null").groupBy("set").agg(F.min(F.struct("id", "bands", "n_shingles")).alias("first"), F.count("*").alias("rows"))
        .select("set", "first.*", "rows"),
        "near_copies",
    )
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    candidates = banded.join(shared, "band").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    families = connected_components(stored(candidates.distinct(), "near_copies"), "near_copies", named=False)

    links = _compare_families(families, classes, ids, words, threshold)
    copies = known.join(classes.where("rows > 1").select("set", F.col("id").alias("b")), "set").select(F.col("id").alias("a"), "b")
    components = connected_components(links.unionAll(copies.where("a != b")), "near_copies")
    return signed.select("id", "n_shingles").join(components, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def _compare_families(families: DataFrame, classes: DataFrame, ids: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links within each family that together join all documents that belong together."""
    # Families of long texts have more parts, so that a task holds a bounded number of shingles.
    lengths = families.join(classes.select("id", "n_shingles"), "id")
    parts = lengths.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / SHINGLES)).alias("parts"))
    placed = families.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    # A family of one part is one block; otherwise each pair of parts is.
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    get_set = F.arrow_udf(lambda texts: pa.array([s.astype(np.int64) for s in shingle_sets(texts, words)], pa.list_(pa.int64())), "array<long>")
    sets = ids.join(placed.select("id", "component", "part", "parts"), "id").withColumn("shingles", get_set("text")).drop("text")
    blocks = (
        sets.withColumn("other", other)
        .where("parts = 1 or part != other")
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .select("component", "low", "high", "id", "shingles")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows["id"].to_numpy()
        found = _joining_links([np.asarray(s, np.int64) for s in rows["shingles"]], threshold)
        return pd.DataFrame({"a": [names[i] for i, _ in found], "b": [names[j] for _, j in found]}, dtype="int64")

    return stored(blocks.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long").where("a != b"), "near_copies")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Of each group of near copies, only the document with the smallest identifier; all columns stay."""
    groups = near_copy_groups(docs, id_col, text_col, words, threshold)
    dropped = groups.where("id != component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
