"""Near-duplicate vectors by NN-descent.

A first neighbour graph comes from sorting the vectors by the signs of random
projections and taking sort neighbours. Each round then compares the neighbours
of every vector with one another and keeps the closest for each. A vector whose
whole list is above the threshold is saturated and gets a list twice as long.
After the rounds an exact search for a sample of vectors measures recall, apart
for vectors in large groups and for all others. While either is low, sort
neighbours from new projections join the graph and another round follows.

Neighbours are searched with vectors in half precision, packed as bytes: a quarter
of the size in double precision, which decides about every link in the end.

Links at the threshold give groups. Vectors of one group are then compared in
blocks, which gives each its number of links without a table of pairs.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import stored

TABLES, SIGNS, NEXT = 20, 24, 3
#: First length of a neighbour list.
WIDTH = 8
ROUNDS, MORE_ROUNDS = 2, 10
#: Members from which a group is large; vectors in large groups, and others, that the audit searches exactly.
LARGE, AUDIT_LARGE, AUDIT_OTHERS = 32, 200, 1000
#: Recall below which rounds go on.
RECALL = 0.99
#: Centres whose neighbours one task compares at a time; vectors of a group compared at once.
CENTRES, BLOCK = 2048, 1024
#: A cosine in half precision is off by under twice 2**-11, so this finds all pairs at the threshold.
MARGIN = 0.001

_EDGE = "a long, b long, sim double"


def _matrix(column, dtype=np.float64) -> np.ndarray:
    """Packed vectors of one length as rows, at least in single precision."""
    rows = np.frombuffer(b"".join(column), dtype).reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype)
    return rows.astype(np.float32) if dtype == np.float16 else rows


def _by_length(column) -> list[np.ndarray]:
    """Positions of the packed vectors of each length."""
    return list(pd.Series(range(len(column))).groupby([len(x) for x in column]).apply(np.array))


def _pack_units(vectors: pa.Array) -> pa.Array:
    """Each vector at length 1 as bytes, in double and in half precision; null if it has no direction."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null components become NaN
    full = lengths > 0
    starts = (lengths.cumsum() - lengths)[full]
    largest, norm = np.zeros(len(vectors)), np.ones(len(vectors))
    with np.errstate(all="ignore"):
        if len(starts):
            largest[full] = np.maximum.reduceat(np.abs(flat), starts)
            flat = flat / largest.repeat(lengths)
            norm[full] = np.sqrt(np.add.reduceat(flat * flat, starts))
        flat = flat / norm.repeat(lengths) + 0.0  # -0.0 becomes 0.0
        ends = np.concatenate(([0], lengths.cumsum()))

        def as_bytes(dtype) -> pa.Array:
            buffers = [None, pa.py_buffer((ends * np.dtype(dtype).itemsize).astype(np.int32)), pa.py_buffer(flat.astype(dtype).tobytes())]
            return pa.Array.from_buffers(pa.binary(), len(vectors), buffers)

        lost = ~(np.isfinite(largest) & (largest > 0))
        return pa.StructArray.from_arrays([as_bytes(np.float64), as_bytes(np.float16)], ["vec", "half"], mask=pa.array(lost))


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vec, half): the vectors at length 1, packed in double and in half precision.

    Vectors that are null, empty or zero or hold a null or non-finite component
    are left out, as are rows without an identifier. The table is stored, so
    that the filter does not pack the vectors a second time.
    """
    packed = F.arrow_udf(_pack_units, "vec binary, half binary")(vector_col)
    named = vectors.select(F.col(id_col).alias("id"), packed.alias("packed"))
    return stored(named.select("id", "packed.*"), "near_vectors").where("id is not null and vec is not null")


def _first_graph(nodes: DataFrame, seed: int) -> DataFrame:
    """Links between vectors that lie side by side when sorted by projection signs."""

    def codes(batches):
        for batch in batches:
            ids, packed = batch["id"].to_numpy(), batch["half"]
            rows = packed.to_pylist()
            for at in _by_length(rows):
                m = _matrix([rows[i] for i in at], np.float16)
                size = m.shape[1]
                planes = np.random.default_rng([seed, size]).normal(size=(size, TABLES * SIGNS))
                bits = (m @ planes > 0).reshape(len(m), TABLES, SIGNS) @ (1 << np.arange(SIGNS)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.tile(np.arange(TABLES), len(m)) + TABLES * size), pa.array(bits.ravel().astype(np.int64)),
                        pa.array(ids[at].repeat(TABLES)), packed.take(pa.array(at.repeat(TABLES))),
                    ],
                    ["place", "code", "id", "half"],
                )

    def side_by_side(batches):
        for rows in batches:
            for _, table in rows.groupby("place"):
                ids, m = table["id"].to_numpy(), _matrix(table["half"], np.float16)
                for k in range(1, min(NEXT + 1, len(ids))):
                    yield pd.DataFrame({"a": ids[:-k], "b": ids[k:], "sim": np.einsum("ij,ij->i", m[:-k], m[k:]).astype(float)})

    coded = nodes.select("id", "half").mapInArrow(codes, "place long, code long, id long, half binary")
    return coded.repartitionByRange("place", "code", "id").sortWithinPartitions("place", "code", "id").mapInPandas(side_by_side, _EDGE)


def _closest(edges: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Each vector's closest neighbours, as many as its list is long."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "sim"))
    both = both.groupBy("a", "b").agg(F.max("sim").alias("sim"))
    width = F.lit(WIDTH)
    if widths is not None:
        both, width = both.join(widths, "a", "left"), F.coalesce("width", F.lit(WIDTH))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sim"), "b"))
    return both.withColumn("width", width).withColumn("place", place).where("place <= width").select("a", "b", "sim", "width")


def _descend(graph: DataFrame, nodes: DataFrame, count: int, threshold: float) -> DataFrame:
    """One round: compare the neighbours of every vector with one another."""
    lists = graph.groupBy("a").agg(F.min("sim").alias("worst"), F.count("*").alias("length"), F.max("width").alias("width"))
    widths = lists.select("a", F.when((F.col("worst") >= threshold) & (F.col("length") >= F.col("width")), 2 * F.col("width")).otherwise(F.col("width")).alias("width"))
    worst = lists.select(F.col("a").alias("id"), F.when(F.col("worst") >= threshold, -1.0).otherwise(F.col("worst")).alias("worst"))
    members = graph.select(F.col("a").alias("centre"), F.col("b").alias("id")).unionAll(graph.select(F.col("b").alias("centre"), F.col("a").alias("id"))).distinct()
    # A centre that very many lists name is compared in parts of about the usual size.
    named = members.groupBy("centre").agg(F.ceil(F.count("*") / (4 * WIDTH)).alias("parts"))
    members = (
        members.join(named, "centre").withColumn("part", F.pmod(F.xxhash64("id", "centre"), "parts"))
        .join(worst, "id").join(nodes.select("id", "half"), "id")
        .withColumn("task", F.pmod(F.xxhash64("centre", "part"), F.lit(max(1, ceil(count / CENTRES)))))
        .select("task", "centre", "part", "id", "worst", "half")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # All neighbours of a centre have its length.
        found = [pairs for at in _by_length(rows["half"]) for pairs in compare_equal_lengths(rows.iloc[at])]
        return pd.concat(found).drop_duplicates(["a", "b"]) if found else pd.DataFrame({"a": [], "b": [], "sim": []})

    def compare_equal_lengths(rows: pd.DataFrame):
        rows = rows.sort_values(["centre", "part", "id"])
        group = (rows["centre"].diff().ne(0) | rows["part"].diff().ne(0)).cumsum().to_numpy()
        ids, least, m = rows["id"].to_numpy(), rows["worst"].to_numpy(), _matrix(rows["half"], np.float16)
        for k in range(1, len(ids)):
            at = np.flatnonzero(group[k:] == group[:-k])
            if not len(at):
                break
            sim = np.einsum("ij,ij->i", m[at], m[at + k]).astype(float)
            better = sim > np.minimum(least[at], least[at + k])
            yield pd.DataFrame({"a": ids[at][better], "b": ids[at + k][better], "sim": sim[better]})

    new = members.groupBy("task").applyInPandas(compare, _EDGE)
    return _closest(graph.select("a", "b", "sim").unionAll(new), widths)


def _confirm(near: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine in double precision reaches the threshold."""
    a, b = (nodes.select(F.col("id").alias(x), F.col("vec").alias(f"vec_{x}")) for x in "ab")

    def linked(vec_a: pa.Array, vec_b: pa.Array) -> pa.Array:
        rows_a, rows_b = vec_a.to_pylist(), vec_b.to_pylist()
        near = np.zeros(len(rows_a), bool)
        for at in _by_length(rows_a):
            near[at] = np.einsum("ij,ij->i", _matrix([rows_a[i] for i in at]), _matrix([rows_b[i] for i in at])) >= threshold
        return pa.array(near)

    return near.join(a, "a").join(b, "b").where(F.arrow_udf(linked, "boolean")("vec_a", "vec_b")).select("a", "b")


def _recall(groups: DataFrame, nodes: DataFrame, threshold: float) -> tuple[float, float]:
    """Mean share of a vector's exact links that lead into its own group: in large groups, and elsewhere.

    Each sampled vector with links counts once, so a large group cannot hide
    lost pairs.
    """
    sizes = groups.groupBy("component").agg((F.count("*") >= LARGE).alias("large"))
    placed = nodes.select("id", "vec").join(groups.join(sizes, "component"), "id", "left").select(
        "id", "vec", F.coalesce("component", "id").alias("component"), F.coalesce("large", F.lit(False)).alias("large")
    )
    drawn = placed.orderBy(F.xxhash64("id"), "id")
    sample = drawn.where("large").limit(AUDIT_LARGE).unionAll(drawn.where("not large").limit(AUDIT_OTHERS)).toPandas()
    by_size = {size: (rows["id"].to_numpy(), rows["component"].to_numpy(), _matrix(rows["vec"])) for size, rows in sample.groupby(sample["vec"].map(len))}

    def search(batches):
        for rows in batches:
            for size, part in rows.groupby(rows["vec"].map(len)):
                if size in by_size:
                    ids, components, m = by_size[size]
                    # The margin leaves out pairs that rounding alone puts on one side or the other.
                    near = (_matrix(part["vec"]) @ m.T >= threshold + 1e-9) & (part["id"].to_numpy()[:, None] != ids)
                    found = near & (part["component"].to_numpy()[:, None] == components)
                    yield pd.DataFrame({"id": ids, "links": near.sum(0), "found": found.sum(0)})

    counts = placed.select("id", "vec", "component").mapInPandas(search, "id long, links long, found long")
    counts = counts.groupBy("id").agg(F.sum("links").alias("links"), F.sum("found").alias("found")).where("links > 0").toPandas()
    share = (counts["found"] / counts["links"]).groupby(counts["id"].isin(sample["id"][sample["large"]])).mean()
    return float(share.get(True, 1.0)), float(share.get(False, 1.0))


def _count_links(groups: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """(id, links): linked vectors of each grouped one, itself included, by comparing blocks within a group."""
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = groups.join(parts, "component").join(nodes, "id").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    # Each part meets every part of its group: once to be counted, once to count.
    counted = placed.withColumn("other", other).select("component", "part", "other", "id", "vec", "copies", F.lit(True).alias("counted"))
    counting = placed.withColumn("other", other).select("component", F.col("other").alias("part"), F.col("part").alias("other"), "id", "vec", "copies", F.lit(False).alias("counted"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        mine, theirs = rows[rows["counted"]], rows[~rows["counted"]]
        near = _matrix(mine["vec"]) @ _matrix(theirs["vec"]).T >= threshold if len(mine) and len(theirs) else np.zeros((len(mine), len(theirs)))
        near = near | (mine["id"].to_numpy()[:, None] == theirs["id"].to_numpy())
        return pd.DataFrame({"id": mine["id"], "links": near @ theirs["copies"].to_numpy()})

    pairs = counted.unionAll(counting).groupBy("component", "part", "other").applyInPandas(count, "id long, links long")
    return pairs.groupBy("id").agg(F.sum("links").alias("links"))


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95, seed: int = 11) -> DataFrame:
    """(id, n_links, component) for every row of ``vectors``.

    ``n_links`` counts the other vectors at the threshold that were found;
    ``component`` is the smallest identifier that links reach. Vectors that
    ``unit_vectors`` leaves out have no links and are their own group. Vectors
    of different length have no cosine and are never linked. Equal vectors are
    searched once and count as often as they occur. Repeated rows are separate
    vectors. Raises RuntimeError if the sampled recall stays below ``RECALL``.
    """
    units = unit_vectors(vectors, id_col, vector_col)
    nodes = stored(units.groupBy("vec", "half").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "near_vectors")
    count = nodes.count()
    graph = stored(_closest(_first_graph(nodes, seed)), "near_vectors")
    for turn in range(1, ROUNDS + MORE_ROUNDS + 1):
        if turn > ROUNDS:
            widths = graph.groupBy("a").agg(F.max("width").alias("width"))
            graph = stored(_closest(graph.select("a", "b", "sim").unionAll(_first_graph(nodes, seed + turn)), widths), "near_vectors")
        graph = stored(_descend(graph, nodes, count, threshold - MARGIN), "near_vectors")
        if turn >= ROUNDS:
            near = graph.where(F.col("sim") >= threshold - MARGIN)
            groups = stored(connected_components(_confirm(near, nodes, threshold), "near_vectors"), "near_vectors")
            recall = _recall(groups, nodes, threshold)
            if min(recall) >= RECALL:
                break
    else:
        raise RuntimeError(f"recall is {recall[0]:.3f} in large groups and {recall[1]:.3f} elsewhere, below {RECALL}")

    found = (
        nodes.join(groups, "id", "left").join(_count_links(groups, nodes, threshold), "id", "left")
        .select("vec", F.coalesce("component", "id").alias("component"), (F.coalesce("links", "copies") - 1).alias("n_links"))
    )
    named = units.drop("half").join(found, "vec").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return vectors.select(F.col(id_col).alias("id")).join(named, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
