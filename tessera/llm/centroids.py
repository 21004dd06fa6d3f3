"""K-means over integer vectors, with bounds that spare most distance computations.

Vectors are assigned to the nearest of ``k`` centroids and the centroids then move to
the mean of their vectors, for a fixed number of rounds. Everything is exact: vectors
and centroids are integers, means are rounded down, and ties go to the smaller number.

Centroids form groups of ``GROUP``. For each group a vector keeps its least distance
to the group's centroids, and the round in which that was measured. All earlier
centroids are kept too, so the bound is loosened by how far a centroid is from where
it was in that round. That is never more than the sum of its moves since then, as a
centroid that wanders back undoes its own drift. Only groups whose bound fails are
measured again.

A round is one pass without a shuffle of vectors: tasks read the last round's table,
write the next one with the bounds beside the vectors, and append their sums for each
centroid, which are all that is aggregated. Tables lie in the shared folder, so a lost
executor costs only its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import remove
from tessera.session import run_dir

#: Centroids that share one bound, and distances that are computed at once.
GROUP, AT_ONCE = 8, 1 << 21
#: Rounding of the bounds, which are stored in single precision, is far below this share.
SLACK = 1e-6
_STATE = (
    "id {id}, point binary, cluster int, distance long, own double, seen short, lower binary, since binary, sums array<long>"
)


def scaled_floor(vector: np.ndarray, scale: int) -> np.ndarray:
    """Components as the integers floor(scale * x)."""
    return np.floor(vector.astype(np.float64) * scale)


@dataclass
class _Bounds:
    """What a batch of vectors knows of its distances: number and distance of the nearest centroid,
    least distance to the others of each group, and the rounds in which these were measured."""

    cluster: np.ndarray
    own: np.ndarray
    seen: np.ndarray
    lower: np.ndarray
    since: np.ndarray

    @staticmethod
    def unknown(n: int, groups: int) -> _Bounds:
        zeros = np.zeros((n, groups))
        return _Bounds(np.zeros(n, np.int32), np.full(n, np.inf), np.zeros(n, np.int16), zeros.astype(np.float32), zeros.astype(np.int16))


@dataclass
class _History:
    """Centroids of every round so far, and how far each is now from where it was."""

    rounds: list[np.ndarray]
    moved: np.ndarray = field(init=False)
    moved_most: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        now = self.rounds[-1]
        self.moved = np.array([np.sqrt(((now - then) ** 2).sum(1)) for then in self.rounds])
        self.moved_most = np.maximum.reduceat(self.moved, np.arange(0, len(now), GROUP), axis=1)

    def nearest(self, x: np.ndarray, known: _Bounds) -> int:
        """Bring ``known`` up to this round's centroids; return the number of distances computed."""
        now, this, every = self.rounds[-1], len(self.rounds) - 1, np.arange(len(x))
        groups = known.lower.shape[1]
        upper = known.own + self.moved[known.seen, known.cluster]
        lower = known.lower * (1 - SLACK) - self.moved_most[known.since, np.arange(groups)] * (1 + SLACK)
        doubtful = np.flatnonzero(lower.min(1) <= upper * (1 + SLACK))
        if not len(doubtful):
            return 0
        # The distance to the own centroid may settle it.
        known.own[doubtful] = np.sqrt(((x[doubtful] - now[known.cluster[doubtful]]) ** 2).sum(1))
        known.seen[doubtful] = this
        measured = len(doubtful)
        fails = lower[doubtful] <= known.own[doubtful, None] * (1 + SLACK)
        rows, fails = doubtful[some := fails.any(1)], fails[some]
        fails[np.arange(len(rows)), known.cluster[rows] // GROUP] = True
        squares = np.full((len(rows), len(now)), np.inf)
        for g in range(groups):
            here, part = np.flatnonzero(fails[:, g]), slice(g * GROUP, (g + 1) * GROUP)
            near, some_x = now[part], x[rows[here]]
            squares[here, part] = (some_x**2).sum(1)[:, None] - 2 * some_x @ near.T + (near**2).sum(1)
            measured += squares[here, part].size
        best = squares.argmin(1)
        known.cluster[rows] = best
        known.own[rows] = np.sqrt(squares[every[: len(rows)], best])
        squares[every[: len(rows)], best] = np.inf
        least = np.sqrt(np.minimum.reduceat(squares, np.arange(0, len(now), GROUP), axis=1))
        known.lower[rows] = np.where(fails, least, known.lower[rows])
        known.since[rows] = np.where(fails, this, known.since[rows])
        return measured


def _rows(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _packed(values: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in values.astype(kind)], pa.binary())


def _assigning(history: _History, scale: int):
    """One round as a function over Arrow batches: assigned vectors, then this task's sums per centroid."""
    k, dims = history.rounds[-1].shape
    groups = -(-k // GROUP)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, 2 + dims), np.int64)  # vectors, squared distances, components
        for whole in batches:
            for at in range(0, len(whole), step := max(1, AT_ONCE // max(k, dims))):
                batch = whole.slice(at, step)
                if "vector" in batch.schema.names:
                    x = scaled_floor(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale)
                    if 4 * dims * max(1, np.abs(x).max(initial=0)) ** 2 >= 2**53:
                        raise ValueError("vectors are too large for exact distances at this scale")
                    known = _Bounds.unknown(len(x), groups)
                else:
                    x = _rows(batch["point"], "<i4", dims).astype(np.float64)
                    known = _Bounds(
                        *(batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "own", "seen")),
                        _rows(batch["lower"], "<f4", groups).copy(), _rows(batch["since"], "<i2", groups).copy(),
                    )
                history.nearest(x, known)
                distance = ((x - history.rounds[-1][known.cluster]) ** 2).sum(1).astype(np.int64)
                np.add.at(sums, known.cluster, np.column_stack((np.ones(len(x), np.int64), distance, x.astype(np.int64))))
                out = pa.record_batch({
                    "id": batch["id"], "point": _packed(x, "<i4"), "cluster": pa.array(known.cluster, pa.int32()),
                    "distance": pa.array(distance), "own": pa.array(known.own), "seen": pa.array(known.seen, pa.int16()),
                    "lower": _packed(known.lower, "<f4"), "since": _packed(known.since, "<i2"),
                    "sums": pa.nulls(len(x), pa.list_(pa.int64())),
                })
                yield out
        used = np.flatnonzero(sums[:, 0])
        if len(used):
            own = {"cluster": pa.array(used, pa.int32()), "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))}
            yield pa.record_batch([own.get(f.name, pa.nulls(len(used), f.type)) for f in out.schema], schema=out.schema)

    return assign


def usable(vector: Column | str, dims: int) -> Column:
    """True for vectors of ``dims`` components, none of which is null, infinite or not a number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dims) & finite, F.lit(False))


def cluster_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", k: int = 40, dims: int = 64, rounds: int = 5,
    scale: int = 256, seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Assign every usable vector to one of ``k`` centroids; also return the centroids.

    Vectors count as the integers floor(scale * x). The first centroids are the vectors
    whose identifiers have the smallest SHA-256 hashes, seeded. The result has the
    columns id, cluster, distance (squared, in scaled units) and cluster_inertia and
    inertia, which are that distance's sums. Vectors that are null, have another length
    or hold a null or non-finite component are left out. Repeated rows count each time.
    With fewer than ``k`` vectors there are fewer centroids, and with none no rows.
    A centroid that loses its vectors stays where it is. Other columns are ignored.
    """
    spark = rows.sparkSession
    kept = rows.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")).where(usable("vector", dims))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(hashed.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    id_type = kept.schema["id"].dataType.simpleString()
    result = "id {}, cluster int, distance long, cluster_inertia long, inertia long".format(id_type)
    if not first:
        return spark.createDataFrame([], result), np.zeros((0, dims), np.int64)
    centroids = [scaled_floor(np.array([r["vector"] for r in first], np.float64), scale)]
    table, folder = kept, None
    for last in [False] * rounds + [True]:
        path = run_dir(spark, "centroids")
        schema = _STATE.format(id=id_type)
        table.mapInArrow(_assigning(_History(centroids), scale), schema).write.parquet(path, compression="zstd")
        if folder:
            remove(spark, folder)
        folder, stored = path, spark.read.schema(schema).parquet(path)
        table = stored.where("sums is null").drop("sums", "distance")
        sums = stored.where("sums is not null").select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col"))
        total = np.zeros((len(first), 2 + dims), np.int64)  # as many rows as centroids, whatever the number of vectors
        for cluster, pos, value in sums.collect():
            total[cluster, pos] = value
        if not last:
            size = total[:, :1]
            centroids.append(np.where(size > 0, total[:, 2:] // np.maximum(size, 1), centroids[-1]).astype(np.float64))
    inertia = [(i, int(total[i, 1]), int(total[:, 1].sum())) for i in range(len(first))]
    sums = spark.createDataFrame(inertia, "cluster int, cluster_inertia long, inertia long")
    found = stored.where("sums is null").select("id", "cluster", "distance").join(F.broadcast(sums), "cluster")
    return found.select("id", "cluster", "distance", "cluster_inertia", "inertia"), centroids[-1].astype(np.int64)
