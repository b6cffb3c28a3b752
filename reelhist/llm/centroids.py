"""Centroid clustering of vectors in whole numbers, with distance bounds that skip most comparisons.

Each vector remembers its nearest and second-nearest centroid and bounds on both distances.
When the bounds cannot prove that nothing changed, the search starts from the closer of the
two and visits its neighbouring centroids in order of distance, within a ball that shrinks
with every closer one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import prepare, stage

# Components from here on could overflow a squared distance.
_LIMIT = 1 << 27
# Relative room for rounding in bounds; what it leaves open is settled in integers.
_ROOM = 1e-9


@dataclass
class Assignment:
    """For each vector: nearest centroid, second-nearest, and bounds on its distance to the first and to all others."""

    own: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, count: int) -> Assignment:
        return cls(np.zeros(count, np.int32), np.zeros(count, np.int32), np.full(count, np.inf), np.zeros(count))


def squared(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    gap = x - centroid
    return np.einsum("nd,nd->n", gap, gap)


def reassign(x: np.ndarray, centroids: np.ndarray, old: Assignment) -> Assignment:
    """Each vector's nearest centroid, ties to the smaller number, given valid bounds in ``old``."""
    k = len(centroids)
    own, second, upper, lower = old.own.copy(), old.second.copy(), old.upper.copy(), old.lower.copy()
    between = np.sqrt(np.stack([squared(centroids, c) for c in centroids]).astype(np.float64))
    order = np.argsort(between, axis=1, kind="stable")
    half_gap = np.where(np.eye(k, dtype=bool), np.inf, between).min(axis=1) / 2

    todo = np.flatnonzero(upper * (1 + _ROOM) >= np.maximum(lower, half_gap[own]))
    nearest = squared(x[todo], centroids[own[todo]])
    upper[todo] = np.sqrt(nearest)
    open_ = upper[todo] * (1 + _ROOM) >= np.maximum(lower[todo], half_gap[own[todo]])
    todo, nearest = todo[open_], nearest[open_]

    other = squared(x[todo], centroids[second[todo]])
    swap = other < nearest
    start = np.where(swap, second[todo], own[todo])
    rival = np.where(swap, own[todo], second[todo])
    nearest, other = np.minimum(nearest, other), np.maximum(nearest, other)
    other[start == rival] = np.iinfo(np.int64).max
    best = start.copy()
    runner = rival.copy()
    swap = (other == nearest) & (runner < best)
    best[swap], runner[swap] = runner[swap], best[swap]
    for c in np.unique(start):
        rows = np.flatnonzero(start == c)
        from_start = np.sqrt(nearest[rows].astype(np.float64))
        for j in order[c]:
            inside = between[c, j] <= (from_start + np.sqrt(other[rows].astype(np.float64))) * (1 + _ROOM)
            rows, from_start = rows[inside], from_start[inside]
            if not len(rows):
                break
            ask = rows[(j != c) & (rival[rows] != j)]
            d = squared(x[todo[ask]], centroids[j])
            first = (d < nearest[ask]) | ((d == nearest[ask]) & (j < best[ask]))
            then = ~first & (d < other[ask])
            won, placed = ask[first], ask[then]
            other[won], runner[won] = nearest[won], best[won]
            nearest[won], best[won] = d[first], j
            other[placed], runner[placed] = d[then], j
    own[todo], second[todo] = best, runner
    upper[todo], lower[todo] = np.sqrt(nearest), np.sqrt(other.astype(np.float64))
    return Assignment(own, second, upper, lower)


def moved(old: Assignment, before: np.ndarray, after: np.ndarray) -> Assignment:
    """Bounds that still hold once the centroids have moved."""
    step = np.array([np.sqrt(float(squared(a[None], b)[0])) for a, b in zip(before, after)]) * (1 + _ROOM)
    most = np.argmax(step)
    others = np.where(np.arange(len(step)) == most, np.delete(step, most).max(initial=0.0), step[most])
    return Assignment(old.own, old.second, old.upper * (1 + _ROOM) + step[old.own],
                      np.maximum(old.lower * (1 - _ROOM) - others[old.own], 0.0))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (``vec_id, embedding``) around ``k`` centroids.

    Components become whole numbers, ``floor(scale * x)``, and all results are exact.  The first centroids are
    the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``.  Each round assigns every vector to
    its nearest centroid and moves each centroid to the floored mean of its vectors; one without vectors stays.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per vector, with squared
    distances.  Vectors that are null, of another length, or hold a null, a non-finite number or one
    that reaches 2^27 once scaled, are left out.  Rows that share an id or a vector are one vector each.  Rows
    without an id come last in the choice of first centroids.  With fewer than ``k`` vectors, each starts one.
    """
    spark = prepare(vectors.sparkSession)
    usable = ((F.size("embedding") == dimensions)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < _LIMIT / scale)))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("embedding").flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
            yield _batch(batch.column("vec_id"), np.floor(scale * x).astype(np.int32), Assignment.unknown(len(x)))

    state = "vec_id long, v binary, own int, second int, upper double, lower double"
    placed = stage(vectors.select(F.col("vec_id").cast("long"), "embedding").filter(usable).mapInArrow(scaled, state), "scaled-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = placed.select("v", digest.alias("digest")).orderBy(F.asc_nulls_last("digest"), "v").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.stack([np.frombuffer(r.v, np.int32) for r in first]).astype(np.int64)

    before = centroids
    for number in range(rounds + 1):
        placed = stage(placed.mapInArrow(_assigner(before, centroids), state), "assigned-vectors")
        if number < rounds:
            before, centroids = centroids, _means(placed, centroids)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("own").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("own"),
                                              pa.array(squared(_matrix(batch), centroids[own]))],
                                             names=["vec_id", "cluster", "distance"])

    result = placed.mapInArrow(distances, "vec_id long, cluster int, distance long")
    # One row per centroid, so the sizes of these tables are set by ``k``.
    sums = {r.cluster: r.total for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, total in sums.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (result.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("v").to_pylist()), np.int32).reshape(batch.num_rows, -1).astype(np.int64)


def _batch(ids: pa.Array, x: np.ndarray, found: Assignment) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array([r.tobytes() for r in x], pa.binary()), pa.array(found.own), pa.array(found.second),
                                       pa.array(found.upper), pa.array(found.lower)],
                                      names=["vec_id", "v", "own", "second", "upper", "lower"])


def _assigner(before: np.ndarray, centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                old = Assignment(*(batch.column(c).to_numpy() for c in ("own", "second", "upper", "lower")))
                x = _matrix(batch)
                yield _batch(batch.column("vec_id"), x.astype(np.int32), reassign(x, centroids, moved(old, before, centroids)))

    return assign


def _means(placed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors, from one partial sum per task and centroid."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            own = batch.column("own").to_numpy()
            np.add.at(total, own, np.column_stack([_matrix(batch), np.ones(len(own), np.int64)]))
        cell = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], names=["cell", "n"])

    total = np.zeros(k * (dimensions + 1), np.int64)
    for r in placed.select("v", "own").mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[r.cell] = r.n
    total = total.reshape(k, dimensions + 1)
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)
