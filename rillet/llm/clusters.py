"""Cluster vectors around centroids with exact integer arithmetic and few distances.

Every round assigns each vector to its nearest centroid and moves the centroids to the mean
of their vectors.  A vector keeps its exact distance to each centroid from the round in which
it was last measured.  Since then the distance has changed by no more than the centroid's total
displacement, the norm of one difference, which is at most the sum of its steps and often far
less.  All centroids of all rounds are kept for that purpose; they are few.  Only where these
bounds can't rule a centroid out is it measured again (Newling and Fleuret, 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import saved

#: Scaled components stay below this, so that squared distances fit in 64 bits.
MOST = 1 << 27
_STATE = "id long, vector array<int>, cluster int, measured array<double>, round array<int>"


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Rows (id, vector) with components floor(scale * x) as integers.

    Rows without an id are left out, and so are vectors that are null, have another number of
    components than ``dims``, or hold one that is null, not finite or too large (:data:`MOST`).
    """
    numbers = F.transform(vectors["vector"].cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    usable = F.forall(vectors["vector"].cast("array<double>"),
                      lambda x: F.coalesce(F.abs(x) * scale < F.lit(float(MOST)), F.lit(False)))
    return (vectors.where(F.col("id").isNotNull() & (F.size("vector") == dims) & usable)
            .select(F.col("id").cast("long").alias("id"), numbers.cast("array<int>").alias("vector")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of vectors to one centroid, or to one of their own each."""
    gap = vectors.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", gap, gap)


def assign(vectors: np.ndarray, cluster: np.ndarray, measured: np.ndarray, at: np.ndarray,
           history: np.ndarray) -> None:
    """Bring ``cluster`` up to date with the newest centroids; ties go to the smaller number.

    ``measured`` has the distance of each vector to each centroid as it was in round ``at``
    (-1: never), and ``history`` the centroids of every round so far.  All three are changed
    in place.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    moved = np.sqrt(((history[now] - history).astype(np.float64) ** 2).sum(2))
    moved = np.concatenate([moved, np.full((1, moved.shape[1]), np.inf)])  # the last row serves round -1
    drift = moved[at, np.arange(moved.shape[1])]
    most = (measured + drift)[rows, cluster]
    # Distances are rounded, so a centroid is ruled out only by a clear margin.
    near = measured - drift <= (most * (1 + 1e-9) + 1e-6)[:, None]
    near[rows, cluster] = False
    open_rows = np.flatnonzero(near.any(1))
    exact = np.full((len(open_rows), near.shape[1]), np.iinfo(np.int64).max)
    own = cluster[open_rows]
    exact[np.arange(len(own)), own] = squared(vectors[open_rows], history[now][own])
    # The exact distance to the own centroid rules out more of the others.
    most = np.sqrt(exact[np.arange(len(own)), own])
    near = near[open_rows] & ((measured - drift)[open_rows] <= (most * (1 + 1e-9) + 1e-6)[:, None])
    for number in range(near.shape[1]):
        asked = np.flatnonzero(near[:, number])
        exact[asked, number] = squared(vectors[open_rows[asked]], history[now][number])
    found = exact < np.iinfo(np.int64).max
    measured[open_rows] = np.where(found, np.sqrt(exact), measured[open_rows])
    at[open_rows] = np.where(found, now, at[open_rows])
    cluster[open_rows] = exact.argmin(1)


def _round(state: DataFrame, history: np.ndarray) -> DataFrame:
    _, k, dims = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = _matrix(batch.column("vector"), dims), batch.column("cluster").to_numpy().copy()
            measured, at = _matrix(batch.column("measured"), k).copy(), _matrix(batch.column("round"), k).copy()
            assign(vectors, cluster, measured, at, history)
            yield pa.record_batch([batch.column("id"), batch.column("vector"), pa.array(cluster), _lists(measured),
                                   _lists(at)], ["id", "vector", "cluster", "measured", "round"])

    return state.mapInArrow(run, _STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to floor(sum / count) of their vectors; one without vectors stays."""
    sums = state.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.col("vector")[i]) for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for number, count, *total in sums.collect():  # one row a cluster
        moved[number] = [s // count for s in total]
    return moved


def cluster(vectors: DataFrame, k: int, rounds: int, dims: int, scale: int = 1024,
            seed: int = 0) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to ``k`` centroids that have moved ``rounds`` times.

    ``vectors`` has columns id (an integer) and vector; :func:`whole_vectors` says which take
    part.  The first centroids are the vectors with the smallest SHA-256 of ``seed:id``; if
    there are fewer vectors than ``k``, each is one.  Returns rows (id, cluster, distance), the
    distance being squared, and the components of the centroids.  Repeated rows count each; an
    empty table gives no rows and no centroids.

    The state of the vectors stays on the executors from one round to the next.  What is lost
    with an executor is computed again from the table, without a shuffle.
    """
    plain = whole_vectors(vectors, dims, scale)
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = [row.vector for row in plain.orderBy(code, "id", "vector").limit(k).collect()]
    if not first:
        return plain.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    history = np.array([first], np.int64)
    state = plain.select("id", "vector", F.lit(0).alias("cluster"),
                         F.array_repeat(F.lit(0.0), len(first)).alias("measured"),
                         F.array_repeat(F.lit(-1), len(first)).alias("round"))
    before = None
    for _ in range(rounds):
        state = _round(state, history).persist(StorageLevel.MEMORY_AND_DISK)
        history = np.concatenate([history, _means(state, history[-1])[None]])
        if before is not None:
            before.unpersist()
        before = state

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = history[-1][batch.column("cluster").to_numpy()]
            distance = squared(_matrix(batch.column("vector"), dims), own)
            yield pa.record_batch([batch.column("id"), batch.column("cluster"), pa.array(distance)],
                                  ["id", "cluster", "distance"])

    assigned = saved(_round(state, history).mapInArrow(measure, "id long, cluster int, distance long"))
    if before is not None:
        before.unpersist()
    return assigned, history[-1].tolist()
