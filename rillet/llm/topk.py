"""Exact top-k search by inner product with Fagin's threshold algorithm.

Every task keeps its vectors in one sorted list per dimension.  For a query it walks
down all lists at once, from the end that the sign of the query's component favours, and
scores each vector when it first appears.  What the lists show at the current depth
bounds the score of every vector not seen yet, so the walk ends when this bound is below
the k-th best score so far (Fagin, Lotem and Naor, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors whose lists are walked together.
BLOCK = 8192
#: Queries that are broadcast at once.
QUERIES = 100_000
#: List entries that are read in the first step; each further step doubles them.
FIRST_STEP = 32


def whole_numbers(vector: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By number of dimensions, the rows of usable vectors and their components as floor(scale * x).

    Null vectors, empty ones, and those with a null or non-finite component are left out.
    """
    vector = vector.cast(pa.list_(pa.float64()))
    sizes = np.asarray(vector.value_lengths().fill_null(0))
    flat = vector.flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    out = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        found = values[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(found).all(1)
        out[size] = rows[usable], np.floor(scale * found[usable]).astype(np.int64)
    return out


class Lists:
    """Vectors with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, 0)
        self.seen = np.full(len(ids), -1)
        self.turn = -1

    def search(self, own: int, query: np.ndarray, k: int, best: np.ndarray) -> np.ndarray:
        """Merge the vectors, except those with id ``own``, into ``best``: rows (score, -id), best first."""
        self.turn += 1
        used = np.flatnonzero(query)
        up = query[used] > 0
        n, depth, step = len(self.ids), 0, FIRST_STEP
        while depth < n:
            end = min(n, depth + step)
            at = np.where(up, n - 1 - np.arange(depth, end)[:, None], np.arange(depth, end)[:, None])
            # Without a component that counts all scores are 0, and any order will do.
            rows = self.order[at, used].ravel() if len(used) else np.arange(depth, end)
            rows = np.unique(rows[self.seen[rows] != self.turn])
            self.seen[rows] = self.turn
            rows = rows[self.ids[rows] != own]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= best[-1, 0]], scores[scores >= best[-1, 0]]
            if len(rows):
                best = np.concatenate([best, np.stack([scores, -self.ids[rows]], 1)])
                best = best[np.lexsort((best[:, 1], best[:, 0]))[::-1][:k]]
            bound = query[used] @ self.values[at[-1], used] if len(used) else 0
            # A vector with an equal score may still have a smaller id.
            if len(best) == k and best[-1, 0] > bound:
                break
            depth, step = end, step * 2
        return best


def search(vectors: DataFrame, asked: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best other vectors for every vector that ``asked`` selects.

    ``vectors`` has columns id (an integer) and vector.  Components count as
    floor(scale * x), and the score is the integer inner product; scores must fit in 64
    bits.  Ties go to the smaller id.  Vectors that are null, empty, or hold a null or
    non-finite component take no part, nor do rows without an id; only vectors of equal
    length are compared.  If an id repeats, its rows are candidates each, and the query
    is the smallest of its vectors.  Returns query_id, rank from 1, id and score.
    """
    session = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long").alias("id"), "vector").where("id is not null")
    queries = vectors.where(asked)
    parts = -(-queries.count() // QUERIES)

    def part(number: int) -> DataFrame:
        # About QUERIES rows; every part of the queries meets all vectors.
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == number).toArrow().combine_chunks()
        ids, known = rows["id"].to_numpy(), {}
        found = whole_numbers(rows["vector"].combine_chunks(), scale) if len(rows) else {}
        for size, (place, numbers) in found.items():
            order = np.lexsort((*numbers.T[::-1], ids[place]))
            own, first = np.unique(ids[place][order], return_index=True)
            known[size] = own, numbers[order][first]
        shared = session.sparkContext.broadcast(known)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            best = {size: [np.zeros((0, 2), np.int64)] * len(own) for size, (own, _) in known.items()}
            waiting = {size: [] for size in known}

            def walk(size: int) -> None:
                if waiting[size]:
                    ids, numbers = map(np.concatenate, zip(*waiting[size]))
                    waiting[size] = []
                    lists = Lists(ids, numbers)
                    best[size] = [lists.search(own, query, k, so_far)
                                  for own, query, so_far in zip(*known[size], best[size])]

            for batch in batches:
                ids = batch.column("id").to_numpy()
                for size, (rows, numbers) in whole_numbers(batch.column("vector"), scale).items():
                    for start in range(0, len(rows) if size in known else 0, BLOCK):
                        waiting[size].append((ids[rows[start:start + BLOCK]], numbers[start:start + BLOCK]))
                        if sum(len(x) for x, _ in waiting[size]) >= BLOCK:
                            walk(size)
            for size, (own, _) in known.items():
                walk(size)
                found = np.concatenate([np.zeros((0, 2), np.int64), *best[size]])
                owner = np.repeat(own, [len(x) for x in best[size]])
                yield pa.record_batch([pa.array(owner), pa.array(-found[:, 1]), pa.array(found[:, 0])],
                                      ["query_id", "id", "score"])

        return vectors.mapInArrow(run, "query_id long, id long, score long")

    found = [part(number) for number in range(parts)]
    if not found:
        return session.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
