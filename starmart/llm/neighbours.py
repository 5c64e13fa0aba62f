"""Nearest neighbours through partitions learned from a neighbour graph.

A bounded sample of the vectors is linked into a graph of nearest neighbours and
the graph is cut into parts of equal size that separate few neighbours. A small
classifier learns which part a vector belongs to. It places every row of the
table in its most probable part and sends each query to the few parts that most
probably hold its neighbours, where exact distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

# Vectors the partitions are learned from, rows per part aimed at, and the most parts.
SAMPLE_ROWS = 4_096
PART_ROWS = 2_000
MAX_PARTS = 128
GRAPH_NEIGHBOURS = 10
# Share of the sample's neighbours that the parts searched for it must hold.
TARGET = 0.95
# Queries and rows that are compared at a time.
QUERIES_AT_ONCE, ROWS_AT_ONCE = 256, 8_192
# Neighbours found that a task gathers before it keeps only the nearest of each query.
GATHERED = 200_000


class Router(NamedTuple):
    """A linear classifier over standardised vectors, and how many parts a query visits."""

    mean: np.ndarray
    scale: float
    weights: np.ndarray
    visits: int

    def parts(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` most probable parts of each vector, the likeliest first."""
        return np.argsort(-self._scores(vectors), axis=1, kind="stable")[:, :most]

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        return _with_one((vectors - self.mean) / self.scale) @ self.weights


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack((x, np.ones((len(x), 1))))


def _neighbours(x: np.ndarray, count: int) -> np.ndarray:
    out, squares = [], (x ** 2).sum(axis=1)
    for i in range(0, len(x), QUERIES_AT_ONCE):
        far = squares - 2 * x[i:i + QUERIES_AT_ONCE] @ x.T
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        out.append(np.argpartition(far, count - 1, axis=1)[:, :count])
    return np.concatenate(out)


def _halves(x: np.ndarray, rows: np.ndarray, parts: int, first: int, label: np.ndarray) -> None:
    """Number equal parts by cutting again and again across the direction of most spread."""
    if parts == 1:
        label[rows] = first
        return
    centred = x[rows] - x[rows].mean(axis=0)
    along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    left = parts // 2
    order = rows[np.argsort(along, kind="stable")]
    cut = len(rows) * left // parts
    _halves(x, order[:cut], left, first, label)
    _halves(x, order[cut:], parts - left, first + left, label)


def _partition(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Equal parts, improved by moving vectors to where most of their neighbours are, if there is room."""
    label = np.zeros(len(x), np.int64)
    _halves(x, np.arange(len(x)), parts, 0, label)
    sizes = np.bincount(label, minlength=parts)
    room, least = 1.1 * len(x) / parts, 0.9 * len(x) / parts
    for _ in range(10):
        moved = 0
        for i, near in enumerate(graph):
            votes = np.bincount(label[near], minlength=parts)
            to, now = int(votes.argmax()), label[i]
            if votes[to] > votes[now] and sizes[to] < room and sizes[now] > least:
                label[i], moved = to, moved + 1
                sizes[to] += 1
                sizes[now] -= 1
        if not moved:
            break
    return label


def _classify(x: np.ndarray, label: np.ndarray, parts: int) -> np.ndarray:
    """Softmax regression by accelerated gradient descent."""
    x, wanted = _with_one(x), np.eye(parts)[label]
    weights = ahead = np.zeros((x.shape[1], parts))
    step = 2 * len(x) / np.linalg.norm(x, 2) ** 2
    for i in range(200):
        scores = x @ ahead
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        after = ahead + step * (x.T @ (wanted - chance) / len(x) - 1e-5 * ahead)
        ahead = after + i / (i + 3) * (after - weights)
        weights = after
    return weights


def learn_router(x: np.ndarray, parts: int) -> Router:
    """Partition a sample of vectors and learn to tell the parts apart."""
    mean = x.mean(axis=0)
    scale = float(x.std()) or 1.0
    if parts == 1:
        return Router(mean, scale, np.zeros((x.shape[1] + 1, 1)), 1)
    graph = _neighbours(x, min(GRAPH_NEIGHBOURS, len(x) - 1))
    weights = _classify((x - mean) / scale, _partition(x, graph, parts), parts)
    router = Router(mean, scale, weights, parts)
    order = router.parts(x, parts)
    place = np.argsort(order, axis=1)  # where each part comes in a vector's own order
    needed = np.take_along_axis(place, order[:, 0][graph], axis=1)
    held = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return router._replace(visits=1 + int(np.searchsorted(held, TARGET)))


def _usable(vector: Column) -> Column:
    return (vector.isNotNull() & F.exists(vector, lambda x: x != 0)
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def nearest(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            count: int = 10) -> DataFrame:
    """The ``count`` rows nearest to each query row by Euclidean distance, in double precision.

    Queries are the rows where ``is_query`` holds; every row with another id is a
    candidate. Returns ``query_id``, ``rank`` from 1, the neighbour's id and
    ``score``, the distance; ties go to the smaller id. Rows take no part if their
    id is null or their vector is null, zero, holds null or non-finite components
    or has another length than most. Partitions are learned from at most
    ``SAMPLE_ROWS`` distinct vectors; every row is indexed.
    """
    shared_dir(rows.sparkSession)
    vectors = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
                              F.col("id").isNotNull() & _usable(F.col("vector")))
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width, total = sizes or (0, 0)
    vectors = vectors.where(F.size("vector") == width)
    sample = np.array([row.vector for row in vectors.groupBy("vector").agg(F.min("id").alias("id"))
                       .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()]).reshape(-1, max(width, 1))
    parts = int(min(MAX_PARTS, 1 + total // PART_ROWS, max(1, len(sample) // 50)))
    router = rows.sparkSession.sparkContext.broadcast(learn_router(sample, parts) if len(sample) else None)

    def place(queries: bool):
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), ROWS_AT_ONCE):
                    ids = batch["id"].to_numpy()[i:i + ROWS_AT_ONCE]
                    x = np.stack(batch["vector"].to_numpy()[i:i + ROWS_AT_ONCE])
                    visited = router.value.parts(x, router.value.visits if queries else 1)
                    for part in np.unique(visited):
                        here = (visited == part).any(axis=1)
                        yield pd.DataFrame({"part": [part], "ids": [ids[here].tobytes()],
                                            "vectors": [x[here].tobytes()]})
        return pack

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for found in compared(batches):
            held.append(found)
            size += len(found)
            if size > GATHERED:
                held = [_best(pd.concat(held), count)]
                size = len(held[0])
                if size > GATHERED // 2:
                    yield held[0]
                    held, size = [], 0
        if held:
            yield _best(pd.concat(held), count)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, asking = np.frombuffer(row.ids, np.int64), np.frombuffer(row.asking, np.int64)
                x, queries = (np.frombuffer(v).reshape(-1, width) for v in (row.vectors, row.queries))
                squares = (x ** 2).sum(axis=1)
                for i in range(0, len(asking), QUERIES_AT_ONCE):
                    yield _closest(asking[i:i + QUERIES_AT_ONCE], queries[i:i + QUERIES_AT_ONCE], ids, x, squares, count)

    pack_schema = "part int, ids binary, vectors binary"
    asked = vectors.where("asks").select("id", "vector")
    queries = (asked.repartition(1 + asked.count() // ROWS_AT_ONCE, "id").mapInPandas(place(True), pack_schema)
               .select("part", F.col("ids").alias("asking"), F.col("vectors").alias("queries")))
    found = (vectors.select("id", "vector").mapInPandas(place(False), pack_schema).join(queries, "part")
             .mapInPandas(compare, "query_id long, id long, score double").distinct())
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _closest(asking: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, squares: np.ndarray,
             count: int) -> pd.DataFrame:
    own = (queries ** 2).sum(axis=1)
    far = squares - 2 * queries @ x.T + own[:, None]
    far[asking[:, None] == ids] = np.inf
    last = np.partition(far, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
    # Rounding may reorder what is as good as tied, so a little more than needed is measured exactly.
    query, row = np.nonzero((far <= (last + 1e-9 * (own + squares.max()))[:, None]) & np.isfinite(far))
    score = np.sqrt(((queries[query] - x[row]) ** 2).sum(axis=1))
    return _best(pd.DataFrame({"query_id": asking[query], "id": ids[row], "score": score}), count)


def _best(found: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest of each query, ties to the smaller id."""
    query, row, score = (found[name].to_numpy() for name in ("query_id", "id", "score"))
    order = np.lexsort((row, score, query))
    query = query[order]
    return found.iloc[order[np.arange(len(query)) - np.searchsorted(query, query) < count]]
