"""Nearest neighbours by cosine, with one vantage-point tree per shard of the vectors.

Every vector is indexed. A tree splits its points by their distance to a
vantage point; a search skips a side that, by the triangle inequality, holds
nothing closer than what was found. ``exactness`` relaxes this: below 1, a
side is skipped although it may still hold slightly nearer points. Each query
is searched in every shard, and the best answers of the shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard. A task holds one shard at a time.
SHARD_ROWS = 50_000
SMALL_SHARD_ROWS = 1000
_LEAF = 128
_QUERIES_AT_ONCE = 2048
#: Directions kept beyond the asked number, so that rounding cannot displace a tie.
_SPARE = 8
#: Decimals to which directions are told apart, and bits for a row's number.
_DECIMALS = 12
_ROW_BITS = 21


class VantageTree:
    """A tree over distinct unit vectors; distances are straight lines between them."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= _LEAF:
            return rows
        some = self.points[rows[:: max(1, len(rows) // 64)]]
        # Of a few candidates, the one whose distances vary most separates best.
        tried = rows[:: max(1, len(rows) // 8)]
        point = tried[np.argmax(np.std(some @ self.points[tried].T, axis=0))]
        far = self._distance(self.points[rows], self.points[point])
        border = np.median(far)
        inner = far < border
        if not inner.any() or inner.all():
            inner = np.arange(len(rows)) < len(rows) // 2  # all equally far: either side may hold anything
            return -1, 0.0, self._grow(rows[inner]), self._grow(rows[~inner])
        return point, border, self._grow(rows[inner]), self._grow(rows[~inner])

    @staticmethod
    def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (a @ b), 0))

    def search(self, queries: np.ndarray, k: int, exactness: float) -> np.ndarray:
        """Rows of the ``k`` nearest points found for each query, the first of equally near ones; -1 where there are fewer."""
        none = np.iinfo(np.int64).max
        near = np.full((len(queries), k), none)  # distance from cosine 1 in the upper bits, row in the lower ones

        def visit(node: tuple | np.ndarray, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                far = np.rint(np.maximum(1 - queries[asked] @ self.points[node].T, 0) * 10.0**_DECIMALS).astype(np.int64)
                both = np.concatenate([near[asked], far << _ROW_BITS | node], axis=1)
                near[asked] = np.partition(both, k - 1, axis=1)[:, :k]
                return
            point, border, inner, outer = node
            if point < 0:
                visit(inner, asked)
                visit(outer, asked)
                return
            gap = self._distance(queries[asked], self.points[point]) - border
            visit(inner, asked[gap < 0])
            visit(outer, asked[gap >= 0])
            last = near[asked].max(axis=1)
            reach = np.where(last == none, np.inf, exactness * np.sqrt(2 * ((last >> _ROW_BITS) + 1) / 10.0**_DECIMALS) + 1e-9)
            visit(inner, asked[(gap >= 0) & (gap <= reach)])
            visit(outer, asked[(gap < 0) & (-gap <= reach)])

        visit(self.root, np.arange(len(queries)))
        return np.where(near == none, -1, near & (1 << _ROW_BITS) - 1)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines row by row; equal rows give equal results wherever they stand."""
    return np.sum(a * b, axis=1) / (np.sqrt(np.sum(a * a, axis=1)) * np.sqrt(np.sum(b * b, axis=1)))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which rounds nothing and keeps squares finite."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class _Shard:
    """The vectors of one shard: a tree over their distinct directions, and the ids of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        exact = _scaled(vectors)
        # Vectors of one direction become equal, so that their cosines do in every shard.
        vectors = np.round(vectors / np.abs(vectors).max(axis=1, keepdims=True), _DECIMALS)
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        once = new | np.append(True, ids[1:] != ids[:-1])
        self.ids, self.exact, vectors, new = ids[once], exact[order][once], vectors[once], new[once]
        first = np.flatnonzero(new)
        # In the order of their smallest ids, which decides between equally near ones.
        order = np.argsort(self.ids[first], kind="stable")
        self.first, self.count = first[order], np.diff(np.append(first, len(self.ids)))[order]
        self.vectors = vectors[self.first]
        self.tree = VantageTree(self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True))

    def answer(self, ids: np.ndarray, queries: np.ndarray, k: int, exactness: float) -> tuple[np.ndarray, ...]:
        """Query ids, vector ids, nearness (equal for one direction) and cosines of each query's ``k`` best in this shard."""
        queries = _scaled(queries)
        found = self.tree.search(queries / np.linalg.norm(queries, axis=1, keepdims=True), k + _SPARE, exactness)
        query, slot = np.nonzero(found >= 0)
        row = found[query, slot]
        score = _cosines(queries[query], self.vectors[row])
        # Of one direction only the smallest ids can be among the nearest; one may be the query itself.
        copies = np.minimum(self.count[row], k + 1)
        at = np.repeat(self.first[row] - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
        query, score, vec = np.repeat(query, copies), np.repeat(score, copies), self.ids[at]
        order = np.lexsort((vec, -score, query))
        order = order[vec[order] != ids[query[order]]]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[rank < k]
        return ids[query[best]], vec[best], score[best], _cosines(queries[query[best]], self.exact[at[best]])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, exactness: float = 0.6) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` for each of the ``queries``, by cosine in double precision.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. A
    query's own id is no answer to it; equal rows answer once. Vectors that
    are null, empty, zero or hold a null or non-finite number take no part,
    nor do rows without an id. Vectors are compared with those of their own
    length only. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, nearest first and ties by ``vec_id``; fewer than ``k`` rows if
    there are fewer candidates. ``exactness=1`` gives the exact answer.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
                .filter("vec_id is not null and size(v) > 0 and exists(v, x -> x <> 0)"
                        " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))

    base, asked = clean(vectors), clean(queries)
    count = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-count // SHARD_ROWS), min(-(-count // SMALL_SHARD_ROWS), 2 * cores), 1)
    rows = (base.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("asks", F.lit(False))
            .unionByName(asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
                         .withColumn("asks", F.lit(True)))
            .withColumn("dim", F.size("v")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name, parts = None, None, []
        for batch in batches:
            ids, asks = batch["vec_id"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            keys = np.stack([batch["shard"].to_numpy(), batch["dim"].to_numpy(), asks], axis=1)
            flat, ends = batch["v"].flatten().to_numpy(), np.append(0, np.cumsum(keys[:, 1]))
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(ids)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if (own := tuple(keys[a, :2])) != name:
                    shard, name, parts = None, own, []
                block = flat[ends[a]:ends[b]].reshape(b - a, -1)
                if not asks[a]:
                    parts.append((ids[a:b], block))
                    continue
                if shard is None and parts:
                    shard, parts = _Shard(*(np.concatenate(x) for x in zip(*parts))), []
                for at in range(0, b - a if shard else 0, _QUERIES_AT_ONCE):
                    few = slice(at, at + _QUERIES_AT_ONCE)
                    yield pa.record_batch([pa.array(x) for x in shard.answer(ids[a:b][few], block[few], k, exactness)],
                                          ["query_id", "vec_id", "near", "score"])

    found = (rows.repartition(shards, "shard").sortWithinPartitions("shard", "dim", "asks", "vec_id")
             .mapInArrow(search, "query_id long, vec_id long, near double, score double").distinct())
    best = Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
