"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Every pass over the vectors multiplies
the centred rows, transposed and as they are, with a block of a few
directions. A Chebyshev polynomial of such products damps the part of the
spectrum that isn't wanted; QR and a Rayleigh-Ritz step turn what remains into
estimates of the leading components. This repeats until the residuals certify
the wanted ones to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import run_dir

#: Entries become whole numbers: this many steps a unit, moved by the offset.
STEPS, OFFSET = 1024, 100_000
#: Degree of the damping polynomial, which is also the number of passes between two Rayleigh-Ritz steps.
DEGREE = 12
#: Residuals below this share of the largest eigenvalue count as rounding.
_ROUNDING = 2e-15
_MOST_ITERATIONS = 200
_BLOCK_ENTRIES = 1 << 20
_LARGEST = float(1 << 62)
_BLOCK = "ids array<long>, size int, entries binary"
_WHITE = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete vectors as whole numbers, many to a row, vectors of one length together."""
    for batch in batches:
        vectors = batch["vector"]
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        for size in np.unique(lengths[lengths > 0]).tolist():
            at = np.flatnonzero(lengths == size)
            step = max(_BLOCK_ENTRIES // size, 1)
            for part in (at[k:k + step] for k in range(0, len(at), step)):
                values = vectors.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                whole = np.isfinite(values).all(axis=1)
                entries = np.clip(np.floor(values[whole] * STEPS), -_LARGEST, _LARGEST).astype("<i8") + OFFSET
                ids = pa.array([batch["vec_id"].take(pa.array(part[whole])).to_pylist()], pa.list_(pa.int64()))
                if len(entries):
                    yield pa.record_batch([ids, pa.array([size], pa.int32()), pa.array([entries.tobytes()])], ["ids", "size", "entries"])


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for entries in batch["entries"]:
            yield np.frombuffer(entries.as_buffer(), "<i8").reshape(-1, size)


class _Vectors:
    """The stored blocks of equally long vectors with their exact sums, and products with their covariance matrix."""

    def __init__(self, blocks: DataFrame, size: int):
        self.size = size
        self.blocks = blocks.filter(F.col("size") == size)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x in _matrices(batches, size):  # in halves of 32 bits, so that no sum overflows
                yield pa.record_batch([pa.array(np.arange(size)), pa.array((x >> 32).sum(axis=0)), pa.array((x & 0xFFFFFFFF).sum(axis=0)),
                                       pa.array(np.full(size, len(x)))], ["at", "high", "low", "n"])

        sums = (self.blocks.select("entries").mapInArrow(add, "at long, high long, low long, n long").groupBy("at")
                .agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low", "n"))).collect())
        self.n = int(sums[0]["n"])
        self.sums = [0] * size
        for row in sums:
            self.sums[row["at"]] = (int(row["high"]) << 32) + int(row["low"])
        # The mean as a whole number and a rest below one, so that centring loses no digits.
        floor = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([float(Fraction(s % self.n, self.n)) for s in self.sums])
        self.centred = lambda x: (x - floor).astype(np.float64) - rest

    def total(self, product, shape: tuple[int, int]) -> np.ndarray:
        """The mean over all vectors of a matrix that ``product`` makes from each centred block."""
        size, centred = self.size, self.centred

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = np.zeros(shape)
            for x in _matrices(batches, size):
                part += product(centred(x))
            yield pa.record_batch([pa.array(np.arange(part.size)), pa.array(part.ravel())], ["at", "part"])

        out = np.zeros(shape)
        for at, part in (self.blocks.select("entries").mapInArrow(work, "at long, part double")
                         .groupBy("at").agg(F.sum("part")).collect()):
            out.flat[at] = part
        return out / self.n

    def times(self, q: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``q``, in one pass over the vectors."""
        return self.total(lambda x: x.T @ (x @ q), q.shape)


def leading_components(vectors: _Vectors, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``k`` largest eigenvalues of the covariance, their unit eigenvectors as columns, and the trace.

    Directions without variance are left out, so there can be fewer than ``k``.
    """
    size = vectors.size
    width = min(size, 4 * k)  # spare directions widen the gap to what is damped; a pass costs little more
    trace = float(vectors.total(lambda x: (x * x).sum(keepdims=True), (1, 1))[0, 0])
    q = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    before = np.inf
    for _ in range(_MOST_ITERATIONS):
        product = vectors.times(q)
        ritz, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        wanted = min(k, int((ritz > _ROUNDING * size * trace).sum()))
        residual = np.linalg.norm((product - q * ritz)[:, :wanted], axis=0).max(initial=0.0)
        # Certified: no residual beyond rounding, or none that another filter would still lower.
        if residual <= _ROUNDING * ritz[0] or before / 2 < residual < 1e-12 * ritz[0]:
            return ritz[:wanted], q[:, :wanted], trace
        before = residual
        # Chebyshev recurrence on [0, edge], scaled by its value at the largest eigenvalue to stay finite.
        edge = max(ritz[-1], _ROUNDING * trace)
        half = edge / 2
        scale = first = half / (ritz[0] - half)
        last, now = q, (product - half * q) * (scale / half)
        for _ in range(DEGREE - 1):
            new = 1 / (2 / first - scale)
            last, now = now, (vectors.times(now) - half * now) * (2 * new / half) - last * (scale * new)
            scale = new
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {_MOST_ITERATIONS} iterations; the last residual was {residual}")


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact squared lengths of ``n * x - sums``; null where one is beyond 64 bits."""
    low, high = x.min(axis=0).tolist(), x.max(axis=0).tolist()
    most = max(max(abs(n * a - s), abs(n * b - s)) for a, b, s in zip(low, high, sums))
    if most * most * len(sums) < 1 << 63 and max(map(abs, sums)) < 1 << 62:
        far = n * x - np.array(sums, np.int64)
        return (far * far).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact.tolist()]


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Project embeddings on their leading principal components, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    An entry ``c`` counts as the whole number ``floor(1024 c) + 100000``.
    Returns one row per vector and component, numbered from 1 by falling
    variance: ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (the
    exact sum over dimensions of ``(n x - S)^2``, ``S`` being the sum of all
    vectors; null beyond 64 bits), ``whitened``, ``explained`` (share of all
    variance) and ``identity_error``, the largest departure of the whitened
    covariance from the identity.

    Left out are null and empty vectors, those with null or non-finite
    entries, and where lengths differ, all but the commonest length (the
    longest of several). Repeated rows and rows without ``vec_id`` count and
    return like others. Components without variance are left out, so a table
    that is empty or holds one vector only gives no rows. Entries beyond
    2^52 are cut there.
    """
    spark = vectors.sparkSession
    path = f"{run_dir(spark, 'whitening')}/blocks"
    values = F.col("embedding").cast("array<double>")
    (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
     .filter(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)).mapInArrow(_blocks, _BLOCK)
     .write.option("compression", "zstd").parquet(path))
    blocks = spark.read.schema(_BLOCK).parquet(path)
    sizes = (blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size")).first())
    nothing = spark.createDataFrame([], _WHITE + ", identity_error double")
    if sizes is None:
        return nothing
    stored = _Vectors(blocks, sizes["size"])
    ritz, q, trace = leading_components(stored, k)
    if not len(ritz):
        return nothing
    white = q / np.sqrt(ritz)
    mean = stored.total(lambda x: (x @ white).sum(axis=0, keepdims=True), (1, len(ritz)))
    spread = stored.total(lambda x: (x @ white).T @ (x @ white), (len(ritz),) * 2) - mean.T @ mean
    error = float(np.abs(spread - np.eye(len(ritz))).max())
    n, sums, size, centred, share = stored.n, stored.sums, stored.size, stored.centred, ritz / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch["ids"], _matrices([batch], size)):
                w = centred(x) @ white
                rows, many = np.repeat(np.arange(len(x)), len(share)), len(x)
                yield pa.record_batch([ids.values.take(pa.array(rows)), pa.array(np.tile(np.arange(1, len(share) + 1), many), pa.int32()),
                                       pa.array(np.full(len(rows), n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(rows)),
                                       pa.array(w.ravel()), pa.array(np.tile(share, many))],
                                      [c.split()[0] for c in _WHITE.split(", ")])

    return stored.blocks.select("ids", "entries").mapInArrow(project, _WHITE).withColumn("identity_error", F.lit(error))
