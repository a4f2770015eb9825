"""Whitening, compared with a full eigendecomposition of small made-up vectors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from shelfsync.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, None, "clash") for i, v in vectors], SCHEMA).repartition(3)


def exact(vectors):
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return n, [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x], centred, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("size,count", [(20, 300), (64, 500), (3, 40)])
def test_whitened_vectors_are_those_of_a_full_decomposition(spark, size, count):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((count, size)) / 8).tolist()
    vectors[5] = vectors[6]
    odd = [(-1, None), (-2, []), (-3, [0.1] * (size - 1) + [None]), (-4, [float("nan")] + [0.0] * (size - 1)),
           (-5, [float("inf")] * size), (-6, [1.0] * (size + 1))]
    out = whiten(rows_of(spark, [*enumerate(vectors), *odd])).collect()
    n, deviation, centred, values, axes = exact(vectors)
    k = min(size, 8)
    got = defaultdict(dict)
    for r in out:
        got[r.component][r.vec_id] = r.whitened
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    assert sorted(got) == list(range(1, k + 1)) and len(out) == n * k
    for c, own in got.items():
        right = centred @ axes[:, c - 1] / np.sqrt(values[c - 1])
        w = np.array([own[i] for i in range(n)])
        assert np.abs(w * np.sign(w @ right) - right).max() < 1e-9


def test_directions_without_variance_give_no_component(spark):
    line = [(i, [i / 7, 2 * (i // 1) / 7 // 1, 0.5]) for i in range(30)]
    flat = [(i, [float(i), 0.0, 0.0]) for i in range(30)]
    assert {r.component for r in whiten(rows_of(spark, line)).collect()} == {1, 2}
    assert {r.component for r in whiten(rows_of(spark, flat)).collect()} == {1}
    assert whiten(rows_of(spark, [(1, [1.0, 2.0])])).count() == 0
    assert whiten(rows_of(spark, [])).count() == 0


def test_deviations_stay_exact_where_64_bits_overflow(spark):
    big = [(i, [2.0 ** (20 + i), 1.0]) for i in range(10)]
    n, deviation, *_ = exact([v for _, v in big])
    got = {r.vec_id: r.deviation for r in whiten(rows_of(spark, big)).collect()}
    assert got == {i: d if d < 1 << 63 else None for i, d in enumerate(deviation)}
