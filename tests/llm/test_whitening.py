"""Whitening against numpy on all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm.whitening import components_of, whiten

ROWS = "vec_id long, embedding array<float>, x string, weight int, copies int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "a", 1, 2) for k, v in vectors], ROWS)


@pytest.mark.parametrize("by_count", [True, False])
def test_whitening_equals_numpy(spark, by_count):
    vectors = np.random.default_rng(1).normal(size=(60, 5)).astype(np.float32)
    vectors[20:45] = vectors[0]  # many equal rows
    odd = [None, [], [1.0] * 4 + [None], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], [3e38] * 5]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(100 + k, v) for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in whiten(table(spark, rows), 3, by_count).collect()}
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    fit = x if by_count else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - sums / n) @ axes / np.sqrt(variance))[:, ::-1][:, :3]
    assert found.keys() == set(range(60))
    got = np.array([found[k].whitened for k in range(60)])
    assert np.allclose(got * np.sign(got[1] * expected[1]), expected)
    assert [int(found[k].deviation) for k in range(60)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, variance[::-1][:3] / variance.sum())
    assert found[0].n == n and found[0].identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rows = table(spark, [(1, [2.0**40, 0.0]), (None, [-(2.0**40), 1.0]), (1, [2.0**40, 0.0])])
    found = whiten(rows).collect()
    assert {r.vec_id: int(r.deviation) for r in found} == {1: 2**94 + 64**2, None: 2**96 + 128**2}
    assert {r.deviation for r in components_of(whiten(rows)).collect()} == {None}


def test_equal_vectors_and_no_vectors(spark):
    same = whiten(table(spark, [(k, [1.0, 2.0]) for k in range(3)]))
    assert [(r.whitened, r.explained, int(r.deviation)) for r in same.collect()] == [([], [], 0)] * 3
    assert components_of(same).count() == 0
    empty = whiten(table(spark, [(1, None)]))
    assert empty.count() == 0 and empty.schema.simpleString() == same.schema.simpleString()
