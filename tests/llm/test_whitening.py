"""Whitened vectors against a dense computation.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from starwright.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, row string, x int"


def _expected(vectors: list[list[float]], components: int):
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:components]
    white = (x - sums / n) @ axes[:, order] / np.sqrt(variance[order])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, variance[order] / variance.sum()


@pytest.mark.parametrize("count, width", [(300, 6), (2500, 12)])
def test_matches_dense_computation(spark, count, width):
    random = np.random.default_rng(4)
    vectors = (random.standard_normal((count, width)) @ random.standard_normal((width, width))).astype(np.float32).tolist()
    vectors += [vectors[0]] * count  # half of all rows are one vector
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    rows = [(n, v, "a", 1) for n, v in enumerate(vectors)] + [(-n, v, "a", 1) for n, v in enumerate(odd, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).sort("vec_id").collect()
    n, deviation, white, explained = _expected(vectors, 4)
    assert [r.vec_id for r in got] == list(range(len(vectors)))
    assert {r.n for r in got} == {n} and [int(r.deviation) for r in got] == deviation.tolist()
    found = np.array([r.whitened for r in got])
    sign = np.sign((found * white).sum(axis=0))
    assert np.allclose(found * sign, white, atol=1e-9)
    assert np.allclose(got[0].explained, explained, rtol=1e-9) and got[0].identity_error < 1e-9


def test_components_without_variance_are_left_out(spark):
    flat = [(n, [float(n), 2.0 * n, 1.0], "a", 1) for n in range(20)]
    got = whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect()
    assert {len(r.whitened) for r in got} == {1} and got[0].explained == pytest.approx([1.0])
    for rows in ([], flat[:1] * 3, [(1, None, "a", 1)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_several_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        whitening.whiten(spark.createDataFrame([(1, [1.0], "a", 1), (2, [1.0, 2.0], "a", 1)], SCHEMA))
