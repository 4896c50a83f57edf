"""Whitening against a dense eigendecomposition, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from reelframe.llm.whitening import leading_eigenvectors, whiten

VECTORS = "embedding array<float>, vec_id long, x string"


@pytest.mark.parametrize("size, wanted", [(5, 32), (64, 32), (300, 10)])
def test_eigenvectors_reach_double_precision(size, wanted):
    rows = np.random.default_rng(size).standard_normal((1000, size)) * np.linspace(3, 0.2, size)
    matrix = rows.T @ rows / 1000
    values, vectors = leading_eigenvectors(lambda q: matrix @ q, size, wanted)
    want = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * want[0]


def test_equals_dense_whitening(spark):
    r = np.random.default_rng(3)
    given = (r.standard_normal((300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]).astype(np.float32)
    given[1] = given[0]
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = [(v, 1000 + i, "odd") for i, v in enumerate(odd)] + [(v.tolist(), i, None) for i, v in enumerate(given)] + [(given[5].tolist(), None, "")]
    got = whiten(spark.createDataFrame(rows, VECTORS).repartition(7), 4).toPandas()

    x = np.floor(64 * np.concatenate([given, given[5:6]]).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    for k in range(1, 5):
        own = got[got.component == k].sort_values("vec_id", na_position="last")
        want = centred @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(own.whitened), np.abs(want), atol=1e-10) and abs(abs(own.whitened.to_numpy() @ want) / n - 1) < 1e-10
        assert np.allclose(own.explained, values[-k] / values.sum()) and (own.deviation == np.square(n * x - sums).sum(1)).all()


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0], 1, "")], [([1.0, 2.0], i, "") for i in range(5)], [(None, 1, "")]])
def test_no_variance_gives_no_components(spark, rows):
    found = whiten(spark.createDataFrame(rows, VECTORS))
    assert found.collect() == [] and found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
