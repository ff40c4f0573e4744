"""Whitened embeddings against plain linear algebra on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from regimelens.llm import whitening


def with_values(rng, values):
    q = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    return (q * np.array(values, np.longdouble)) @ q.T


@pytest.mark.parametrize("values", [
    [9, 5, 4, 2, 1, 0.5], [3, 3 - 1e-9, 3 - 2e-9, 1, 1e-3, 0], [2] * 6, [1e8, 1e8 - 1, 1, 1, 0, 0], [0] * 6])
def test_eigenvectors_of_close_and_equal_values(values):
    a = with_values(np.random.default_rng(3), values)
    found, x = whitening.eigenvectors(a)
    scale = max(values) or 1
    assert np.allclose(found, values, rtol=0, atol=1e-15 * scale)
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-15
    assert np.abs(a @ x - x * found).max() < 1e-15 * scale


def test_refinement_beats_the_first_guess():
    rng = np.random.default_rng(4)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    a = (q * np.arange(40, 0, -1)) @ q.T
    x = whitening.eigenvectors(a)[1]
    rough = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1]
    assert np.abs(np.abs((x * q).sum(axis=0)) - 1).max() < 1e-14
    assert np.abs(a @ x - x * np.arange(40, 0, -1)).max() < 1e-3 * np.abs(a @ rough - rough * np.arange(40, 0, -1)).max()


def test_whitened_rows_equal_plain_algebra(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 3
    data[40:140] = data[40]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(7, data[7].tolist(), "y"), (None, data[3, :3].tolist(), "z")]
    odd = [(900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0], ""), (902, [float("nan")] * 5, ""), (903, [float("-inf")] * 5, "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")
    found = whitening.whitened(vectors, components=4).collect()
    kept = np.array([v + [0.0] * (5 - len(v)) for _, v, _ in rows])
    x = np.floor(kept * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == n * 4 and {r.n for r in found} == {n}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    deviations = ((n * x - sums) ** 2).sum(axis=1).tolist()
    place = {i: at for at, (i, _, _) in reversed(list(enumerate(rows)))}
    for r in found:
        assert r.deviation == deviations[place[r.vec_id]]
        assert abs(abs(r.whitened) - abs(expected[place[r.vec_id], r.component - 1])) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-10


def test_tables_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened(vectors).collect() == []
    assert whitening.whitened(vectors.limit(0)).collect() == []
    # One direction only, however many are asked for.
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [3.0, 6.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in whitening.whitened(line).collect()) == [
        (1, 1, 1.224745), (2, 1, 0.0), (3, 1, 1.224745)]
