"""Whitened embeddings against NumPy."""

import numpy as np

from navline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    vectors += vectors[:1] * 100 + vectors[5:9]
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "c", 1) for i, v in enumerate(vectors + bad)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=4).collect()

    x = np.floor(64 * np.array(vectors, dtype=np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    covariance = centred.T @ centred / len(fit)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    got = np.full((len(x), 4), np.nan)
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit)
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
        assert abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-9
        assert r.identity_error < 1e-9
    assert len(found) == got.size
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)


def test_scatter_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)
    rng = np.random.default_rng(2)
    rows = [(i, v, "c", 1) for i, v in enumerate(rng.normal(size=(500, 3)).tolist())]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 1500 and found[0].identity_error < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "c", 1)], [(i, [1.0, 2.0], "c", 1) for i in range(5)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
