"""Whitening against the plain formulas."""

import numpy as np
import pytest

from tabspark.llm import whitening


@pytest.mark.parametrize("values", [[5.0, 4, 3, 2, 1], [1.0] * 6, [3.0, 3, 3, 1, 1, 0, 0], [1e6, 1, 1e-3, 1e-8], [2.0],
                                    [0.0, 0, 0], list(np.geomspace(1, 1e-6, 64))])
def test_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    v = turn * values @ turn.T
    found, vectors = whitening.eigenvectors(v)
    scale = max(values) or 1
    assert np.abs(found - sorted(values, reverse=True)).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(v @ vectors - vectors * found).max() < 1e-13 * scale


def test_rows_equal_the_formulas(spark):
    dice = np.random.default_rng(4)
    x = 1_000_000 + (dice.standard_normal((300, 5)) @ dice.standard_normal((5, 7)) * 20).astype(np.int64)  # rank 5 or so
    x[:, 6] = x[:, 0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(None, x[0].tolist(), "c"), (900, None, "c"), (901, [None] * 7, "c"), (902, [1, 2], "c"), (903, [], "c")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, n string").repartition(7)
    x = np.vstack([x, x[:1]])
    fit = whitening.fit_whitening(frame, components=4)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(frame, fit).collect()}
    assert len(got) == 4 * len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - x.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])
    for c in range(4):
        made = np.array([got[i if i < 300 else None, c + 1].whitened for i in range(len(x))])
        assert min(np.abs(made - expected[:, c]).max(), np.abs(made + expected[:, c]).max()) < 1e-8
    for (name, c), r in got.items():
        apart = len(x) * x[0 if name is None else name].astype(object) - x.astype(object).sum(axis=0)
        assert (r.n, r.deviation) == (301, (apart**2).sum())
        assert r.explained == pytest.approx(values[c - 1] / values.sum()) and r.identity_error < 1e-10


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [5, 5]), (2, [5, 5])]):
        frame = spark.createDataFrame(rows, "vec_id long, x array<long>")
        assert whitening.whiten(frame, whitening.fit_whitening(frame)).count() == 0
