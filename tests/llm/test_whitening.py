"""Whitening against numpy's own eigenvectors. All vectors are made up."""

import numpy as np
import pytest

from llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def plain(rows, scale=256):
    kept = [(i, [int(np.floor(np.float64(np.float32(c)) * scale)) for c in v]) for i, v, _ in rows
            if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    distinct = np.array(sorted({tuple(x) for _, x in kept}), float)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return kept, distinct, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("rank, width", [(1, 5), (7, 7), (6, 9), (16, 16)])
def test_factor_has_the_matrix_and_its_eigenvectors(rank, width):
    rng = np.random.default_rng(rank)
    half = rng.normal(size=(width, rank)) * 10.0 ** -np.arange(rank)[None, :]
    factor = pivoted_cholesky(half @ half.T)
    assert factor.shape[1] <= rank
    assert np.allclose(factor @ factor.T, half @ half.T, atol=1e-14)
    turned = orthogonal_columns(factor)
    gram = turned.T @ turned
    scale = np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    assert np.abs((gram / scale)[~np.eye(len(gram), dtype=bool)]).max(initial=0) < 1e-13
    assert np.allclose(turned @ turned.T, half @ half.T, atol=1e-13)


def test_equals_numpy_on_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) * [3, 1, 0.5, 2, 0.1, 0.7] + 4).tolist(), "x") for i in range(300)]
    rows += [(1000 + i, rows[0][1], None) for i in range(200)]  # copies, which count once
    rows += [(7, None, "x"), (8, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (9, [float("nan")] + [0.0] * 5, "x"), (10, [float("inf")] * 6, "x"),
             (None, rows[1][1], "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    kept, distinct, values, vectors = plain(rows)
    fit = fit_whitening(df)
    assert fit.n == len(distinct) and fit.identity_error < 1e-9
    assert np.allclose(fit.variances, values[:4], rtol=1e-10)
    assert np.isclose(fit.total_variance, values.sum())
    assert np.allclose(np.abs((fit.axes * vectors[:, :4]).sum(0)), 1, atol=1e-12)
    got = sorted(((r.vec_id or -1, int(r.deviation), *np.abs(r.whitened).round(7)) for r in whiten(df, fit).collect()))
    mean, total = distinct.mean(0), distinct.sum(0).astype(int).tolist()
    want = sorted((i or -1, sum((fit.n * a - b) ** 2 for a, b in zip(x, total)),
                   *np.abs((np.array(x) - mean) @ vectors[:, :4] / np.sqrt(values[:4])).round(7)) for i, x in kept)
    assert len(got) == 501 and np.allclose(np.array(got, float), np.array(want, float), atol=1e-6)
    assert [g[:2] for g in got] == [w[:2] for w in want]


def test_large_numbers_stay_exact(spark):
    rows = [(1, [1e9, 0.0], None), (2, [-1e9, 1.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    fit = fit_whitening(df)
    assert [int(r.deviation) for r in whiten(df, fit).collect()] == [(2 * 256 * 10**9) ** 2 + 256**2] * 2


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [], None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]])
def test_tables_without_an_axis(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    fit = fit_whitening(df)
    assert len(fit.variances) == 0
    assert all(r.deviation == 0 and r.whitened == [] for r in whiten(df, fit).collect())
