"""Whitening against numpy's eigenvectors on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n int"


def _vectors(count, size, seed=1):
    chosen = np.random.default_rng(seed)
    return (chosen.normal(size=(count, size)) @ chosen.normal(size=(size, size))).astype(np.float32).tolist()


def _check(spark, rows, components=16):
    found = whitened_components(spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA), components=components).collect()
    good = [(i, [int(np.floor(64.0 * c)) + 1_000_000 for c in v]) for i, v in rows
            if v and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in good}))
    n, totals = len(fit), fit.sum(axis=0)
    centred = fit - totals / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int((values > values[0] * 1e-9).sum()))
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c + 1) for i, _ in good for c in range(kept))
    signs = {}
    by_id = dict(good)
    for r in found:
        x, c = by_id[r.vec_id], r.component - 1
        assert (r.n, int(r.deviation)) == (n, sum((n * a - int(s)) ** 2 for a, s in zip(x, totals)))
        expected = (np.array(x) - totals / n) @ directions[:, c] / np.sqrt(values[c])
        signs.setdefault(c, 1 if expected * r.whitened > 0 else -1) if abs(expected) > 1e-3 else None
        assert r.whitened == pytest.approx(signs.get(c, 1) * expected, abs=1e-6)
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-8)
        assert r.identity_error < 1e-8


def test_components(spark):
    rows = list(enumerate(_vectors(80, 20)))
    rows += [(100, rows[3][1]), (3, rows[3][1]), (101, None), (102, [None] * 20), (103, [float("nan")] * 20),
             (104, [float("-inf")] + [0.0] * 19), (105, []), (106, [500.0] * 20)]
    _check(spark, rows)


def test_vectors_of_few_dimensions(spark):
    _check(spark, [(i, [a, 2.0, 0.0, b]) for i, (a, b) in enumerate(_vectors(30, 2))])


def test_without_spread_or_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], 1)] * 3, SCHEMA)
    assert whitened_components(one).count() == 0 and whitened_components(one.limit(0)).count() == 0
    with pytest.raises(Exception, match="differ in length"):
        whitened_components(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], SCHEMA)).collect()


def test_small_eigenvalues_are_accurate():
    scales = 10.0 ** -np.arange(8)
    turned, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(8, 8)))
    graded = scales[:, None] * (turned * np.arange(1, 9)) @ turned.T * scales
    factor, order = pivoted_cholesky(graded)
    assert np.allclose(factor @ factor.T, graded[order][:, order])
    columns = orthogonal_columns(factor)
    lengths = (columns ** 2).sum(axis=0)
    assert np.prod(lengths) == pytest.approx(np.prod(scales ** 2) * np.prod(np.arange(1, 9)), rel=1e-9)
    products = columns.T @ columns / np.sqrt(np.outer(lengths, lengths))
    assert np.abs(products - np.eye(8)).max() < 1e-12
