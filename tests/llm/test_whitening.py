import math

import numpy as np
import pytest

from footfall.llm import whitening
from footfall.llm.whitening import fit_whitening, leading_eigenvectors, usable_vectors, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def table(spark, vectors, more=()):
    return spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(vectors)] + list(more), SCHEMA)


def test_whitened_values_equal_those_of_the_whole_covariance(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_000, 40)) @ np.diag(np.linspace(1, 3, 40)) + 50
    odd = [(9_000, None, "x"), (9_001, [math.nan] * 40, "x"), (9_002, [None] * 40, "x"), (9_003, [math.inf] * 40, "x"), (None, vectors[0].tolist(), "x")]
    monkeypatch.setattr(whitening, "SUMS", 2)
    rows = usable_vectors(table(spark, vectors, odd)).repartition(6)
    found, error = fit_whitening(rows, 5)
    everything = np.vstack((vectors, vectors[:1]))
    values, own = np.linalg.eigh(np.cov(everything.T, bias=True))
    values, own = values[::-1][:5], own[:, ::-1][:, :5]
    assert found.count == 4_001 and error < 1e-9
    assert np.allclose(found.values, values, rtol=1e-12) and np.allclose(found.explained * found.total, values)
    own *= np.sign((own * found.vectors).sum(0))
    assert np.abs(own - found.vectors).max() < 1e-9
    got = {r.vec_id: r.whitened for r in whiten(rows, found).collect()}
    assert len(got) == 4_001
    expected = (everything - everything.mean(0)) @ own / np.sqrt(values)
    assert np.allclose([got[k] for k in range(4_000)], expected[:4_000], atol=1e-7)


def test_filter_finds_close_and_equal_eigenvalues():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    values = np.concatenate(([9.0, 4.0, 4.0, 3.0, 2.9999], np.linspace(2.5, 1, 295)))
    matrix = turn * values @ turn.T
    passes = []
    found, vectors = leading_eigenvectors(lambda q: passes.append(1) or matrix @ q, 300, 5)
    assert np.allclose(found, values[:5], rtol=1e-12) and len(passes) < 150
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10
    assert np.allclose(np.abs((turn[:, [0, 3, 4]] * vectors[:, [0, 3, 4]]).sum(0)), 1, atol=1e-9)


def test_few_or_equal_vectors(spark):
    one = np.ones((1, 6))
    assert fit_whitening(usable_vectors(table(spark, one))) is None
    assert fit_whitening(usable_vectors(table(spark, np.repeat(one, 9, 0)))) is None
    assert fit_whitening(usable_vectors(table(spark, one).limit(0))) is None
    assert fit_whitening(usable_vectors(table(spark, np.zeros((3, 0))))) is None
    found, error = fit_whitening(usable_vectors(table(spark, np.vstack((one, 2 * one, one * 4)))))
    assert len(found.values) == 1 and error < 1e-9 and abs(found.explained[0] - 1) < 1e-12
    with pytest.raises(ValueError, match="from 1 to 6 entries"):
        fit_whitening(usable_vectors(table(spark, one, [(7, [1.0], "x")])))
