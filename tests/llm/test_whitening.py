"""Whitened embeddings equal those of a dense eigenvalue decomposition."""

import numpy as np
import pytest

from atelier.llm import whitening


def plain_whitening(rows, wanted):
    x = np.floor(64 * np.array(rows)) + 10**6
    apart = x - x.mean(axis=0)
    covariance = apart.T @ apart / len(x)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    return apart @ vectors / np.sqrt(values), values / np.trace(covariance), np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)


def compare(found, rows, ids, wanted):
    white, explained, deviation = plain_whitening(rows, wanted)
    got = np.array([found[i].whitened for i in ids])
    signs = np.sign((got * white).sum(axis=0))
    assert np.allclose(got * signs, white, atol=1e-9)
    assert np.allclose(found[ids[0]].explained, explained, rtol=1e-12)
    assert [found[i].deviation for i in ids] == deviation.astype(int).tolist()
    assert found[ids[0]].n == len(rows) and found[ids[0]].identity_error < 1e-12


def test_lengths_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 4096)
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(3)
    long = (rng.normal(size=(300, 40)) * np.linspace(3, 0.5, 40)).tolist()
    short = rng.normal(size=(50, 3)).tolist()
    long += long[:20]
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [1.0] * 39, [1e300] * 40]
    rows = list(enumerate([*long, *short, *odd, [1.0] * 5, [1.0] * 5]))
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<double>, n int")
    found = {r.vec_id: r for r in whitening.whiten(frame, wanted=8, shift=10**6).collect()}
    compare(found, long, range(320), 8)
    compare(found, short, range(320, 370), 3)
    assert sorted(found)[370:] == [376, 377]
    assert found[376].whitened == [] and found[376].deviation == 0
    assert whitening.whiten(frame.limit(0)).count() == 0


@pytest.mark.parametrize("spectrum", ["falling", "flat", "equal"])
def test_solver_reaches_double_precision_in_few_passes(spectrum):
    rng = np.random.default_rng(1)
    length = 300
    values = {"falling": 1 / np.arange(1.0, length + 1), "flat": np.linspace(2, 1, length), "equal": np.repeat([4.0, 1.0], [20, length - 20])}[spectrum]
    turn = np.linalg.qr(rng.normal(size=(length, length)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.jacobi_davidson(matrix, length, 12)
    assert np.allclose(found, values[:12], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - found * vectors, axis=0).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
