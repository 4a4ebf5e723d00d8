"""Whitening of embeddings against numpy."""

import math
import random

import numpy as np
import pytest

from mergeset.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def made_up_vectors(n, size, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, size)) * np.linspace(0.2, 3, size) @ np.linalg.qr(rng.standard_normal((size, size)))[0]).astype(np.float32)


@pytest.mark.parametrize("vectors", [
    made_up_vectors(200, 24),
    made_up_vectors(10, 24),
    np.repeat(made_up_vectors(5, 6), 20, axis=0),
    np.eye(9, dtype=np.float32),
    np.where(np.arange(8) < 2, made_up_vectors(60, 8), 0.5).astype(np.float32),
])
def test_updates_give_the_spectrum(vectors):
    state, other = whitening.Spectrum.empty(vectors.shape[1]), whitening.Spectrum.empty(vectors.shape[1])
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    for i, row in enumerate(x):
        (state if i % 3 else other).shift(1, row)
    state.combine(other)
    apart = x - x.mean(axis=0)
    squares = apart.T @ apart
    assert state.n == len(x) and (state.sums == x.sum(axis=0)).all()
    assert np.allclose(state.vectors.T @ state.vectors, np.eye(len(squares)), atol=1e-10)
    assert np.allclose(state.vectors * state.values @ state.vectors.T, squares, atol=1e-9 * np.abs(squares).max())


def test_whitened_embeddings(spark):
    good = made_up_vectors(300, 24)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(7, good[7].tolist()), (900, good[9].tolist()), (None, good[3].tolist())]
    odd = [(901, None), (902, []), (903, [None] * 24), (904, [math.nan] * 24), (905, [math.inf] + [0.0] * 23), (906, [1.0, 2.0])]
    random.Random(2).shuffle(rows)
    got = whitening.whiten(spark.createDataFrame([(*row, "x", 1) for row in rows + odd], SCHEMA).repartition(7)).collect()
    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    x = np.unique(x, axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == len(rows) * 16
    by_vector = {}
    for r in got:
        by_vector.setdefault(r.vec_id, {}).setdefault(r.component, set()).add(round(r.whitened, 9))
        assert r.n == n and math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    signs = {}
    for i, vector in enumerate(good):
        mine = np.floor(vector.astype(float) * 64).astype(np.int64) + 1_000_000
        expected = (mine * n - sums) / n @ vectors / np.sqrt(values)
        assert {r.deviation for r in got if r.vec_id == i} == {int(((mine * n - sums) ** 2).sum())}
        for component in range(1, 17):
            (value,) = by_vector[i][component]
            sign = signs.setdefault(component, np.sign(value * expected[component - 1]))
            assert math.isclose(value, sign * expected[component - 1], abs_tol=1e-7)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)).collect() == []
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 5.0], "x", 1), (2, [2.0, 5.0], "x", 1)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in flat) == [(1, 1, 1, 1), (2, 1, 1, 1)]
