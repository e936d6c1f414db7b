"""Whitening on small made-up vectors, against the covariance's eigenvectors found directly."""

import numpy as np
import pytest

from vitrina.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, vector string"


def frame(spark, rows):
    return spark.createDataFrame([(i, x, "another column") for i, x in enumerate(rows)], SCHEMA).repartition(5).select("vec_id", "embedding")


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_updates_keep_the_spectrum(size):
    r = np.random.default_rng(size)
    for rows in (r.integers(-99, 99, (60, size)), np.eye(size, dtype=int) * 5, np.repeat(r.integers(0, 3, (3, size)), 9, 0), r.integers(0, 2, (size, size)) * 10**6):
        found, parts = whitening.Spectrum.empty(size), []
        for part in np.array_split(rows, 3):
            parts.append(whitening.Spectrum.empty(size))
            if len(part):
                parts[-1].add_block(part)
        for part in parts:
            found.add(part.n, part.sums, part.scatter_rows())
        centred = rows - rows.mean(0)
        scale = max(1.0, np.abs(found.values).max())
        assert np.allclose(found.vectors * found.values @ found.vectors.T / scale, centred.T @ centred / scale, atol=1e-13)
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-13)
        assert (found.n, found.sums.tolist()) == (len(rows), rows.sum(0).tolist())


def test_secular_roots_lie_between_the_poles():
    poles, weights = np.array([0.0, 1e-9, 1.0, 5.0]), np.array([1e-20, 3.0, 1e-16, 2.0])
    roots, beyond = whitening.secular_roots(poles, weights)
    assert (beyond.diagonal() > 0).all() and (beyond[range(3), range(1, 4)] < 0).all()
    assert np.allclose(np.sort(roots), np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights))), atol=1e-14)


def test_whitened_vectors_equal_a_direct_computation(spark):
    r = np.random.default_rng(3)
    good = (r.normal(size=(300, 6)) * [1, 0.5, 0.2, 0.1, 0.05, 0.01]).astype(np.float32)
    good = np.vstack([good, np.repeat(good[:2], 200, 0)])
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    vectors = whitening.whole_vectors(frame(spark, [*good.tolist(), *odd]))
    model = whitening.fit(vectors, 4)
    got = {x["vec_id"]: x for x in whitening.whitened(vectors, model).collect()}
    x = np.floor(good.astype(float) * 256).astype(int)
    once = np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(once.T, bias=True))
    wanted = (x - once.mean(0)) @ turn[:, :1:-1] / np.sqrt(values[:1:-1])
    found = np.array([got[i]["whitened"] for i in range(len(x))])
    assert set(got) == set(range(len(x))) and model.n == len(once)
    assert np.allclose(found * np.sign((found * wanted).sum(0)), wanted, atol=1e-10)
    assert np.allclose(model.explained, values[:1:-1] / values.sum(), rtol=1e-12) and model.identity_error < 1e-10
    assert [got[i]["deviation"] for i in range(len(x))] == ((len(once) * x - once.sum(0)) ** 2).sum(1).tolist()


def test_deviations_too_large_for_a_long_are_null():
    block = np.array([[3], [10**9]])
    assert whitening.deviations(block, 10**4, np.array([1])) == [(3 * 10**4 - 1) ** 2, None]


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [None], [[1.0, 2.0]] * 3):
        vectors = whitening.whole_vectors(frame(spark, rows))
        model = whitening.fit(vectors, 4)
        assert model is None or [x["whitened"] for x in whitening.whitened(vectors, model).collect()] == [[]] * 3
