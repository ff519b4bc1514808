"""Whitening against dense linear algebra. All vectors are made up for the tests."""

import numpy as np
import pytest

from tenderlake.llm.whitening import fit_whitening, identity_error, is_usable, principal_components, whiten

RNG = np.random.default_rng(3)
SPREAD = RNG.standard_normal((500, 40)) * RNG.uniform(0.1, 10, 40)


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(SPREAD.T),
        np.cov(RNG.standard_normal((6, 30)).T),
        np.eye(20),
        np.diag([5.0] * 10 + [1.0] * 30),
        np.diag(1.0 / np.arange(1, 41) ** 4),
        np.ones((1, 1)),
        np.zeros((4, 4)),
    ],
    ids=["spread", "few rows", "equal", "two values", "steep", "one dimension", "no variance"],
)
def test_components_are_the_largest_eigenvectors(matrix):
    values, vectors = principal_components(matrix, 12)
    dense = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(12, (dense > 1e-8 * dense[0]).sum() if dense[0] else 0)
    assert np.allclose(values, dense[: len(values)], atol=1e-12 * max(dense[0], 1))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(dense[0], 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)


def test_vectors_far_from_zero_are_whitened(spark):
    shifted = (SPREAD[:, :6] * 100).astype(int) + 1_000_000
    rows = [(k, v.tolist(), "x") for k, v in enumerate(shifted)]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>, products string").repartition(5)
    fitted = fit_whitening(vectors, "x", 4)
    assert fitted.count == 500 and (fitted.sums == shifted.sum(axis=0)).all()
    placed = whiten(vectors, "x", fitted)
    assert placed.columns == ["vec_id", "x", "products", "whitened"]
    got = np.array([row.whitened for row in sorted(placed.collect())])
    values, axes = np.linalg.eigh(np.cov(shifted.T, bias=True))
    want = (shifted - shifted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert identity_error(placed) < 1e-10


def test_odd_vectors(spark):
    rows = [[1.0, 2.0], None, [1.0, None], [float("nan"), 0.0], [float("inf"), 0.0], [], [3.0, 2.0]]
    vectors = spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "vec_id long, v array<double>")
    usable = vectors.filter(is_usable("v"))
    assert sorted(row.vec_id for row in usable.collect()) == [0, 6]
    placed = whiten(usable, "v", fit_whitening(usable, "v"))
    assert sorted(abs(row.whitened[0]) for row in placed.collect()) == [1.0, 1.0]
    for few in (usable.limit(1), usable.limit(0)):
        placed = whiten(few, "v", fit_whitening(few, "v"))
        assert [row.whitened for row in placed.collect()] == [[]] * few.count()
        assert identity_error(placed) == 0
