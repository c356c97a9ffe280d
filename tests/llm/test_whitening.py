import math

import numpy as np
import pytest

from scorewright.llm.whitening import eigen_components, polar_factor, whitened_components


def symmetric(values, seed=0):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return basis * values @ basis.T


def test_polar_factor_keeps_the_signs_of_the_eigenvalues():
    a = symmetric([5.0, 1e-9, -1e-7, -3.0])
    factor = polar_factor(a)
    assert np.allclose(factor @ factor, np.eye(4), atol=1e-12)
    assert np.trace(factor) == pytest.approx(0, abs=1e-12) and np.linalg.eigvalsh(factor @ a).min() >= -1e-12


@pytest.mark.parametrize(
    "values", [[1.0], [3.0, 2.0, 1.0], [2.0, 2.0, 2.0], [4.0, 4.0, 1.0, 0.0, 0.0], [1e9, 1.0, 1e-3], [0.0, 0.0], list(np.linspace(30, 110, 64)), [1 + 1e-9, 1.0, 1 - 1e-9]]
)
def test_components_are_eigenvectors(values):
    a = symmetric(np.array(values), len(values))
    found, vectors = eigen_components(a)
    scale = max(1.0, max(values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * scale * len(values))


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0.0, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, whitened double, n int")


def test_whitened_rows_equal_a_plain_computation(spark):
    pick = np.random.default_rng(4)
    rows = (pick.standard_normal((90, 5)) @ pick.standard_normal((5, 5))).astype(np.float32).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], []]
    found = whitened_components(table(spark, [*odd, *rows]).repartition(4), components=3).collect()
    x = np.floor(64 * np.array(rows, np.float64)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 90)
    assert len(found) == 270 and {r.n for r in found} == {90}
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9
    for k in (1, 2, 3):
        mine = {r.vec_id - len(odd): r for r in found if r.component == k}
        expected = centred @ vectors[:, -k] / math.sqrt(values[-k])
        sign = np.sign(expected[0] * mine[0].whitened)
        assert np.allclose([mine[i].whitened for i in range(90)], sign * expected, atol=1e-9)
        assert mine[0].explained == pytest.approx(values[-k] / values.sum())
        assert [mine[i].deviation for i in range(90)] == [sum(int(90 * a - s) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]


def test_tables_without_variance(spark):
    assert whitened_components(table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    assert whitened_components(table(spark, [None, None])).count() == 0
    assert whitened_components(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    flat = whitened_components(table(spark, [[1.0, 2.0], [1.0, 3.0], [1.0, 3.0], None])).collect()
    assert [r.component for r in flat] == [1, 1, 1] and sum(r.whitened for r in flat) == pytest.approx(0, abs=1e-9)
