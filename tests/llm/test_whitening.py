"""Whitened vectors, compared with components computed directly from the covariance."""

import numpy as np

from revflow.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, v array<double>").repartition(3)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    # A mean far larger than the spread, and spreads of very different size.
    points = rng.normal(size=(400, 6)) * [100, 10, 5, 1, 0.1, 0.01] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1e6
    rows = frame(spark, points)
    fitted = fit_whitening(rows, "v")
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(points))
    assert np.allclose(fitted.variances, values[::-1], rtol=1e-6)
    assert np.allclose(np.abs(np.sum(fitted.components * vectors.T[::-1], axis=1)), 1, atol=1e-6)
    assert identity_error(rows, fitted, "v") < 1e-9
    out = whiten(rows.selectExpr("id", "v", "'old' as whitened"), fitted, "v").orderBy("id").collect()
    found = np.array([r["whitened"] for r in out])
    assert np.allclose(found.T @ found / len(found), np.eye(6), atol=1e-9)


def test_dependent_and_constant_dimensions_add_no_component(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-30, 30, size=(200, 3))
    points = np.column_stack([base, base[:, 0] + base[:, 1], np.full(200, 7)]) + 1000000
    fitted = fit_whitening(frame(spark, points), "v")
    assert len(fitted.components) == 3
    assert fitted.sums.tolist() == points.sum(axis=0).tolist()
    assert identity_error(frame(spark, points), fitted, "v") < 1e-9


def test_odd_rows_are_dropped(spark):
    odd = [None, [1, None], [float("nan"), 1], [float("inf"), 0], [1, 2, 3], []]
    kept = usable_vectors(frame(spark, [*odd, [1, 2], [3, 5], [3, 5]]), "v")
    assert sorted(r["id"] for r in kept.collect()) == [6, 7, 8]


def test_equal_rows_have_no_component_and_no_rows_no_fit(spark):
    same = frame(spark, [[1, 2]] * 5)
    fitted = fit_whitening(same, "v")
    assert len(fitted.components) == 0 and identity_error(same, fitted, "v") == 0
    assert [r["whitened"] for r in whiten(same, fitted, "v").collect()] == [[]] * 5
    assert fit_whitening(usable_vectors(frame(spark, [None]), "v"), "v") is None
