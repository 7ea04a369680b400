"""Whitened vectors against a direct computation in numpy."""

from __future__ import annotations

import numpy as np

from tablelab.llm.whitening import refined_eigenvectors, whiten_vectors

VECTORS = "vec_id long, embedding array<double>, steps string"


def test_eigenvectors_are_exact_with_clusters_and_null_space():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    values = np.array([9.0, 5, 5, 5, 3, 3 - 1e-9, 2, 1, 1e-3, 1e-3, 1e-7] + [0.0] * 13)
    matrix = (basis * values) @ basis.T
    found, vectors = refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-14 * 9 * 3
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-15 * 4
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert abs(abs(vectors[:, 0] @ basis[:, 0]) - 1) < 1e-14


def test_whitened_vectors_match_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 20)) * np.linspace(0.1, 2, 20) + 100
    rows = [(i, v.tolist(), "s") for i, v in enumerate(x)] + [(1000 + i, x[7].tolist(), "s") for i in range(300)]  # many copies count once
    odd = [(1, None, None), (2, [1.0] * 19 + [None], None), (3, [float("nan")] * 20, None), (4, [float("inf")] * 20, None), (5, [1.0, 2.0], None), (6, [], None)]
    out, fitted = whiten_vectors(spark.createDataFrame(rows + odd + [(None, x[3].tolist(), None)], VECTORS))
    got = out.collect()
    assert len(got) == 801 and fitted.identity_error < 1e-12
    steps = np.floor(x * 64).astype(int)
    different = np.unique(steps, axis=0)
    n, centred = len(different), different - different.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    assert fitted.count == n and np.allclose(fitted.explained, values / (centred**2).sum() * n, rtol=1e-10)
    want = (steps - different.mean(0)) @ directions / np.sqrt(values)
    by_id = {r["vec_id"]: r for r in got}
    whitened = np.array([by_id[i]["whitened"] for i in range(500)])
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-8)
    assert by_id[1000]["whitened"] == by_id[7]["whitened"] and by_id[None]["whitened"] == by_id[3]["whitened"]
    sums = [int(s) for s in different.sum(0)]
    assert [by_id[i]["deviation"] for i in range(500)] == [sum((n * int(a) - s) ** 2 for a, s in zip(v, sums)) for v in steps]


def test_equal_vectors_and_empty_tables(spark):
    out, fitted = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")], VECTORS))
    assert [(r["deviation"], r["whitened"]) for r in out.collect()] == [(0, []), (0, [])] and fitted.identity_error == 0
    out, fitted = whiten_vectors(spark.createDataFrame([], VECTORS))
    assert fitted is None and out.count() == 0


def test_huge_entries_do_not_overflow(spark):
    out, fitted = whiten_vectors(spark.createDataFrame([(1, [1e300, 0.0], "a"), (2, [-1e300, 1.0], "a"), (3, [0.0, 0.5], "a")], VECTORS))
    assert {r["vec_id"]: r["deviation"] for r in out.collect()}[1] is None and fitted.count == 3
