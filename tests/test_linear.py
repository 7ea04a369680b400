"""Sums for linear models are the same however many features there are."""

from __future__ import annotations

import numpy as np
import pytest

from tablelab.models import linear as L


def test_matrix_sums_equal_column_sums(spark, monkeypatch):
    rows = [(float(i), None if i % 7 == 0 else float(i % 5), i % 3 == 0, None if i % 11 == 0 else i * 0.5) for i in range(90)]
    table = spark.createDataFrame(rows, "`a.b` double, c double, d boolean, y double").repartition(3)
    expected = L.gram(table, ["a.b", "c", "d"], "y")
    monkeypatch.setattr(L, "SQL_FEATURES", 0)
    got = L.gram(table, ["a.b", "c", "d"], "y")
    assert (got.n, got.yy) == pytest.approx((expected.n, expected.yy))
    assert np.allclose(got.zz, expected.zz) and np.allclose(got.zy, expected.zy)


def test_many_features_take_no_aggregate_for_each_pair(spark, monkeypatch):
    monkeypatch.setattr(L, "gram_aggs", None)
    table = spark.createDataFrame([tuple(float(i * j % 7) for j in range(31)) for i in range(40)], [f"x{i}" for i in range(31)])
    assert L.gram(table, [f"x{i}" for i in range(30)], "x30").n == 40
