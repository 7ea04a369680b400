"""Classifiers give proper probabilities, survive saving, and are measured exactly."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from tablelab.operators.evaluation import classification_metrics

LABELS = ["A", "B", "C"]


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(3)
    rows = [(LABELS[i % 3], float(rng.normal(3 * (i % 3), 1)), float(rng.normal())) for i in range(240)]
    table = spark.createDataFrame(rows, "kind string, x double, y double")
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(table).cache()


def test_metrics_equal_counting_every_pair(spark):
    rng = np.random.default_rng(5)
    rows = []
    for model in ("m", "n"):
        for _ in range(60):
            shares = np.round(rng.dirichlet([1, 1, 1]), 1)
            rows.append((model, LABELS[rng.integers(3)], LABELS[int(shares.argmax()) % 2], *map(float, shares)))
    table = spark.createDataFrame(rows, "model string, actual string, predicted string, a double, b double, c double")
    got = {r["model"]: r for r in classification_metrics(table, ["model"], "actual", "predicted", dict(zip(LABELS, "abc"))).collect()}
    for model in ("m", "n"):
        mine = [r for r in rows if r[0] == model]
        f1 = areas = 0.0
        for i, label in enumerate(LABELS):
            both = sum(r[1] == r[2] == label for r in mine)
            actual, predicted = (sum(r[k] == label for r in mine) for k in (1, 2))
            f1 += actual * 2 * both / (actual + predicted) / len(mine)
            inside, outside = ([r[3 + i] for r in mine if (r[1] == label) == own] for own in (True, False))
            areas += np.mean([(p > q) + (p == q) / 2 for p in inside for q in outside]) / 3
        assert got[model]["n"] == 60
        assert got[model]["accuracy"] == pytest.approx(np.mean([r[1] == r[2] for r in mine]))
        assert got[model]["f1_weighted"] == pytest.approx(f1)
        assert got[model]["auc"] == pytest.approx(areas)
