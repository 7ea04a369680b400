"""Trees of any depth take few passes over the rows, wherever their branches begin."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from tablelab.models import regressors as R


def _rows(spark, label, *features):
    names = [f"x{i}" for i in range(len(features))]
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(label, *features)], ["label", *names])
    return VectorAssembler(inputCols=names, outputCol="features").transform(table).select("label", "features").cache()


def _predictions(model, rows):
    return [r["prediction"] for r in model.transform(rows).select("prediction").collect()]


def test_a_deep_tree_takes_few_jobs(spark):
    x = np.arange(120) % 30
    rows = _rows(spark, 3.0 ** x, x)  # the best split always takes off the highest value
    spark.sparkContext.setJobGroup("deep tree", "deep tree")
    model = R.tree_estimator("random_forest", {"n_estimators": 1, "max_depth": None, "min_samples_leaf": 1}).fit(rows)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("deep tree")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(set(_predictions(model, rows))) > 15 and len(jobs) < 20


def test_splits_are_the_best_ones(spark):
    rng = np.random.default_rng(1)
    x, flag = rng.integers(0, 9, 200), rng.integers(0, 2, 200)
    y = np.where(x > 5, 40, 0) + flag * x + rng.normal(0, 1, 200)
    errors = {}
    for f, v in enumerate((x, flag)):
        for cut in np.unique(v)[:-1]:
            sides = [y[v <= cut], y[v > cut]]
            if min(map(len, sides)) >= 5:
                errors[f, cut] = sum(((s - s.mean()) ** 2).sum() for s in sides)
    f, cut = min(errors, key=errors.get)
    right = (x, flag)[f] > cut
    rows = _rows(spark, y, x, flag)
    got = _predictions(R.tree_estimator("decision_tree", {"max_depth": 1, "min_samples_leaf": 5}).fit(rows), rows)
    assert got == pytest.approx(np.where(right, y[right].mean(), y[~right].mean()).tolist())


def test_branches_grow_the_same_from_any_size(spark, monkeypatch):
    from tablelab.models import growing

    rng = np.random.default_rng(2)
    x = rng.normal(size=(3, 600)).round(1)
    rows = _rows(spark, x[0] * 5 + x[1] ** 2 + rng.normal(size=600), *x, x[2] > 0)
    settings = {"n_estimators": 4, "max_depth": None, "min_samples_leaf": 3}
    at_once = _predictions(R.tree_estimator("random_forest", settings).fit(rows), rows)
    monkeypatch.setattr(growing, "BRANCH_ROWS", 60)
    assert _predictions(R.tree_estimator("random_forest", settings).fit(rows), rows) == pytest.approx(at_once)
