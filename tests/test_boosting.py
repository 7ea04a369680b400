"""Boosted trees follow their definition and take a fixed number of passes over the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tablelab.models import boosting
from tablelab.models.boosting import Boosting, pack
from tablelab.models.growing import Bins


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x, flag = rng.normal(size=(2, 900)).round(1), rng.integers(0, 2, 900)
    y = x[0] * 5 + x[1] ** 2 + flag * x[0] + rng.normal(size=900)
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(y, *x, flag)], ["label", "a", "b", "c"])
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(table).select("label", "features").cache()


def _predictions(model, rows):
    return [r["prediction"] for r in model.transform(rows).select("prediction").collect()]


def test_predictions_equal_another_implementation(rows, tmp_path):
    other = GBTRegressor(maxIter=14, stepSize=0.1, maxDepth=3, minInstancesPerNode=8, maxBins=64).fit(rows)
    model = Boosting(14, 0.2, 3, min_samples_leaf=8, max_bins=64).fit(rows)
    assert _predictions(model, rows) == pytest.approx(_predictions(other, rows))
    assert model.errors_by_round(rows) == pytest.approx(other.evaluateEachIteration(rows, "squared"))
    PipelineModel([model]).write().save(str(tmp_path / "model"))
    assert _predictions(PipelineModel.load(str(tmp_path / "model")), rows) == _predictions(model, rows)


def test_histograms_add_up_alike_with_and_without_a_shuffle(rows, monkeypatch):
    settings = Boosting(3, 0.2, 4, min_samples_leaf=4, subsample=0.7)
    expected = _predictions(settings.fit(rows), rows)
    monkeypatch.setattr(boosting, "DRIVER_CELLS", 0)
    monkeypatch.setattr(boosting, "NODES_AT_ONCE", 3)
    assert _predictions(settings.fit(rows), rows) == pytest.approx(expected)


def test_a_round_takes_one_job_for_each_level_and_one_for_its_scores(spark, rows):
    spark.sparkContext.setJobGroup("boosting", "boosting")
    Boosting(6, 0.2, 2).fit(rows)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 6 * (2 + 1) + 5


def test_few_rows_are_not_spread_over_every_core(spark):
    rows = spark.range(200).select(F.array(F.col("id").cast("double")).alias("x"), F.col("id").cast("double").alias("label"))
    packed = pack(rows.repartition(8), Bins([[50.5, 100.5]]), 1)
    assert packed.getNumPartitions() == 1
    assert sum(len(label) // 8 for _, _, _, label, _ in packed.collect()) == 200
