"""Gradients of the iterative models are sums over rows that are packed once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.models.iterative import cosine_of_turns, fit_mlp, fit_svr, gradient_sum, pack_rows


def test_gradient_is_the_sum_over_all_rows(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(5000, 3))
    mean, std = rows[:, :2].mean(0), rows[:, :2].std(0)
    df = spark.createDataFrame(rows.tolist(), "a double, b double, label double").repartition(40)
    blocks = pack_rows(df, ["a", "b"], mean, std)
    assert blocks.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    got = gradient_sum(blocks, 2, lambda x, y: x.T @ y, 2)
    assert got == pytest.approx(((rows[:, :2] - mean) / std).T @ rows[:, 2])
    blocks.unpersist()


@pytest.mark.parametrize("fit", [fit_svr, fit_mlp])
def test_rows_are_read_once_not_in_every_step(spark, fit):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    line = spark.range(400).select((F.col("id") / 100).alias("x"), (F.col("id") / 50 + 3).alias("label"))
    model = fit(line.mapInPandas(counted, line.schema), ["x"], iterations=40)
    assert read.value <= 5 * 400
    assert all(np.isfinite(r["prediction"]) for r in model.transform(line).collect())


def test_fast_cosine_equals_numpys():
    turns = np.r_[np.linspace(-40, 40, 100_001), np.arange(-8, 9) / 4]
    assert np.abs(cosine_of_turns(turns.copy()) - np.cos(2 * np.pi * turns)).max() < 1e-12
