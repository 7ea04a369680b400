"""Model and operator invariants on rows built by the tests: saved pipelines reload to
identical predictions, fitted statistics never see test rows, histogram counts add up, and
de-duplication is idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablelab.models import regressors as R
from tablelab.models.prepare import FeatureSpec, prepare
from tablelab.operators.cleaning import dedupe
from tablelab.operators.profile import histogram

SPEC = FeatureSpec(lenient=["ram_gb"], numeric=["inches", "ram_gb"], categorical=["typename"])


def _listings(spark, n=200):
    rows = []
    for i in range(n):
        ram = ["8GB", "16 GB", "4gb", None][i % 4]
        inches = None if i % 11 == 0 else 12.0 + (i % 7)
        price = 300.0 + 40 * (i % 7) + (100.0 if ram == "16 GB" else 0.0) + (i % 3)
        rows.append((i, ["Notebook", "Gaming", "Ultrabook"][i % 3], inches, ram, price))
    return spark.createDataFrame(rows, "listing_id long, typename string, inches double, ram string, price double")


def test_saved_pipeline_predicts_identically(spark):
    prep = prepare(_listings(spark), SPEC, with_vector=True)
    for kind in ("linear", "decision_tree"):
        fitted = PipelineModel([*prep.stages.stages, R.fit(prep, kind)])
        path = os.path.join(tempfile.mkdtemp(prefix="model-"), kind)
        fitted.write().overwrite().save(path)
        loaded = PipelineModel.load(path)
        raw = _listings(spark).drop("price")
        a = {r["listing_id"]: r["prediction"] for r in fitted.transform(raw).select("listing_id", "prediction").collect()}
        b = {r["listing_id"]: r["prediction"] for r in loaded.transform(raw).select("listing_id", "prediction").collect()}
        assert a == b and len(a) == 200


def test_fill_values_come_from_training_rows_only(spark):
    prep = prepare(_listings(spark), SPEC)
    fills = prep.stages.stages[1].state
    train_mean = prep.train.select(F.avg(F.col("inches"))).first()[0]
    raw_train_mean = (
        prep.data.filter("split = 'train'").select("listing_id").join(_listings(spark), "listing_id").agg(F.avg("inches")).first()[0]
    )
    assert fills["inches"] == raw_train_mean
    assert abs(train_mean - raw_train_mean) < 1e-9


def test_linear_model_beats_the_mean(spark):
    prep = prepare(_listings(spark), SPEC)
    model = R.fit(prep, "linear")
    scored = model.transform(prep.data)
    mean = prep.train.agg(F.avg("label")).first()[0]
    err = scored.agg(F.sum((F.col("label") - F.col("prediction")) ** 2).alias("m"), F.sum((F.col("label") - F.lit(mean)) ** 2).alias("b")).first()
    assert err["m"] < err["b"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=40))
def test_histogram_counts_sum_to_non_null(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    non_null = sum(v is not None for v in values)
    if non_null == 0:
        assert histogram(df, "v", 7).count() == 0
        return
    rows = histogram(df, "v", 7).collect()
    assert len(rows) == 7
    assert sum(r["count"] for r in rows) == non_null


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None])), min_size=1, max_size=30))
def test_dedupe_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    once = sorted(map(tuple, dedupe(df).collect()), key=str)
    twice = sorted(map(tuple, dedupe(dedupe(df)).collect()), key=str)
    assert once == twice == sorted(set(rows), key=str)
