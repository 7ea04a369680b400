"""Written tables come back unchanged, streams resume, and shared work gives the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tablelab.operators.encoding import encode_label
from tablelab.queries import modeling, preparation
from tablelab.session import artifacts_dir
from tablelab.sources.tables import read_clean_listings


def rows_of(df, columns):
    return sorted(map(repr, map(tuple, df.select(columns).collect())))


def test_table_without_sparse_columns_is_written(spark, sf_dir):
    report = {r["column"]: r["kept"] for r in preparation.drop_sparse_columns(spark, sf_dir).collect()}
    written = spark.read.parquet(f"{artifacts_dir(spark, sf_dir)}/listings_without_sparse_columns")
    assert set(written.columns) == {c for c, kept in report.items() if kept}
    assert written.count() == read_clean_listings(spark, sf_dir).count()


def test_codes_of_more_levels_than_a_plan_could_hold(spark):
    rows = spark.range(12_000).select(F.concat(F.lit("Level "), F.lpad("id", 5, "0")).alias("v"), "id").union(spark.createDataFrame([("Zz", 12_000), (None, 12_001)], "v string, id long"))
    assert encode_label(rows, ["v"]).where("v_code <> id").count() == 0


def test_tree_models_learn_despite_mis_keyed_prices(spark, sf_dir):
    price = read_clean_listings(spark, sf_dir).select("listing_id", F.col("price").alias("y"))
    r2 = "1 - sum(pow(y - prediction, 2)) / (count(1) * var_pop(y))"
    tree, forest = (f(spark, sf_dir).join(price, "listing_id").selectExpr(r2).first()[0] for f in (modeling.decision_tree, modeling.random_forest))
    assert tree > 0 and forest > tree - 0.05
