"""Delimited text round trips, name cleaning and de-duplication, on rows built by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablelab.operators.cleaning import dedupe
from tablelab.sources.files import clean_column_names, read_csv, write_csv


def test_csv_tokens_and_inference(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write(",Company,Price,Ram\n0,Alturo,10.5,8GB\n1,NA,N/A,\n2,\"Norvik, Ltd\",3,16GB\n")
    df = clean_column_names(read_csv(spark, path))
    assert df.columns == ["company", "price", "ram"]
    rows = [tuple(r) for r in df.orderBy("price").collect()]
    assert rows == [(None, None, None), ("Norvik, Ltd", 3.0, "16GB"), ("Alturo", 10.5, "8GB")]
    out = os.path.join(folder, "out")
    write_csv(df, out)
    again = read_csv(spark, out)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str)


def test_clean_column_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        clean_column_names(df)


def test_dedupe_keeps_first_last_or_none(spark):
    df = spark.createDataFrame([(1, "x", 1), (1, "x", 2), (2, "y", 3), (3, None, 4), (3, None, 5)], "k int, v string, t int")
    first = {tuple(r) for r in dedupe(df, ["k", "v"], "first", ["t"]).collect()}
    last = {tuple(r) for r in dedupe(df, ["k", "v"], "last", ["t"]).collect()}
    none = {tuple(r) for r in dedupe(df, ["k", "v"], False).collect()}
    assert first == {(1, "x", 1), (2, "y", 3), (3, None, 4)}
    assert last == {(1, "x", 2), (2, "y", 3), (3, None, 5)}
    assert none == {(2, "y", 3)}
    assert dedupe(df.unionByName(df)).count() == 5
