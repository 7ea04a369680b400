"""Column roles and automatic encoding on a small table with known answers."""

from __future__ import annotations

import pytest

from tablelab.operators import encoding
from tablelab.operators.encoding import encode_auto, levels_by_column, sorted_levels
from tablelab.operators.profile import column_roles


def test_roles_and_codes(spark):
    rows = [(i, "same", str(i % 2), "abc"[i % 3], f"k{i % 12:02d}", f"free text {i}", None if i == 5 else str(i * 1.5)) for i in range(24)]
    table = spark.createDataFrame(rows, "row_id long, fixed string, flag string, few string, many string, note string, size string")
    roles = {r["column"]: (r["role"], r["n_distinct"]) for r in column_roles(table).collect()}
    assert roles == {"row_id": ("id", 24), "fixed": ("binary", 1), "flag": ("numeric", 2), "few": ("categorical", 3),
                     "many": ("categorical", 12), "note": ("text", 24), "size": ("numeric", 23)}
    coded = encode_auto(table.select("row_id", "fixed", "flag", "few", "many"), ["fixed", "flag", "few", "many"])
    assert set(coded.columns) == {"row_id", "fixed", "flag", "few_b", "few_c", "many"}
    for r in coded.collect():
        i = r["row_id"]
        assert (r["fixed"], r["flag"], r["few_b"], r["few_c"], r["many"]) == ("same", i % 2, int(i % 3 == 1), int(i % 3 == 2), i % 12)


def test_each_coded_column_reads_the_table_a_few_times(spark):
    """Not twice as often as the column before it."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    names = [f"c{i}" for i in range(5)]
    table = spark.createDataFrame([(i, *[f"v{i % (11 + j):02d}" for j in range(5)]) for i in range(60)], ["row_id", *names]).coalesce(1)
    coded = encode_auto(table.mapInPandas(counted, table.schema), names).collect()
    assert all(r[f"c{j}"] == r["row_id"] % (11 + j) for r in coded for j in range(5)) and len(coded) == 60
    assert read.value <= 60 * 4 * len(names)


def test_levels_of_several_columns_take_one_pass(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    table = spark.createDataFrame([("b", 2, None), ("a", 1, None), ("b", None, None)], "x string, y int, z string")
    levels = levels_by_column(table.mapInPandas(counted, table.schema), ["x", "y", "z"])
    assert read.value == 3
    assert levels == {c: sorted_levels(table, c) for c in table.columns} == {"x": ["a", "b"], "y": ["1", "2"], "z": []}
    monkeypatch.setattr(encoding, "MAX_LEVELS", 1)
    with pytest.raises(ValueError, match="more than 1 levels"):
        levels_by_column(table, ["x", "z"])
