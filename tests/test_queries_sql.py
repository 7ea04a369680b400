"""Every job that has expected-result SQL beside it returns the same rows as that SQL run by DuckDB
over the same tables, with matching column names and types."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same_rows, duck

MODULES = ["profiling", "preparation", "reports", "modeling", "pipelines", "changefeed", "correlation", "plans", "auto", "search", "market", "labels"]

DUCK_TO_SPARK = {
    "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "INTEGER": "int", "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
}


def _cases():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"tablelab.queries.{m}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    out.append(pytest.param(getattr(mod, name), getattr(mod, attr), id=name))
    return out


@pytest.mark.parametrize("query,sql", _cases())
def test_query_matches_expected_sql(spark, sf_dir, query, sql):
    df = query(spark, sf_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(sf_dir)
    res = con.execute(sql)
    want = [tuple(r) for r in res.fetchall()]
    names = [d[0] for d in res.description]
    assert [f.name for f in df.schema.fields] == names
    types = [DUCK_TO_SPARK.get(str(d[1]), str(d[1])) for d in res.description]
    assert [f.dataType.simpleString() for f in df.schema.fields] == types
    assert_same_rows(got, want)
