"""Compare a Spark result with the result of expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["listings", "new_listings", "listing_updates", "predictions", "tuning_trials", "plans"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    assert len(spark_rows) == len(sql_rows), f"row count {len(spark_rows)} != {len(sql_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                    continue
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def compare_query(spark, sf_dir: str, query, sql: str, **tol) -> None:
    got = [tuple(r) for r in query(spark, sf_dir).collect()]
    con = duck(sf_dir)
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    assert_same_rows(got, want, **tol)
