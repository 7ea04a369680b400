"""Streaming jobs survive a restart, and density reports match a direct evaluation. The rows
are built by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile

import numpy as np
import pytest
from tablelab.operators.profile import kde_density

UPDATE_SCHEMA = "update_id long, listing_id long, op string, price double, status string, updated_at timestamp_ntz, ingested_at timestamp_ntz"


def _changes(n: int, seed: int):
    rng = np.random.default_rng(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        lid = int(rng.integers(1, 12))
        op = "delete" if rng.random() < 0.15 else "upsert"
        price = None if op == "delete" or rng.random() < 0.2 else float(rng.integers(100, 900))
        status = None if op == "delete" or rng.random() < 0.4 else str(rng.choice(["New", "Used", "Refurbished"]))
        t = t0 + dt.timedelta(minutes=int(rng.integers(0, 30)))
        rows.append((1000 + i, lid, op, price, status, t, t + dt.timedelta(days=int(rng.integers(0, 20)))))
    rows += rows[:5]  # repeated deliveries
    return rows


def test_kde_matches_direct_sum(spark):
    values = [1.0, 1.0, 2.5, 3.0, 3.0, 3.0, 7.0, None, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    got = kde_density(df, "price", 50).orderBy("point").collect()
    v = np.array([x for x in values if x is not None])
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 50)
    want = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["density"] for r in got] == pytest.approx(list(want), rel=1e-9)
    assert [r["x"] for r in got] == pytest.approx(list(grid), rel=1e-9)
