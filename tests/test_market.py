"""Jobs around a price model in use, against plain Python over the same small tables."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tablelab.operators.drift import column_drift


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def replay(start, changes):
    """Periods of every listing, by applying its changes one after another."""
    by_listing = defaultdict(dict)
    for c in changes:
        by_listing[c["listing_id"]][c["update_id"]] = c
    periods = []
    for key in by_listing.keys() | start.keys():
        states = [(None, start.get(key))]
        for c in sorted(by_listing[key].values(), key=lambda c: (c["updated_at"], c["update_id"])):
            now = states[-1][1]
            if c["op"] == "delete":
                now = None
            else:
                price, status = now or (None, None)
                now = (price if c["price"] is None else c["price"], status if c["status"] is None else c["status"])
            if states[-1][0] == c["updated_at"]:
                states.pop()
            states.append((c["updated_at"], now))
        distinct = [s for i, s in enumerate(states) if i == 0 or s[1] != states[i - 1][1]]
        version = 0
        for (begin, now), after in zip(distinct, [*distinct[1:], (None, None)]):
            if now is not None:
                version += 1
                periods.append((key, version, begin, after[0], *now))
    return periods


def test_drift_of_equal_empty_and_null_columns(spark):
    schema = "x double, level string, gone double"
    rows = spark.createDataFrame([(1.0, "a", None), (2.0, None, None), (None, "b", None)], schema)
    same = {r["feature"]: r for r in column_drift(rows, rows, ["x", "gone"], ["level"]).collect()}
    assert same["x"]["distance"] == same["level"]["distance"] == same["x"]["unseen_share"] == 0
    assert same["gone"]["distance"] is None and same["gone"]["null_share_old"] == 1
    empty = {r["feature"]: r for r in column_drift(rows, rows.limit(0), ["x", "gone"], ["level"]).collect()}
    assert len(empty) == 3 and empty["x"]["null_share_new"] is None and empty["level"]["distance"] is None
