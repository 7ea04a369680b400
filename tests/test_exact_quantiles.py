"""Exact quantiles come from distributed running sums. An exact percentile aggregate would hold every
distinct value in one task, so none may be used."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.operators.profile import distribution_stats

VALUES = np.r_[np.arange(1.0, 60.0), 900.0]


@pytest.fixture
def rows(spark, monkeypatch):
    def refused(*_args):
        raise AssertionError("an exact percentile aggregate holds all distinct values in one task")

    monkeypatch.setattr(F, "percentile", refused)
    return spark.createDataFrame([(i, float(v), float(v)) for i, v in enumerate(VALUES)] + [(99, None, 5.0)], "listing_id long, inches double, price double")


def test_medians_of_a_profile(rows):
    found = {r["scale"]: r["median"] for r in distribution_stats(rows.where("inches IS NOT NULL"), "inches").collect()}
    assert found == pytest.approx({"raw": 30.5, "log": (np.log(30) + np.log(31)) / 2})
