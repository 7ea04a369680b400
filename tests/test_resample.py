"""Calendar resampling against pandas, on rows built by the test (with a gap and a null)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tablelab.operators.profile import resample_mean


@pytest.mark.parametrize("freq,pandas_freq", [("D", "D"), ("W", "W-SUN"), ("M", "ME"), ("Q", "QE"), ("Y", "YE")])
def test_resample_matches_pandas(spark, freq, pandas_freq):
    t0 = dt.datetime(2023, 12, 28, 13, 0)
    times = [t0 + dt.timedelta(days=d) for d in (0, 1, 1, 3, 40, 41, 200, 380)]
    values = [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0, 8.0]
    df = spark.createDataFrame(list(zip(times, values)), "ts timestamp_ntz, v double")
    got = [(r["period_end"], r["mean"], r["n"]) for r in resample_mean(df, "ts", "v", freq).collect()]
    s = pd.Series(values, index=pd.DatetimeIndex(times)).resample(pandas_freq)
    want = [(i.date(), None if pd.isna(m) else m, int(c)) for i, m, c in zip(s.mean().index, s.mean(), s.count())]
    assert got == want
