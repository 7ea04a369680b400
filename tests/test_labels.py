"""Labels, quality gate, formulas and resampled means on small tables with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tablelab.operators.formulas import add_formulas
from tablelab.operators.resampling import mean_replicates
from tablelab.queries import labels
from tablelab.sources.tables import LISTING_UPDATES_SCHEMA, LISTINGS_SCHEMA


def listing(**values):
    sound = {"price": 500.0, "inches": 14.0, "ram": "8GB", "weight": "1.5 kg", "status": "New",
             "listed_at": dt.datetime(2024, 1, 1), "ingested_at": dt.datetime(2024, 1, 2)}
    return tuple({**sound, **values}.get(f.name) for f in LISTINGS_SCHEMA)


def test_gate_names_every_failed_rule(spark, tmp_path):
    bad = {"price": float("nan"), "inches": float("inf"), "ram": "none", "weight": "0kg", "ingested_at": dt.datetime(2023, 12, 31)}
    rows = [listing(listing_id=1), listing(listing_id=1), listing(listing_id=2, **bad), listing(listing_id=3, price=None, ram=None),
            listing(listing_id=4, ram="16 gb", listed_at=None)]
    spark.createDataFrame(rows, LISTINGS_SCHEMA).write.parquet(str(tmp_path / "listings.parquet"))
    got = {tuple(r) for r in labels.delivery_quality_gate(spark, str(tmp_path)).collect()}
    assert got == {(1, True, None), (2, False, "price,inches,ram,weight,arrival"), (3, False, "price,ram"), (4, True, None)}


def test_sale_price_follows_the_first_offer(spark, tmp_path):
    spark.createDataFrame([listing(listing_id=i) for i in (1, 2, 3)], LISTINGS_SCHEMA).write.parquet(str(tmp_path / "listings.parquet"))

    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    changes = [
        (1, 1, "upsert", 100.0, None, day(-1)), (2, 1, "upsert", 450.0, None, day(1)), (3, 1, "upsert", None, "Used", day(2)),
        (5, 1, "upsert", 400.0, None, day(3)), (4, 1, "upsert", 460.0, None, day(3)), (6, 1, "delete", None, None, day(4)),
        (7, 1, "upsert", 10.0, None, day(5)), (8, 1, "delete", None, None, day(6)), (2, 1, "upsert", 450.0, None, day(1)),
        (9, 2, "upsert", float("nan"), None, day(1)), (10, 9, "upsert", 1.0, None, day(1)),
    ]
    spark.createDataFrame([(*c, c[-1]) for c in changes], LISTING_UPDATES_SCHEMA).write.parquet(str(tmp_path / "listing_updates.parquet"))
    got = {tuple(r) for r in labels.sale_price_labels(spark, str(tmp_path)).collect()}
    assert got == {(1, day(4), 4.0, 500.0, 400.0, 2), (2, None, None, 500.0, 500.0, 0), (3, None, None, 500.0, 500.0, 0)}


def test_resampled_means_spread_like_drawn_rows(spark):
    rng = np.random.default_rng(1)
    values = np.round(rng.lognormal(6, 0.5, 400), 1)
    rows = [("a", float(v)) for v in values] + [(None, 5.0), (None, None)]
    table = spark.createDataFrame(rows, "g string, v double")
    found = mean_replicates(table, ["g"], "v", 1000).toPandas()
    again = mean_replicates(table.repartition(7), ["g"], "v", 1000).toPandas()
    keys = ["g", "replicate"]
    assert np.allclose(found.sort_values(keys)["replicate_mean"], again.sort_values(keys)["replicate_mean"])
    drawn = [rng.choice(values, len(values)).mean() for _ in range(4000)]
    lo, hi = np.percentile(drawn, [2.5, 97.5])
    got = np.percentile(found[found["g"] == "a"]["replicate_mean"], [2.5, 97.5])
    assert np.abs(got - [lo, hi]).max() < (hi - lo) / 8
    assert set(found[found["g"].isna()]["replicate_mean"]) == {5.0}


def test_condition_ratios_and_limits(spark, sf_dir):
    rows = {(r["brand"], r["status"]): r for r in labels.condition_discount(spark, sf_dir).collect()}
    for (brand, status), r in rows.items():
        new = rows.get((brand, "New"))
        assert r["ratio"] == (pytest.approx(r["mean"] / new["mean"]) if new else None)
        if status == "New":
            assert r["ratio_lo"] == r["ratio"] == r["ratio_hi"]
        if r["n"] >= 30:
            assert r["mean_lo"] < r["mean"] < r["mean_hi"]


def test_formulas_are_checked_before_any_is_applied(spark):
    table = spark.createDataFrame([(1.0, 0.0, "4"), (4.0, 2.0, "x")], "a double, B double, c string")
    formulas = {"d": "a / b", "e": "ln(b) + 1", "f": "c * 2", "g": "(a", "h": "a + d", "A": "a", "i": "__import__('os')", "j": "-a ** 2", "k": ""}
    out, errors = add_formulas(table, formulas)
    assert errors == {"d": None, "e": None, "f": None, "g": "syntax", "h": "unknown_column", "A": "name_taken", "i": "syntax", "j": None, "k": "syntax"}
    assert out.columns == ["a", "B", "c", "d", "e", "f", "j"]
    assert [tuple(r)[3:] for r in out.collect()] == [(None, None, 8.0, -1.0), (2.0, pytest.approx(1.6931471805599454), None, -16.0)]
