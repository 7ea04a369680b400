"""Exact methods checked against brute-force versions on small rows the tests build, odd rows
included (ties, nulls, a value repeated on a third of the rows)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.models import linear as L
from tablelab.operators import correlation as C
from tablelab.operators.split import stratified_split, train_test_split


def _kendall_brute(x, y):
    n = len(x)
    s = 0.0
    for i in range(n):
        for j in range(i + 1, n):
            s += np.sign(x[i] - x[j]) * np.sign(y[i] - y[j])
    n0 = n * (n - 1) / 2
    _, cx = np.unique(x, return_counts=True)
    _, cy = np.unique(y, return_counts=True)
    t1 = (cx * (cx - 1) / 2).sum()
    t2 = (cy * (cy - 1) / 2).sum()
    return s / math.sqrt((n0 - t1) * (n0 - t2))


def _avg_rank(v):
    order = np.argsort(v, kind="stable")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


@pytest.fixture(scope="module")
def skewed_pairs(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.integers(0, 12, n).astype(float)
    x[: n // 3] = 5.0  # a third of the rows share one value
    y = np.round(x * 2 + rng.normal(0, 3, n), 1)
    z = rng.normal(0, 1, n)
    rows = [(float(a), float(b), float(c) if i % 17 else None) for i, (a, b, c) in enumerate(zip(x, y, z))]
    return spark.createDataFrame(rows, "x double, y double, z double")


def test_kendall_matches_brute_force(skewed_pairs):
    got = {(r["col_a"], r["col_b"]): r["r"] for r in C.kendall_tau_b(skewed_pairs, ["x", "y", "z"]).collect()}
    pdf = skewed_pairs.toPandas()
    for a, b in [("x", "y"), ("x", "z"), ("y", "z")]:
        d = pdf[[a, b]].dropna()
        assert got[(a, b)] == pytest.approx(_kendall_brute(d[a].to_numpy(), d[b].to_numpy()), rel=1e-9)
        assert got[(b, a)] == got[(a, b)]
    assert got[("x", "x")] == pytest.approx(1.0)


def test_spearman_matches_brute_force(skewed_pairs):
    got = {(r["col_a"], r["col_b"]): r["r"] for r in C.corr_spearman(skewed_pairs, ["x", "y", "z"]).collect()}
    pdf = skewed_pairs.toPandas()
    for a, b in [("x", "y"), ("x", "z"), ("y", "z")]:
        d = pdf[[a, b]].dropna()
        want = np.corrcoef(_avg_rank(d[a].to_numpy()), _avg_rank(d[b].to_numpy()))[0, 1]
        assert got[(a, b)] == pytest.approx(want, rel=1e-9)


def test_linear_solvers_match_closed_forms(spark):
    rng = np.random.default_rng(3)
    n = 200
    X = rng.normal(size=(n, 3))
    y = 3 * X[:, 0] + 2 * X[:, 1] - X[:, 2] + 5 + rng.normal(0, 0.5, n)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)], "a double, b double, c double, y double")
    g = L.gram(df, ["a", "b", "c"], "y")
    Z = np.c_[np.ones(n), X]
    ols = np.linalg.lstsq(Z, y, rcond=None)[0]
    assert L.solve(g, "linear") == pytest.approx(ols, rel=1e-8)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 10.0 * np.eye(3), Xc.T @ yc)
    assert L.solve(g, "ridge", 10.0)[1:] == pytest.approx(w, rel=1e-8)
    theta = L.solve(g, "lasso", 0.1)

    def lasso_obj(t):
        r = y - Z @ t
        return r @ r / (2 * n) + 0.1 * np.abs(t[1:]).sum()

    for k in range(1, 4):
        for eps in (1e-4, -1e-4):
            t2 = theta.copy()
            t2[k] += eps
            t2[0] = y.mean() - X.mean(0) @ t2[1:]
            assert lasso_obj(t2) >= lasso_obj(theta) - 1e-12


def _fold_brute(start, changes):
    state = {k: dict(price=p, status=s, last=None) for k, p, s in start}
    for uid, key, op, price, status, t in sorted(set(changes), key=lambda c: (c[5], c[0])):
        if op == "delete":
            state.pop(key, None)
            continue
        row = state.setdefault(key, dict(price=None, status=None, last=None))
        if price is not None:
            row["price"] = price
        if status is not None:
            row["status"] = status
        row["last"] = uid
    return {k: (v["price"], v["status"], v["last"]) for k, v in state.items()}


def test_split_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5003).withColumnRenamed("id", "listing_id")
    a = train_test_split(df, "listing_id", 0.2, 42)
    b = train_test_split(df.repartition(7), "listing_id", 0.2, 42)
    ta = {r["listing_id"] for r in a.filter("split = 'test'").collect()}
    tb = {r["listing_id"] for r in b.filter("split = 'test'").collect()}
    assert len(ta) == math.ceil(0.2 * 5003)
    assert ta == tb
    assert a.count() == 5003


def test_stratified_quotas_keep_shares(spark):
    rows = [(i, "A" if i % 10 < 7 else ("B" if i % 10 < 9 else "C")) for i in range(1001)]
    df = spark.createDataFrame(rows, "listing_id long, status string")
    out = stratified_split(df, "listing_id", "status", 0.2, 42)
    counts = {(r["status"], r["split"]): r["count"] for r in out.groupBy("status", "split").count().collect()}
    total = sum(v for (s, sp), v in counts.items() if sp == "test")
    assert total == math.ceil(0.2 * 1001)
    for s in "ABC":
        n_s = sum(v for (st, _), v in counts.items() if st == s)
        assert abs(counts.get((s, "test"), 0) - 0.2 * n_s) < 1


def test_knn_matches_brute_force(spark):
    from tablelab.models.knn import knn_predict

    rng = np.random.default_rng(11)
    n = 240
    x = rng.integers(0, 6, n).astype(float)
    y = rng.integers(0, 4, n).astype(float) * 0.5
    x[: n // 3], y[: n // 3] = 2.0, 1.0  # a third of the training rows share one point
    label = rng.normal(100, 20, n)
    train = spark.createDataFrame([(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, y, label))],
                                  "listing_id long, fx double, fy double, label double")
    tx = np.r_[rng.uniform(-1, 7, 30), 2.0, 40.0]
    ty = np.r_[rng.uniform(-1, 3, 30), 1.0, -5.0]
    test = spark.createDataFrame([(1000 + i, float(a), float(b)) for i, (a, b) in enumerate(zip(tx, ty))],
                                 "listing_id long, fx double, fy double")
    got = {r["listing_id"]: r["prediction"] for r in knn_predict(train, test, ["fx", "fy"], "listing_id", "label", 5).collect()}
    for i, (a, b) in enumerate(zip(tx, ty)):
        d = np.sqrt((x - a) ** 2 + (y - b) ** 2)
        order = sorted(range(n), key=lambda j: (d[j], j))[:5]
        assert got[1000 + i] == pytest.approx(label[order].mean(), rel=1e-12)


def test_exact_quantiles_by_matches_numpy(spark):
    from tablelab.operators.stats import exact_quantiles_by

    rng = np.random.default_rng(0)
    rows = []
    for g, n in enumerate([5000, 7, 1]):
        vals = np.round(rng.normal(100, 30, n), 1)
        if g == 0:
            vals[:1700] = 100.0  # a third of the group tied on one value
        rows += [(g, float(v)) for v in vals]
    rows.append((0, None))
    df = spark.createDataFrame(rows, "g long, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles_by(df, ["g"], "v", probs).collect()}
    for g in range(3):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g] == pytest.approx(list(np.percentile(vals, [p * 100 for p in probs])), rel=1e-12)


def test_price_elasticity_matches_numpy(spark, data_root):
    import os

    from tablelab.queries.modeling import price_elasticity_by_spec
    from tablelab.functions.specs import ram_gb_strict
    from tablelab.sources.tables import read_clean_listings

    sf = os.path.join(data_root, "sf0.001")
    got = {r["typename"]: r for r in price_elasticity_by_spec(spark, sf).collect()}
    pdf = (read_clean_listings(spark, sf).withColumn("ram_gb", ram_gb_strict(F.col("ram")))
           .select("typename", "ram_gb", "inches", "price").dropna().toPandas())
    for t, grp in pdf.groupby("typename"):
        z = np.c_[np.ones(len(grp)), grp[["ram_gb", "inches"]].to_numpy()]
        coef = np.linalg.lstsq(z, grp["price"].to_numpy(), rcond=None)[0]
        assert got[t]["listings"] == len(grp)
        assert [got[t]["intercept"], got[t]["per_gb_ram"], got[t]["per_inch"]] == pytest.approx(list(coef), rel=1e-6, abs=1e-6)


def test_kendall_of_constant_opposite_and_missing_columns(spark):
    rows = [(float(i), float(-i), 3.0, None if i else 1.0) for i in range(40)]
    found = C.kendall_tau_b(spark.createDataFrame(rows, "up double, down double, same double, one double"), ["up", "down", "same", "one"])
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in found.collect()}
    assert got["up", "down"] == got["down", "up"] == (40, -1.0) and got["up", "up"] == (40, 1.0)
    assert got["up", "same"] == (40, None) and got["one", "up"] == (1, None) and got["one", "one"] == (1, None)
    assert len(got) == 16
