"""Linear least-squares family fitted from sufficient statistics.

One distributed aggregation computes, per group (e.g. per fold), the row count and the sums
of z, y, z z' and z y with z = (1, x). Every linear model — ordinary least squares, ridge,
lasso and elastic net — is then solved exactly on that (p + 1) x (p + 1) matrix on the driver,
so a fit never collects rows, and one pass over the data serves every fold and every
regularisation strength. Lasso and elastic net use cyclic coordinate descent on the centred
Gram matrix ("covariance updates"), converged to a relative objective change below 1e-12.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import qcol


@dataclass
class Gram:
    """Sums over rows of z = (1, x): n, zz = sum z z', zy = sum z y, yy = sum y^2."""

    n: float
    zz: np.ndarray
    zy: np.ndarray
    yy: float

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.n + other.n, self.zz + other.zz, self.zy + other.zy, self.yy + other.yy)

    def __sub__(self, other: "Gram") -> "Gram":
        return Gram(self.n - other.n, self.zz - other.zz, self.zy - other.zy, self.yy - other.yy)

    def sse(self, theta: np.ndarray) -> float:
        """Sum of squared errors of coefficients theta = (intercept, w) over these rows."""
        return float(self.yy - 2 * theta @ self.zy + theta @ self.zz @ theta)

    def mse(self, theta: np.ndarray) -> float:
        return self.sse(theta) / self.n if self.n else float("nan")


def gram_aggs(features: Sequence[Column], label: Column) -> list[Column]:
    z = [F.lit(1.0)] + [f.cast("double") for f in features]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label * label).alias("yy")]
    p = len(z)
    for i in range(p):
        aggs.append(F.sum(z[i] * label).alias(f"zy_{i}"))
        for j in range(i, p):
            aggs.append(F.sum(z[i] * z[j]).alias(f"zz_{i}_{j}"))
    return aggs


def _to_gram(row, p: int) -> Gram:
    zz = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"zz_{i}_{j}"] or 0.0
            zz[i, j] = zz[j, i] = v
    zy = np.array([row[f"zy_{i}"] or 0.0 for i in range(p)])
    return Gram(float(row["n"] or 0), zz, zy, float(row["yy"] or 0.0))


SQL_FEATURES = 8  # with more, tasks multiply matrices, as the sums would be hundreds of columns


def _matrix_gram(df: DataFrame, features: Sequence[str], label: str) -> Gram:
    """The same sums as from ``gram_aggs``, which also leave out nulls."""
    columns = [F.coalesce(qcol(c).cast("double"), F.lit(0.0)).alias(f"c{i}") for i, c in enumerate([*features, label])]
    size = len(columns) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = np.stack([np.ones(len(batch)), *(c.to_numpy(zero_copy_only=False) for c in batch.columns)])
            total += z @ z.T
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = df.select(columns).mapInArrow(add, "sums binary").collect()
    total = sum((np.frombuffer(r["sums"]) for r in parts), start=np.zeros(size * size)).reshape(size, size)
    return Gram(float(total[0, 0]), total[:-1, :-1], total[:-1, -1], float(total[-1, -1]))


def gram(df: DataFrame, features: Sequence[str], label: str) -> Gram:
    if len(features) > SQL_FEATURES:
        return _matrix_gram(df, features, label)
    row = df.agg(*gram_aggs([qcol(f) for f in features], qcol(label).cast("double"))).first()
    return _to_gram(row, len(features) + 1)


def grams_by(df: DataFrame, key: str, features: Sequence[str], label: str) -> dict:
    """One Gram per value of ``key``, all from a single aggregation."""
    rows = df.groupBy(qcol(key)).agg(*gram_aggs([qcol(f) for f in features], qcol(label).cast("double"))).collect()
    return {r[key]: _to_gram(r, len(features) + 1) for r in rows}


def _centred(g: Gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    n = g.n
    mx = g.zz[0, 1:] / n
    my = g.zy[0] / n
    sxx = g.zz[1:, 1:] - n * np.outer(mx, mx)
    sxy = g.zy[1:] - n * mx * my
    return sxx, sxy, mx, my


def solve_ridge(g: Gram, alpha: float = 0.0) -> np.ndarray:
    """Minimise ||y - b - Xw||^2 + alpha ||w||^2 (intercept unpenalised); alpha 0 is least
    squares (minimum-norm solution when X is rank deficient)."""
    sxx, sxy, mx, my = _centred(g)
    p = len(sxy)
    if p == 0:
        return np.array([my])
    a = sxx + alpha * np.eye(p)
    if alpha > 0:
        w = np.linalg.solve(a, sxy)
    else:
        w = np.linalg.lstsq(a, sxy, rcond=None)[0]
    return np.concatenate([[my - mx @ w], w])


def solve_elastic_net(g: Gram, alpha: float, l1_ratio: float = 1.0, tol: float = 1e-12, max_iter: int = 100_000) -> np.ndarray:
    """Minimise RSS/(2n) + alpha*l1_ratio*||w||_1 + alpha*(1 - l1_ratio)/2*||w||^2 by coordinate
    descent on the centred Gram matrix (intercept unpenalised, features unscaled)."""
    sxx, sxy, mx, my = _centred(g)
    n = g.n
    p = len(sxy)
    w = np.zeros(p)
    l1 = n * alpha * l1_ratio
    l2 = n * alpha * (1 - l1_ratio)
    syy = g.yy - n * my * my

    def objective(w):
        return (syy - 2 * w @ sxy + w @ sxx @ w) / (2 * n) + alpha * l1_ratio * np.abs(w).sum() + alpha * (1 - l1_ratio) / 2 * (w @ w)

    prev = objective(w)
    for _ in range(max_iter):
        for j in range(p):
            if sxx[j, j] + l2 <= 0:
                w[j] = 0.0
                continue
            rho = sxy[j] - sxx[j] @ w + sxx[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (sxx[j, j] + l2)
        cur = objective(w)
        if abs(prev - cur) <= tol * max(abs(cur), 1.0):
            break
        prev = cur
    return np.concatenate([[my - mx @ w], w])


def solve(g: Gram, kind: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> np.ndarray:
    if kind == "linear":
        return solve_ridge(g, 0.0)
    if kind == "ridge":
        return solve_ridge(g, alpha)
    if kind == "lasso":
        return solve_elastic_net(g, alpha, 1.0)
    if kind == "elastic_net":
        return solve_elastic_net(g, alpha, l1_ratio)
    raise ValueError(f"unknown linear model {kind!r}")