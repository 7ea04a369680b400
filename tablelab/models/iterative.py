"""Regressors MLlib does not provide, trained iteratively on the distributed rows.

* AdaBoost.R2 (Drucker 1997): a loop of weighted MLlib trees, the weights a column of the
  training rows, the prediction a weighted median computed with SQL higher-order functions.
* Epsilon-insensitive kernel regression (SVR): the RBF kernel is approximated by random Fourier
  features (Rahimi and Recht 2007) and the primal problem is solved by full-batch subgradient
  steps with Adam.
* A one-hidden-layer ReLU network with squared loss, trained by full-batch Adam.

For the last two, each step's gradient is a sum over rows, which are standardised and packed once:
every task computes the partial sum of its rows with numpy, so only vectors of the parameters' size
(a few thousand numbers) travel between driver and tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablelab.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---- AdaBoost.R2 ---------------------------------------------------------------------------

class AdaBoostR2Model:
    """Fitted trees and their weights; ``transform`` adds the weighted-median prediction."""

    def __init__(self, trees: list, weights: list[float], features_col: str = "features"):
        self.trees, self.weights, self.features_col = trees, weights, features_col

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for m, tree in enumerate(self.trees):
            out = tree.setPredictionCol(f"_p{m}").transform(out)
        pairs = F.array_sort(F.array(*[F.struct(F.col(f"_p{m}").alias("p"), F.lit(w).alias("w")) for m, w in enumerate(self.weights)]))
        half = 0.5 * sum(self.weights)
        start = F.struct(F.lit(0.0).alias("c"), F.lit(None).cast("double").alias("r"))
        median = F.aggregate(
            pairs, start,
            lambda acc, x: F.struct((acc["c"] + x["w"]).alias("c"),
                                    F.when(acc["r"].isNull() & (acc["c"] + x["w"] >= half), x["p"]).otherwise(acc["r"]).alias("r")),
        )["r"]
        return out.withColumn("prediction", median).drop(*[f"_p{m}" for m in range(len(self.trees))])


def fit_adaboost(train: DataFrame, n_estimators: int = 50, max_depth: int = 3, seed: int = 42) -> AdaBoostR2Model:
    """AdaBoost.R2 with linear loss. Each round fits a depth-limited tree on the weighted rows,
    scores its relative errors, stops when the weighted error reaches one half, and reweights the
    rows; the weights column is checkpointed every round to keep the plan short."""
    ensure_checkpoint_dir(train.sparkSession)
    data = train.select("features", "label").withColumn("_w", F.lit(1.0)).checkpoint(eager=True)
    trees, weights = [], []
    for m in range(n_estimators):
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", weightCol="_w", maxDepth=max_depth,
                                     maxBins=64, seed=seed + m).fit(data)
        scored = tree.setPredictionCol("_p").transform(data).withColumn("_e", F.abs(F.col("label") - F.col("_p")))
        stats = scored.agg(F.max("_e").alias("d"), F.sum("_w").alias("sw")).first()
        if not stats["d"]:
            trees.append(tree)
            weights.append(1.0)
            break
        loss = F.col("_e") / F.lit(stats["d"])
        avg = scored.agg((F.sum(F.col("_w") * loss) / F.lit(stats["sw"])).alias("l")).first()["l"]
        if avg >= 0.5:
            if not trees:
                trees.append(tree)
                weights.append(1.0)
            break
        beta = avg / (1 - avg)
        trees.append(tree)
        weights.append(float(np.log(1 / beta)))
        data = scored.select("features", "label", (F.col("_w") * F.pow(F.lit(beta), 1 - loss)).alias("_w"))
        total = data.agg(F.sum("_w")).first()[0]
        data = data.withColumn("_w", F.col("_w") / F.lit(total)).checkpoint(eager=True)
    return AdaBoostR2Model(trees, weights)


# ---- distributed gradients ------------------------------------------------------------------

# Rows that a gradient handles at once: few enough for its intermediate arrays to stay in the cache.
SLICE_ROWS = 128


def pack_rows(df: DataFrame, columns: Sequence[str], mean: np.ndarray, std: np.ndarray, target: str = "label") -> DataFrame:
    """Standardised ``columns`` and the raw ``target`` as binary blocks of doubles, kept in memory or
    on disk, so that the steps of a fit don't convert the rows again. Blocks lie in one partition
    per core, as each partition adds a partial sum to every step."""
    width = len(columns)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                rows = pdf.to_numpy(dtype=float)
                rows[:, :width] = (rows[:, :width] - mean) / std
                yield pd.DataFrame({"block": [rows.tobytes()]})

    blocks = df.select(*columns, target).mapInPandas(pack, "block binary")
    return blocks.coalesce(df.sparkSession.sparkContext.defaultParallelism).persist()


def gradient_sum(blocks: DataFrame, width: int, grad: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over packed rows of ``grad(X, y)`` (a vector of ``size``), computed per task with numpy.
    ``width`` is the number of columns of X. A fit calls this hundreds of times, so it runs on the
    blocks' RDD, which needs no new query plan each time."""

    def partial(blocks: Iterator[Row]) -> Iterator[bytes]:
        acc = np.zeros(size)
        for (block,) in blocks:
            rows = np.frombuffer(block).reshape(-1, width + 1)
            for i in range(0, len(rows), SLICE_ROWS):
                part = rows[i : i + SLICE_ROWS]
                acc += grad(part[:, :-1], part[:, -1])
        yield acc.tobytes()

    return sum(map(np.frombuffer, blocks.rdd.mapPartitions(partial).collect()), start=np.zeros(size))


class _Adam:
    def __init__(self, size: int, lr: float):
        self.m, self.v, self.t, self.lr = np.zeros(size), np.zeros(size), 0, lr

    def step(self, theta: np.ndarray, g: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m = 0.9 * self.m + 0.1 * g
        self.v = 0.999 * self.v + 0.001 * g * g
        mh = self.m / (1 - 0.9 ** self.t)
        vh = self.v / (1 - 0.999 ** self.t)
        return theta - self.lr * mh / (np.sqrt(vh) + 1e-8)


def _feature_matrix_stats(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(len(columns))])
    std = np.array([row[f"s{i}"] or 0.0 for i in range(len(columns))])
    return mean, std


class ArrayModel:
    """A model applied to the numeric feature columns inside pandas tasks."""

    def __init__(self, columns: Sequence[str], predict: Callable[[np.ndarray], np.ndarray]):
        self.columns, self.predict = list(columns), predict

    def transform(self, df: DataFrame) -> DataFrame:
        cols, fn = self.columns, self.predict
        fields = [f for f in df.schema.fields if f.name not in ("prediction",)]
        keep = [f.name for f in fields if f.dataType.typeName() in ("long", "integer", "double", "string", "boolean")]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields if f.name in keep) + ", prediction double"

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                x = pdf[cols].to_numpy(dtype=float)
                out = pdf[keep].copy()
                out["prediction"] = fn(x) if len(pdf) else np.zeros(0)
                yield out

        return df.select(*keep).mapInPandas(run, schema)


# ---- kernel SVR via random Fourier features -------------------------------------------------

# Taylor series of sin(2 pi t) / t in t squared; up to a quarter turn it is exact to 13 digits.
SINE_TERMS = [(-1) ** k * (2 * np.pi) ** (2 * k + 1) / math.factorial(2 * k + 1) for k in range(9)]


def cosine_of_turns(turns: np.ndarray) -> np.ndarray:
    """cos(2 pi turns), several times faster than numpy's cosine. Overwrites ``turns``."""
    square = np.rint(turns)
    turns -= square
    np.abs(turns, out=turns)
    np.subtract(0.25, turns, out=turns)  # the cosine is the sine of what is left to a quarter turn
    np.multiply(turns, turns, out=square)
    out = square * SINE_TERMS[-1]
    for term in SINE_TERMS[-2:0:-1]:
        out += term
        out *= square
    out += SINE_TERMS[0]
    out *= turns
    return out


def fit_svr(train: DataFrame, columns: Sequence[str], c: float = 1.0, epsilon: float = 0.1, n_components: int = 200,
            iterations: int = 150, seed: int = 42) -> ArrayModel:
    """Epsilon-insensitive regression with an RBF kernel, gamma = 1 / (p * variance of the
    standardised feature matrix), approximated by random Fourier features."""
    mean, raw_std = _feature_matrix_stats(train, columns)
    std = np.where(raw_std > 0, raw_std, 1.0)
    p = len(columns)
    # After standardising, every non-constant column has variance 1 and every constant one 0,
    # so the variance over all entries of the matrix is the share of non-constant columns.
    var = max(float((raw_std > 0).sum()) / p, 1e-12)
    gamma = 1.0 / (p * var)
    rng = np.random.default_rng(seed)
    omega = rng.normal(0.0, np.sqrt(2 * gamma), size=(p, n_components))
    phase = rng.uniform(0, 2 * np.pi, n_components)
    scale = np.sqrt(2.0 / n_components)
    turns, start = omega / (2 * np.pi), phase / (2 * np.pi)
    y_mid = train.agg(F.percentile("label", 0.5)).first()[0] or 0.0

    def phi(standard: np.ndarray) -> np.ndarray:
        return scale * cosine_of_turns(standard @ turns + start)

    theta = np.r_[np.zeros(n_components), y_mid]
    opt = _Adam(n_components + 1, lr=max(abs(y_mid), 1.0) * 0.05)
    blocks = pack_rows(train, columns, mean, std)
    for _ in range(iterations):
        w = theta.copy()

        def grad(x: np.ndarray, y: np.ndarray, w=w) -> np.ndarray:
            f = phi(x)
            r = y - (f @ w[:-1] + w[-1])
            s = np.sign(r) * (np.abs(r) > epsilon)
            return np.r_[-c * (f.T @ s), -c * s.sum()]

        g = gradient_sum(blocks, p, grad, n_components + 1)
        g[:-1] += theta[:-1]
        theta = opt.step(theta, g)
    blocks.unpersist()
    final = theta.copy()
    return ArrayModel(columns, lambda x: phi((x - mean) / std) @ final[:-1] + final[-1])


# ---- one-hidden-layer network ---------------------------------------------------------------

def fit_mlp(train: DataFrame, columns: Sequence[str], hidden: int = 100, iterations: int = 300, lr: float = 0.01,
            alpha: float = 1e-4, seed: int = 42) -> ArrayModel:
    """ReLU hidden layer, linear output, squared loss with L2 penalty ``alpha``, full-batch Adam on
    standardised features and label."""
    mean, raw_std = _feature_matrix_stats(train, columns)
    std = np.where(raw_std > 0, raw_std, 1.0)
    stats = train.agg(F.avg("label").alias("m"), F.stddev_pop("label").alias("s"), F.count(F.lit(1)).alias("n")).first()
    ym, ys, n = stats["m"], stats["s"] or 1.0, stats["n"]
    p = len(columns)
    rng = np.random.default_rng(seed)
    bound1, bound2 = np.sqrt(6.0 / (p + hidden)), np.sqrt(6.0 / (hidden + 1))
    theta = np.r_[rng.uniform(-bound1, bound1, p * hidden), np.zeros(hidden), rng.uniform(-bound2, bound2, hidden), 0.0]
    size = theta.size

    def unpack(t: np.ndarray):
        w1 = t[: p * hidden].reshape(p, hidden)
        b1 = t[p * hidden: p * hidden + hidden]
        w2 = t[p * hidden + hidden: p * hidden + 2 * hidden]
        return w1, b1, w2, t[-1]

    def forward(x: np.ndarray, t: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = unpack(t)
        return np.maximum(((x - mean) / std) @ w1 + b1, 0.0) @ w2 + b2

    opt = _Adam(size, lr)
    blocks = pack_rows(train, columns, mean, std)
    for _ in range(iterations):
        t = theta.copy()

        def grad(x: np.ndarray, y: np.ndarray, t=t) -> np.ndarray:
            w1, b1, w2, b2 = unpack(t)
            z = x @ w1 + b1
            h = np.maximum(z, 0.0)
            err = h @ w2 + b2 - (y - ym) / ys
            gh = np.outer(err, w2) * (z > 0)
            return np.r_[(x.T @ gh).ravel(), gh.sum(0), h.T @ err, err.sum()]

        g = gradient_sum(blocks, p, grad, size) / n
        g[: p * hidden] += alpha * theta[: p * hidden]
        g[p * hidden + hidden: p * hidden + 2 * hidden] += alpha * theta[p * hidden + hidden: p * hidden + 2 * hidden]
        theta = opt.step(theta, g)
    blocks.unpersist()
    final = theta.copy()
    return ArrayModel(columns, lambda x: forward(x, final) * ys + ym)
