"""Bootstrap prediction intervals for least squares, with all replicates in one pass.

Each training row's multiplicity in replicate b is a Poisson(1) draw derived from a hash of
(seed, key, b), the standard way to resample with replacement when rows are spread over many
machines (the "Poisson bootstrap"): it needs no global shuffle and does not depend on
partitioning. Each task accumulates the Gram matrices of all B replicates for its rows with
numpy; one grouped sum gives B small matrices, each solved on the driver. Test rows then get
their B replicate predictions and the requested percentiles inside the same kind of task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix64(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return z ^ (z >> np.uint64(31))


def poisson_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """(rows x replicates) Poisson(1) multiplicities, a pure function of (seed, key, replicate)."""
    k = keys.astype(np.int64).astype(np.uint64)[:, None]
    b = np.arange(replicates, dtype=np.uint64)[None, :]
    with np.errstate(over="ignore"):
        h = _splitmix64(_splitmix64(k ^ np.uint64(seed & 0xFFFFFFFFFFFFFFFF)) + b)
    u = (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    # Inverse CDF of Poisson(1): cumulative probabilities e^-1 * sum_{j<=k} 1/j!.
    cdf = np.cumsum([np.exp(-1.0) / float(np.prod(np.arange(1, j + 1))) for j in range(20)])
    return np.searchsorted(cdf, u, side="right").astype(np.float64)


def replicate_grams(train: DataFrame, key: str, features: Sequence[str], label: str, replicates: int, seed: int) -> np.ndarray:
    """(replicates x (p+1) x (p+2)) array: per replicate, the weighted Gram [Z'WZ | Z'Wy]."""
    p1 = len(features) + 1
    cols = [f"g{i}_{j}" for i in range(p1) for j in range(p1 + 1)]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((replicates, p1, p1 + 1))
        for pdf in batches:
            if pdf.empty:
                continue
            z = np.c_[np.ones(len(pdf)), pdf[list(features)].to_numpy(dtype=float)]
            zy = np.c_[z, pdf[label].to_numpy(dtype=float)]
            w = poisson_weights(pdf[key].to_numpy(), replicates, seed)
            acc += np.einsum("mb,mi,mj->bij", w, z, zy)
        out = pd.DataFrame(acc.reshape(replicates, -1), columns=cols)
        out.insert(0, "b", np.arange(replicates, dtype=np.int64))
        yield out

    schema = "b long, " + ", ".join(f"{c} double" for c in cols)
    summed = train.select(key, *features, label).mapInPandas(partial, schema).groupBy("b").agg(*[F.sum(c).alias(c) for c in cols])
    rows = summed.collect()
    out = np.zeros((replicates, p1, p1 + 1))
    for r in rows:
        out[r["b"]] = np.array([r[c] for c in cols]).reshape(p1, p1 + 1)
    return out


def solve_replicates(grams: np.ndarray) -> np.ndarray:
    """(replicates x (p+1)) least-squares coefficients (minimum norm when singular)."""
    return np.stack([np.linalg.lstsq(g[:, :-1], g[:, -1], rcond=None)[0] for g in grams])


def interval_columns(test: DataFrame, key: str, features: Sequence[str], thetas: np.ndarray, lower_q: float, upper_q: float) -> DataFrame:
    """Per test row: the lower and upper percentiles of its replicate predictions. The
    coefficient matrix (replicates x features) is small and travels with the function."""
    theta = thetas.copy()

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            z = np.c_[np.ones(len(pdf)), pdf[list(features)].to_numpy(dtype=float)]
            preds = z @ theta.T
            yield pd.DataFrame({key: pdf[key].to_numpy(), "lower": np.percentile(preds, lower_q, axis=1),
                                "upper": np.percentile(preds, upper_q, axis=1)})

    return test.select(key, *features).mapInPandas(predict, f"{key} long, lower double, upper double")
