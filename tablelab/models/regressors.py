"""Regressor presets by name, fitted on prepared training rows.

The linear family is solved from one Gram aggregation (``tablelab.models.linear``), trees and forests
are grown by ``tablelab.models.growing``, and boosted trees by ``tablelab.models.boosting``.
"""

from __future__ import annotations


from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.models import linear as L
from tablelab.models.boosting import Boosting
from tablelab.models.growing import Trees
from tablelab.models.prepare import Prepared
from tablelab.models.stages import LinearPredictor, stage

LINEAR_KINDS = {"linear", "ridge", "lasso", "elastic_net"}

# Default hyperparameters of each named preset. Leaves hold enough rows that a single price keyed
# ten times too high cannot form one of its own.
PRESETS = {
    "linear": {},
    "ridge": {"alpha": 1.0},
    "lasso": {"alpha": 0.1},
    "elastic_net": {"alpha": 0.1, "l1_ratio": 0.5},
    "decision_tree": {"max_depth": 10, "min_samples_leaf": 20},
    "random_forest": {"n_estimators": 100, "max_depth": None, "min_samples_leaf": 20},
    "gradient_boosting": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "min_samples_leaf": 20},
    "boosted_deep": {"n_estimators": 100, "learning_rate": 0.3, "max_depth": 6, "min_samples_leaf": 50},
    "boosted_leaf_limited": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 4, "min_samples_leaf": 50},
    "boosted_subsampled": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 6, "subsample": 0.8, "min_samples_leaf": 50},
}

# Names of boosting libraries that plans may use, and the preset that stands for each.
BOOSTING_NAMES = {"xgboost": "boosted_deep", "lightgbm": "boosted_leaf_limited", "catboost": "boosted_subsampled"}

MAX_BINS = 32
SEED = 42


# Depth used for trees without a depth limit.
NO_LIMIT_DEPTH = 30


def tree_depth(value) -> int:
    if value is None or value in ("none", "null"):
        return NO_LIMIT_DEPTH
    return min(int(value), 30)


def tree_estimator(kind: str, params: dict):
    p = {**PRESETS.get(kind, {}), **params}
    if kind in ("decision_tree", "random_forest"):
        forest = kind == "random_forest"
        return Trees(int(p.get("n_estimators", 100)) if forest else 1, tree_depth(p.get("max_depth")), int(p.get("min_samples_leaf", 1)),
                     float(p.get("min_info_gain", 0.0)), p.get("max_features", "all") if forest else "all", int(p.get("max_bins", MAX_BINS)), forest,
                     inner_values=p.get("inner_values", True), seed=SEED)
    if kind in ("gradient_boosting", "boosted_deep", "boosted_leaf_limited", "boosted_subsampled"):
        return Boosting(int(p.get("n_estimators", 100)), float(p.get("learning_rate", 0.1)), tree_depth(p.get("max_depth", 3)),
                        int(p.get("min_samples_leaf", 1)), float(p.get("min_info_gain", 0.0)), float(p.get("subsample", 1.0)),
                        int(p.get("max_bins", MAX_BINS)), seed=SEED)
    raise ValueError(f"unknown model {kind!r}")


def fit_linear(prepared: Prepared, kind: str, params: dict | None = None) -> Transformer:
    p = {**PRESETS[kind], **(params or {})}
    g = L.gram(prepared.train, prepared.features, "label")
    theta = L.solve(g, kind, float(p.get("alpha", 1.0)), float(p.get("l1_ratio", 0.5)))
    return stage(LinearPredictor, {"features": prepared.features, "theta": [float(t) for t in theta], "output": "prediction"})


class KnnModel:
    """Predictions from the ``k`` nearest training rows on standardised numeric features.
    ``scales`` holds each feature's mean and standard deviation."""

    def __init__(self, train: DataFrame, scales: dict[str, tuple[float, float]], k: int = 5):
        self.train, self.scales, self.k = train, scales, k

    def transform(self, df: DataFrame) -> DataFrame:
        from tablelab.models.knn import knn_predict

        z = {f"_z{i}": (F.col(c) - F.lit(m)) / F.lit(s) for i, (c, (m, s)) in enumerate(self.scales.items())}
        train, rows = (x.withColumns(z) for x in (self.train, df))
        preds = knn_predict(train.select("listing_id", "label", *z), rows.select("listing_id", *z), list(z), "listing_id", "label", self.k)
        return df.join(preds, "listing_id")


def fit_knn(train: DataFrame, numeric: list[str], k: int = 5) -> KnnModel:
    stats = train.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(numeric) for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    return KnnModel(train.select("listing_id", "label", *numeric), {c: (stats[f"m{i}"], stats[f"s{i}"] or 1.0) for i, c in enumerate(numeric)}, k)


NUMERIC_FOR_DISTANCE = ["inches", "ram_gb", "weight_kg", "cpu_ghz"]


def fit(prepared: Prepared, kind: str, params: dict | None = None) -> Transformer:
    """A fitted model that adds a ``prediction`` column to prepared rows."""
    kind = BOOSTING_NAMES.get(kind, kind)
    if kind in LINEAR_KINDS:
        return fit_linear(prepared, kind, params)
    if kind == "adaboost":
        from tablelab.models.iterative import fit_adaboost

        return fit_adaboost(prepared.train, int((params or {}).get("n_estimators", 50)), 3, SEED)
    if kind == "svr":
        from tablelab.models.iterative import fit_svr

        return fit_svr(prepared.train, prepared.features, iterations=int((params or {}).get("iterations", 150)))
    if kind == "mlp":
        from tablelab.models.iterative import fit_mlp

        return fit_mlp(prepared.train, prepared.features, iterations=int((params or {}).get("iterations", 300)))
    if kind == "knn":
        return fit_knn(prepared.train, [c for c in NUMERIC_FOR_DISTANCE if c in prepared.features])
    return tree_estimator(kind, {"inner_values": False, **(params or {})}).fit(prepared.train)