"""Declarative run plans: validation, and the feature steps a valid plan asks for.

A plan is one JSON object whose top-level keys must be allowed for its kind; a modeling plan
may only name known models. Validation runs as a vectorised pandas function over the plans
table (JSON parsing is the one step Spark's own parser cannot do strictly: it accepts trailing
text after an object).
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Top-level keys a plan of each kind may hold.
ALLOWED_KEYS = {
    "features": {"interaction_features", "polynomial_features", "ratio_features", "text_extraction", "binning",
                 "other_transformations", "reasoning"},
    "preprocessing": {"missing_values", "categorical_encoding", "numerical_scaling", "outlier_handling", "other_steps",
                      "reasoning"},
    "modeling": {"model_types", "evaluation_metrics", "hyperparameter_ranges", "special_considerations", "reasoning"},
}

# Model names a modeling plan may list.
KNOWN_MODELS = {"linear", "ridge", "lasso", "elastic_net", "decision_tree", "random_forest", "gradient_boosting", "adaboost",
                "svr", "knn", "mlp", "xgboost", "lightgbm", "catboost"}


def plan_error(kind: str, body: str) -> str | None:
    """The first failing check of a plan: 'parse', 'unknown_key' or 'unknown_model'; None if valid."""
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return "parse"
    if not isinstance(obj, dict):
        return "parse"
    if any(k not in ALLOWED_KEYS.get(kind, set()) for k in obj):
        return "unknown_key"
    if kind == "modeling":
        models = obj.get("model_types") or []
        if not isinstance(models, list) or any(m not in KNOWN_MODELS for m in models):
            return "unknown_model"
    return None


@F.pandas_udf(T.StringType())
def plan_error_udf(kind: pd.Series, body: pd.Series) -> pd.Series:
    return pd.Series([plan_error(k, b) for k, b in zip(kind, body)], dtype=object)


def validate_plans(plans: DataFrame) -> DataFrame:
    err: Column = plan_error_udf(F.col("kind"), F.col("body"))
    return plans.select("plan_id", "kind", err.alias("error")).select(
        "plan_id", "kind", F.col("error").isNull().alias("valid"), "error"
    )


def valid_plans(plans: DataFrame, kind: str) -> list[tuple[int, dict]]:
    """(plan_id, parsed body) of the valid plans of one kind, by plan_id. Plans are a handful of
    small documents, so they are read on the driver to build the jobs they describe."""
    rows = validate_plans(plans.filter(F.col("kind") == kind)).filter("valid").select("plan_id").collect()
    ids = {r["plan_id"] for r in rows}
    bodies = plans.filter(F.col("plan_id").isin(list(ids))).select("plan_id", "body").collect() if ids else []
    return sorted((r["plan_id"], json.loads(r["body"])) for r in bodies)
