"""Reports over a hyperparameter trial log (one row per candidate and fold).

A candidate is (run_id, candidate); its parameters are the parsed JSON object (key order and
spacing do not matter, values compared as strings) and its score is the mean fold score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.operators.stats import quantile

PARAMS_TYPE = T.MapType(T.StringType(), T.StringType())


def sorted_params(params_json) -> F.Column:
    """The params JSON parsed to a map with its keys in sorted order."""
    m = F.from_json(params_json, PARAMS_TYPE)
    return F.map_from_entries(F.array_sort(F.map_entries(m)))


def candidates(trials: DataFrame) -> DataFrame:
    """One row per successful candidate: run_id, candidate, model, method, params (sorted map)
    and mse (minus the mean fold score)."""
    ok = trials.filter((F.col("status") == "ok") & F.col("test_score").isNotNull())
    return ok.groupBy("run_id", "candidate").agg(
        F.first("model").alias("model"),
        F.first("method").alias("method"),
        F.first(sorted_params(F.col("params"))).alias("params"),
        (-F.avg("test_score")).alias("mse"),
    )


def param_effect(trials: DataFrame) -> DataFrame:
    c = candidates(trials)
    long = c.select("model", "mse", F.explode("params").alias("param", "value"))
    return long.groupBy("model", "param", "value").agg(
        F.count(F.lit(1)).cast("long").alias("n_candidates"), F.avg("mse").alias("mean_mse"), F.min("mse").alias("best_mse")
    )


def param_interaction(trials: DataFrame, model: str, p1: str, p2: str) -> DataFrame:
    c = candidates(trials).filter(F.col("model") == model)
    c = c.select(F.col("params")[p1].alias(p1), F.col("params")[p2].alias(p2), "mse").filter(
        F.col(p1).isNotNull() & F.col(p2).isNotNull()
    )
    return c.groupBy(p1, p2).agg(F.count(F.lit(1)).cast("long").alias("n_candidates"), F.avg("mse").alias("mean_mse"))


def tuning_comparison(trials: DataFrame) -> DataFrame:
    """Best candidate per (model, method): lowest mse, ties to the smallest run_id then candidate."""
    c = candidates(trials)
    best = F.min(F.struct("mse", "run_id", "candidate", F.to_json("params").alias("p")))
    agg = c.groupBy("model", "method").agg(F.count(F.lit(1)).cast("long").alias("n_candidates"), best.alias("b"))
    return agg.select(
        "model", "method", "n_candidates", F.col("b.mse").alias("best_mse"), F.col("b.p").alias("best_params"),
        F.col("b.run_id").alias("best_run_id"), F.col("b.candidate").alias("best_candidate"),
    )


def trial_fit_time(trials: DataFrame) -> DataFrame:
    return trials.groupBy("model", "method").agg(
        F.count_distinct("run_id").cast("long").alias("runs"),
        F.count(F.lit(1)).cast("long").alias("trials"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.sum("fit_seconds").alias("total_seconds"),
        quantile(F.col("fit_seconds"), [0.5, 0.95]).alias("_q"),
    ).select("model", "method", "runs", "trials", "failed", "total_seconds",
             F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))
