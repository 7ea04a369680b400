"""Reports over logged model outputs (predictions) and the hyperparameter trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import evaluation as EV
from tablelab.operators import trials as TR
from tablelab.sources.tables import read_table

_KEYS = ["run_id", "model"]


def _preds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "predictions")


def _test(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _preds(spark, sf_dir).filter(F.col("split") == "test")


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regression metrics per logged run, model and split."""
    return EV.regression_metrics(_preds(spark, sf_dir), ["run_id", "model", "split"])


_METRICS_SELECT = """count(*)::BIGINT AS n, avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  avg(abs(actual - predicted)) AS mae,
  CASE WHEN var_pop(actual) = 0 THEN CASE WHEN sum((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2"""

REGRESSION_METRICS_SQL = f"""
WITH m AS (SELECT run_id, model, split, {_METRICS_SELECT},
  CASE WHEN var_pop(actual) = 0 THEN CASE WHEN var_pop(actual - predicted) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - var_pop(actual - predicted) / var_pop(actual) END AS explained_variance,
  max(abs(actual - predicted)) AS max_error,
  100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS mape,
  count(*) FILTER (WHERE actual = 0)::BIGINT AS n_zero_labels
  FROM predictions GROUP BY run_id, model, split)
SELECT *, CASE WHEN n > 2 THEN 1 - (1 - r2) * (n - 1) / (n - 2) END AS adj_r2 FROM m
"""


def evaluate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and test RMSE, MAE and R2 side by side per logged run and model."""
    return EV.evaluate_model(_preds(spark, sf_dir), _KEYS)


EVALUATE_MODEL_SQL = f"""
WITH m AS (SELECT run_id, model, split, {_METRICS_SELECT} FROM predictions GROUP BY ALL)
SELECT run_id, model,
  max(rmse) FILTER (WHERE split = 'train') AS train_rmse, max(mae) FILTER (WHERE split = 'train') AS train_mae,
  max(r2) FILTER (WHERE split = 'train') AS train_r2, max(rmse) FILTER (WHERE split = 'test') AS test_rmse,
  max(mae) FILTER (WHERE split = 'test') AS test_mae, max(r2) FILTER (WHERE split = 'test') AS test_r2
FROM m GROUP BY run_id, model
"""


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Models of each logged run ranked by test RMSE, best flagged."""
    return EV.compare_models(_test(spark, sf_dir), "run_id", "model")


COMPARE_MODELS_SQL = f"""
WITH m AS (SELECT run_id, model, {_METRICS_SELECT} FROM predictions WHERE split = 'test' GROUP BY ALL),
r AS (SELECT run_id, model, rmse AS test_rmse, mae AS test_mae, r2 AS test_r2,
             row_number() OVER (PARTITION BY run_id ORDER BY rmse, model)::INT AS rank FROM m)
SELECT *, rank = 1 AS best FROM r
"""


def residual_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Residual summary and 30-bin histogram per logged run and model on test rows."""
    return EV.residual_stats(_test(spark, sf_dir), _KEYS, 30)


RESIDUAL_STATS_SQL = """
WITH r AS (SELECT run_id, model, actual - predicted AS e FROM predictions WHERE split = 'test'),
s AS (SELECT run_id, model, avg(e) AS mean, stddev_pop(e) AS std, min(e) AS min, max(e) AS max FROM r GROUP BY ALL),
w AS (SELECT *, CASE WHEN min = max THEN min - 0.5 ELSE min END AS lo, CASE WHEN min = max THEN max + 0.5 ELSE max END AS hi FROM s),
b AS (SELECT r.run_id, r.model, least(greatest(floor((e - lo) / ((hi - lo) / 30.0))::INT, 0), 29) AS bin
      FROM r JOIN w USING (run_id, model)),
c AS (SELECT run_id, model, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT w.run_id, w.model, g.bin::INT AS bin, coalesce(c.n, 0)::BIGINT AS count, w.mean, w.std, w.min, w.max
FROM w CROSS JOIN range(30) g(bin) LEFT JOIN c ON c.run_id = w.run_id AND c.model = w.model AND c.bin = g.bin
"""


def residual_qq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normal Q-Q table of test residuals with a fitted line, per run and model."""
    return EV.residual_qq(_test(spark, sf_dir), _KEYS)


def residual_normality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """D'Agostino-Pearson test of test residuals per run and model."""
    return EV.residual_normality(_test(spark, sf_dir), _KEYS)


def actual_vs_predicted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Joint histogram of actual against predicted on shared bounds, per run and model."""
    return EV.actual_vs_predicted(_test(spark, sf_dir), _KEYS, 20)


ACTUAL_VS_PREDICTED_SQL = """
WITH d AS (SELECT run_id, model, actual, predicted FROM predictions WHERE split = 'test'),
b AS (SELECT run_id, model, least(min(actual), min(predicted)) AS lo0, greatest(max(actual), max(predicted)) AS hi0 FROM d GROUP BY ALL),
w AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS l, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS h FROM b)
SELECT run_id, model,
  least(greatest(floor((actual - l) / ((h - l) / 20.0))::INT, 0), 19) AS bin_actual,
  least(greatest(floor((predicted - l) / ((h - l) / 20.0))::INT, 0), 19) AS bin_pred,
  count(*)::BIGINT AS count, any_value(lo0) AS lo, any_value(hi0) AS hi
FROM d JOIN w USING (run_id, model) GROUP BY run_id, model, bin_actual, bin_pred
"""


def prediction_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distribution of actual and predicted prices per model on test rows."""
    return EV.prediction_distribution(_test(spark, sf_dir))


PREDICTION_DISTRIBUTION_SQL = """
WITH l AS (SELECT model, 'actual' AS series, actual AS v FROM predictions WHERE split = 'test'
           UNION ALL SELECT model, 'predicted', predicted FROM predictions WHERE split = 'test')
SELECT model, series, count(v)::BIGINT AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std,
       min(v) AS min, max(v) AS max FROM l GROUP BY model, series
"""


def error_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Absolute, relative and squared error distributions per model on test rows."""
    return EV.error_distribution(_test(spark, sf_dir))


ERROR_DISTRIBUTION_SQL = """
WITH t AS (SELECT * FROM predictions WHERE split = 'test'),
l AS (SELECT model, 'absolute' AS error_type, abs(actual - predicted) AS v FROM t
      UNION ALL SELECT model, 'relative', 100 * abs(actual - predicted) / abs(actual) FROM t WHERE actual <> 0
      UNION ALL SELECT model, 'squared', (actual - predicted) ^ 2 FROM t)
SELECT model, error_type, count(v)::BIGINT AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std,
       min(v) AS min, max(v) AS max, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95
FROM l GROUP BY model, error_type
"""


def interval_residual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """95% intervals from the residual spread of each logged run and model."""
    return EV.interval_residual(_test(spark, sf_dir), _KEYS)


INTERVAL_RESIDUAL_SQL = """
WITH t AS (SELECT * FROM predictions WHERE split = 'test'),
s AS (SELECT run_id, model, stddev_pop(actual - predicted) AS s FROM t GROUP BY ALL)
SELECT pred_id, predicted - 1.959964 * s AS lower, predicted + 1.959964 * s AS upper,
       (predicted - 1.959964 * s <= actual AND actual <= predicted + 1.959964 * s) AS covered
FROM t JOIN s USING (run_id, model)
"""


def interval_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coverage and mean width of logged intervals per run, model and split."""
    return EV.interval_coverage(_preds(spark, sf_dir), ["run_id", "model", "split"])


INTERVAL_COVERAGE_SQL = """
SELECT run_id, model, split, count(*)::BIGINT AS n,
       avg(CASE WHEN lower <= actual AND actual <= upper THEN 1.0 ELSE 0.0 END) AS coverage, avg(upper - lower) AS mean_width
FROM predictions WHERE lower IS NOT NULL AND upper IS NOT NULL GROUP BY ALL
"""


def _trials(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "tuning_trials")


def param_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and best cross-validated error per value of each hyperparameter in the trial log."""
    return TR.param_effect(_trials(spark, sf_dir))


_CANDIDATES_CTE = """
c AS (SELECT run_id, candidate, any_value(model) AS model, any_value(method) AS method,
             any_value(params) AS params, -avg(test_score) AS mse
      FROM tuning_trials WHERE status = 'ok' AND test_score IS NOT NULL GROUP BY run_id, candidate)"""

PARAM_EFFECT_SQL = f"""
WITH {_CANDIDATES_CTE},
kv AS (SELECT model, mse, unnest(json_keys(params)) AS param, params FROM c)
SELECT model, param, json_extract_string(params, '$."' || param || '"') AS value, count(*)::BIGINT AS n_candidates,
       avg(mse) AS mean_mse, min(mse) AS best_mse
FROM kv GROUP BY model, param, value
"""


def param_interaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean cross-validated error per (learning_rate, max_depth) of gradient boosting candidates."""
    return TR.param_interaction(_trials(spark, sf_dir), "gradient_boosting", "learning_rate", "max_depth")


PARAM_INTERACTION_SQL = f"""
WITH {_CANDIDATES_CTE},
p AS (SELECT json_extract_string(params, '$.learning_rate') AS learning_rate,
             json_extract_string(params, '$.max_depth') AS max_depth, mse FROM c WHERE model = 'gradient_boosting')
SELECT learning_rate, max_depth, count(*)::BIGINT AS n_candidates, avg(mse) AS mean_mse
FROM p WHERE learning_rate IS NOT NULL AND max_depth IS NOT NULL GROUP BY ALL
"""


def tuning_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best cross-validated error and parameters per model family and search method."""
    return TR.tuning_comparison(_trials(spark, sf_dir))


def trial_fit_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit-time cost per model family and search method, failed trials included."""
    return TR.trial_fit_time(_trials(spark, sf_dir))


TRIAL_FIT_TIME_SQL = """
SELECT model, method, count(DISTINCT run_id)::BIGINT AS runs, count(*)::BIGINT AS trials,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed, sum(fit_seconds) AS total_seconds,
       quantile_cont(fit_seconds, 0.5) AS p50_seconds, quantile_cont(fit_seconds, 0.95) AS p95_seconds
FROM tuning_trials GROUP BY model, method
"""
