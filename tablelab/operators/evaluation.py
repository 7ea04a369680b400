"""Model evaluation as aggregations over scored rows (key columns, actual, predicted).

Metrics of any number of models and splits come from one grouped aggregation; diagnostics
(residual histograms, Q-Q tables, normality tests, intervals) are grouped aggregations or
projections joined to per-group statistics, which have one row per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import normal_quantile, qcol
from tablelab.operators.stats import equal_width_bin, exact_quantiles_by, join_by_keys, with_global_rank, with_running_sum

Z95 = 1.959964


def metric_aggs(actual: Column, predicted: Column) -> list[Column]:
    err = actual - predicted
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(err * err).alias("_sse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(actual).alias("_vy"),
        F.var_pop(err).alias("_ve"),
        F.max(F.abs(err)).alias("_maxe"),
        F.avg(F.when(actual != 0, F.abs(err) / F.abs(actual))).alias("_ape"),
        F.count_if(actual == 0).alias("_nz"),
    ]


def metric_columns(n_features: int = 1) -> list[Column]:
    """Metric columns computed from ``metric_aggs``: n, mse, rmse, mae, r2 (1 - SSE/SST, with a
    constant label scoring 1 for a perfect fit and 0 otherwise), explained variance (same rule),
    max error, MAPE in percent over non-zero labels, zero-label count and adjusted R2."""
    n = F.col("_n").cast("double")
    sst = F.col("_vy") * n
    r2 = F.when(sst == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(1 - F.col("_sse") / sst)
    ev = F.when(F.col("_vy") == 0, F.when(F.col("_ve") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(1 - F.col("_ve") / F.col("_vy"))
    mse = F.col("_sse") / n
    return [
        F.col("_n").cast("long").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.col("_mae").alias("mae"),
        r2.alias("r2"),
        ev.alias("explained_variance"),
        F.col("_maxe").alias("max_error"),
        (F.lit(100.0) * F.col("_ape")).alias("mape"),
        F.col("_nz").cast("long").alias("n_zero_labels"),
        F.when(n - n_features - 1 > 0, 1 - (1 - r2) * (n - 1) / (n - n_features - 1)).alias("adj_r2"),
    ]


def regression_metrics(df: DataFrame, keys: Sequence[str], actual: str = "actual", predicted: str = "predicted", n_features: int = 1) -> DataFrame:
    agg = df.groupBy(*keys).agg(*metric_aggs(qcol(actual), qcol(predicted)))
    return agg.select(*keys, *metric_columns(n_features))


def classification_metrics(df: DataFrame, keys: Sequence[str], actual: str, predicted: str, probabilities: Mapping[str, str]) -> DataFrame:
    """Row count, accuracy, F1 weighted by actual class size and mean one-against-rest ROC AUC per
    key, where ``probabilities`` names each class's probability column.

    A class that is never predicted has F1 0. Equal probabilities count half in the AUC, and a class
    that all rows or none have is left out of its mean. Areas come from distributed running sums
    over the distinct probabilities.
    """
    is_actual, is_predicted = ({c: qcol(name).eqNullSafe(c) for c in probabilities} for name in (actual, predicted))
    counts = [F.count(F.lit(1)).alias("n"), F.avg(qcol(actual).eqNullSafe(qcol(predicted)).cast("double")).alias("accuracy")]
    for i, c in enumerate(probabilities):
        counts += [F.count_if(is_actual[c]).alias(f"_a{i}"), F.count_if(is_predicted[c]).alias(f"_p{i}"),
                   F.count_if(is_actual[c] & is_predicted[c]).alias(f"_t{i}")]
    f1 = [F.col(f"_a{i}") * F.coalesce(F.try_divide(2 * F.col(f"_t{i}"), F.col(f"_a{i}") + F.col(f"_p{i}")), F.lit(0.0))
          for i in range(len(probabilities))]
    shares = df.groupBy(*keys).agg(*counts).select(*keys, "n", "accuracy", (sum(f1[1:], start=f1[0]) / F.col("n")).alias("f1_weighted"))

    scores = F.array(*[F.struct(F.lit(c).alias("_class"), qcol(p).alias("_score"), is_actual[c].alias("_is")) for c, p in probabilities.items()])
    values = df.select(*keys, F.inline(scores)).groupBy(*keys, "_class", "_score").agg(
        F.count_if("_is").alias("_pos"), F.count_if(~F.col("_is")).alias("_neg")).checkpoint()
    below = with_running_sum(values, "_score", ["_neg"], [*keys, "_class"])
    won = F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2))
    areas = below.groupBy(*keys, "_class").agg(F.try_divide(won, F.sum("_pos") * F.sum("_neg")).alias("_auc"))
    return join_by_keys(shares, areas.groupBy(*keys).agg(F.avg("_auc").alias("auc")), keys, "left")


def evaluate_model(df: DataFrame, keys: Sequence[str], split_col: str = "split", actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Train and test RMSE, MAE and R2 side by side per key; null for an absent split."""
    m = regression_metrics(df, [*keys, split_col], actual, predicted)
    out = m.groupBy(*keys).agg(
        *[F.max(F.when(F.col(split_col) == s, F.col(k))).alias(f"{s}_{k}") for s in ("train", "test") for k in ("rmse", "mae", "r2")]
    )
    return out.select(*keys, *[f"{s}_{k}" for s in ("train", "test") for k in ("rmse", "mae", "r2")])


def compare_models(df: DataFrame, group: str, model: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per (group, model) test RMSE, MAE and R2, ranked within the group by RMSE ascending (ties by
    model name), best = rank 1. The ranked table has one row per model and group."""
    m = regression_metrics(df, [group, model], actual, predicted)
    w = Window.partitionBy(group).orderBy(F.col("test_rmse").asc_nulls_last(), F.col(model))
    return m.select(
        group, model, F.col("rmse").alias("test_rmse"), F.col("mae").alias("test_mae"), F.col("r2").alias("test_r2")
    ).withColumn("rank", F.row_number().over(w).cast("int")).withColumn("best", F.col("rank") == 1)


def residual_stats(df: DataFrame, keys: Sequence[str], bins: int = 30) -> DataFrame:
    """Residual mean, population std, min and max per key, with an equal-width histogram of the
    residuals (empty bins included)."""
    r = df.withColumn("_r", F.col("actual") - F.col("predicted"))
    stats = r.groupBy(*keys).agg(
        F.avg("_r").alias("mean"), F.stddev_pop("_r").alias("std"), F.min("_r").alias("min"), F.max("_r").alias("max")
    )
    binned = r.join(stats, list(keys)).withColumn("bin", equal_width_bin(F.col("_r"), F.col("min"), F.col("max"), bins))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).cast("long").alias("count"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "max"
    )


def residual_qq(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sorted residuals against standard normal quantiles at Filliben's plotting positions, with
    the least-squares line of sample on theoretical per key."""
    r = df.select(*keys, (F.col("actual") - F.col("predicted")).alias("sample"), F.col("pred_id"))
    ranked = with_global_rank(r, ["sample", "pred_id"], "_r0", partition_cols=keys)
    sizes = r.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    i = (F.col("_r0") + 1).cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / F.col("_n"))
    m = F.when(F.col("i") == F.col("_n"), mn).when(F.col("i") == 1, 1 - mn).otherwise((F.col("i") - 0.3175) / (F.col("_n") + 0.365))
    pts = join_by_keys(ranked, sizes, keys).withColumn("i", i).withColumn("theoretical", normal_quantile(m))
    line = pts.groupBy(*keys).agg(
        F.regr_slope(F.col("sample"), F.col("theoretical")).alias("slope"),
        F.regr_intercept(F.col("sample"), F.col("theoretical")).alias("intercept"),
    )
    return pts.join(line, list(keys)).select(*keys, F.col("i").cast("long").alias("i"), "theoretical", "sample", "slope", "intercept")


def dagostino_pearson(n: Column, g1: Column, excess_kurtosis: Column) -> tuple[Column, Column]:
    """(K2, p-value) of the D'Agostino-Pearson test from n and the biased sample skewness and
    excess kurtosis: the skewness z (D'Agostino 1970) and kurtosis z (Anscombe and Glynn 1983)."""
    n = n.cast("double")
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2 / (w2 - 1))
    ya = y / alpha
    z1 = delta * F.log(ya + F.sqrt(ya * ya + 1))
    b2 = excess_kurtosis + 3
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    term1 = 1 - 2 / (9 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4))
    term2 = F.signum(denom) * F.pow((1 - 2 / a) / F.abs(denom), 1.0 / 3.0)
    z2 = (term1 - term2) / F.sqrt(2 / (9 * a))
    k2 = z1 * z1 + z2 * z2
    return k2, F.exp(-k2 / 2)


def residual_normality(df: DataFrame, keys: Sequence[str], min_n: int = 8) -> DataFrame:
    r = F.col("actual") - F.col("predicted")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.skewness(r).alias("g1"), F.kurtosis(r).alias("g2"))
    k2, p = dagostino_pearson(F.col("n"), F.col("g1"), F.col("g2"))
    return agg.filter(F.col("n") >= min_n).select(
        *keys, F.col("n").cast("long"), k2.alias("k2"), p.alias("p_value"), (p >= 0.05).alias("normal")
    )


def actual_vs_predicted(df: DataFrame, keys: Sequence[str], bins: int = 20) -> DataFrame:
    """2-D histogram of actual against predicted on bounds shared by both axes, per key."""
    b = df.groupBy(*keys).agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lo"), F.greatest(F.max("actual"), F.max("predicted")).alias("hi")
    )
    j = df.join(b, list(keys)).select(
        *keys,
        equal_width_bin(F.col("actual"), F.col("lo"), F.col("hi"), bins).alias("bin_actual"),
        equal_width_bin(F.col("predicted"), F.col("lo"), F.col("hi"), bins).alias("bin_pred"),
        "lo",
        "hi",
    )
    return j.groupBy(*keys, "bin_actual", "bin_pred").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.first("lo").alias("lo"), F.first("hi").alias("hi")
    )


def _distribution(long: DataFrame, keys: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """n, mean, population std, min, max and the named exact quantiles of ``v`` per key."""
    v = F.col("v")
    stats = long.groupBy(*keys).agg(
        F.count(v).cast("long").alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    placed = exact_quantiles_by(long, keys, "v", list(quantiles.values()))
    return join_by_keys(stats, placed.withColumnsRenamed({f"q{i}": name for i, name in enumerate(quantiles)}), keys, "left")


def prediction_distribution(df: DataFrame, model: str = "model") -> DataFrame:
    """n, mean, median, population std, min and max of actual and of predicted per model."""
    long = df.select(
        qcol(model), F.inline(F.array(F.struct(F.lit("actual").alias("series"), F.col("actual").alias("v")),
                                      F.struct(F.lit("predicted").alias("series"), F.col("predicted").alias("v"))))
    )
    return _distribution(long, [model, "series"], {"median": 0.5}).select(model, "series", "n", "mean", "median", "std", "min", "max")


def error_distribution(df: DataFrame, model: str = "model") -> DataFrame:
    """Absolute, relative (percent, non-zero actual) and squared errors per model: n, mean,
    median, population std, min, max, p90 and p95."""
    err = F.col("actual") - F.col("predicted")
    long = df.select(
        qcol(model),
        F.inline(F.array(
            F.struct(F.lit("absolute").alias("error_type"), F.abs(err).alias("v")),
            F.struct(F.lit("relative").alias("error_type"), F.when(F.col("actual") != 0, 100.0 * F.abs(err) / F.abs(F.col("actual"))).alias("v")),
            F.struct(F.lit("squared").alias("error_type"), (err * err).alias("v")),
        )),
    ).filter(F.col("v").isNotNull())
    found = _distribution(long, [model, "error_type"], {"median": 0.5, "p90": 0.9, "p95": 0.95})
    return found.select(model, "error_type", "n", "mean", "median", "std", "min", "max", "p90", "p95")


def interval_residual(df: DataFrame, keys: Sequence[str], id_col: str = "pred_id", z: float = Z95) -> DataFrame:
    """predicted -/+ z * population std of the residuals of its key, and whether it covers."""
    s = df.groupBy(*keys).agg(F.stddev_pop(F.col("actual") - F.col("predicted")).alias("_s"))
    j = df.join(s, list(keys))
    lower = F.col("predicted") - F.lit(z) * F.col("_s")
    upper = F.col("predicted") + F.lit(z) * F.col("_s")
    return j.select(
        qcol(id_col), lower.alias("lower"), upper.alias("upper"),
        ((lower <= F.col("actual")) & (F.col("actual") <= upper)).alias("covered"),
    )


def interval_coverage(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share of rows whose actual lies within [lower, upper] and mean width, per key, over rows
    with both bounds; swapped bounds are not corrected."""
    d = df.filter(F.col("lower").isNotNull() & F.col("upper").isNotNull())
    covered = ((F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))).cast("double")
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(covered).alias("coverage"), F.avg(F.col("upper") - F.col("lower")).alias("mean_width")
    )