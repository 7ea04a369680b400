"""Price models on the clean listings: one job per model preset, cross-validation, learning
curves and hyperparameter searches. Every job splits priced listings 80/20 by a seeded hash of
listing_id and fits every statistic on the training rows only."""

from __future__ import annotations

import json
import math
import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.models import linear as L
from tablelab.models import regressors as R
from tablelab.models.prepare import LINEAR_SPEC, TREE_SPEC, Prepared, prepare
from tablelab.operators.stats import with_global_rank
from tablelab.sources.tables import read_clean_listings


def _prepared(spark: SparkSession, sf_dir: str, spec, with_vector: bool = False) -> Prepared:
    return prepare(read_clean_listings(spark, sf_dir), spec, with_vector)


def _test_predictions(spark: SparkSession, sf_dir: str, kind: str, params: dict | None = None) -> DataFrame:
    linear = kind in R.LINEAR_KINDS
    prep = _prepared(spark, sf_dir, LINEAR_SPEC if linear else TREE_SPEC, with_vector=not linear)
    model = R.fit(prep, kind, params)
    return model.transform(prep.test).select("listing_id", F.col("prediction").cast("double").alias("prediction"))


def linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least squares with intercept on screen size, RAM and status; test-split predictions."""
    return _test_predictions(spark, sf_dir, "linear")


def ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ridge (alpha 1, unscaled features, intercept unpenalised); test-split predictions."""
    return _test_predictions(spark, sf_dir, "ridge")


def lasso(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lasso (alpha 0.1); test-split predictions."""
    return _test_predictions(spark, sf_dir, "lasso")


def elastic_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Elastic net (alpha 0.1, L1 ratio 0.5); test-split predictions."""
    return _test_predictions(spark, sf_dir, "elastic_net")


def decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regression tree of depth at most 10; test-split predictions."""
    return _test_predictions(spark, sf_dir, "decision_tree")


def random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """100 bootstrapped trees using all features at every split; test-split predictions."""
    return _test_predictions(spark, sf_dir, "random_forest")


def gradient_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Squared-loss boosting, 100 rounds of depth-3 trees, rate 0.1; test-split predictions."""
    return _test_predictions(spark, sf_dir, "gradient_boosting")


def boosted_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosting preset: 100 rounds, rate 0.3, depth 6."""
    return _test_predictions(spark, sf_dir, "boosted_deep")


def boosted_leaf_limited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosting preset: 100 rounds, rate 0.1, at most 16 leaves (depth 4) and 20 rows per leaf."""
    return _test_predictions(spark, sf_dir, "boosted_leaf_limited")


def boosted_subsampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosting preset: 100 rounds, depth 6, each round on a seeded 80% row sample."""
    return _test_predictions(spark, sf_dir, "boosted_subsampled")


# ---- cross-validation from per-fold Gram matrices ----------------------------------------

FOLDS = 5


def fold_of_rank(rank, n: int, k: int = FOLDS):
    """Fold of a 0-based rank for k contiguous blocks whose sizes differ by at most one, larger
    first."""
    q, rem = divmod(n, k)
    big = rem * (q + 1)
    return F.when(rank < big, (rank / (q + 1)).cast("int")).otherwise((F.lit(rem) + (rank - big) / max(q, 1)).cast("int"))


def linear_cv_data(spark: SparkSession, sf_dir: str) -> tuple[Prepared, DataFrame, int]:
    """Prepared linear features with training rows ranked by listing_id and tagged by fold."""
    prep = _prepared(spark, sf_dir, LINEAR_SPEC)
    train = prep.train.select("listing_id", "label", *prep.features)
    ranked = with_global_rank(train, ["listing_id"], "_rank")
    n = train.count()
    return prep, ranked.withColumn("fold", fold_of_rank(F.col("_rank"), n)), n


def _fold_grams(prep: Prepared, folded: DataFrame) -> dict:
    return L.grams_by(folded, "fold", prep.features, "label")


def cv_scores(fold_grams: dict, kind: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> list[tuple[float, float]]:
    """(train MSE, validation MSE) per fold, each fold fitted on the other folds."""
    total = sum(fold_grams.values(), start=L.Gram(0.0, 0 * next(iter(fold_grams.values())).zz, 0 * next(iter(fold_grams.values())).zy, 0.0))
    out = []
    for f in sorted(fold_grams):
        rest = total - fold_grams[f]
        theta = L.solve(rest, kind, alpha, l1_ratio)
        out.append((rest.mse(theta), fold_grams[f].mse(theta)))
    return out


def cross_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five contiguous folds (by listing_id) of the linear price model: MSE per fold, their mean
    and population std."""
    prep, folded, _ = linear_cv_data(spark, sf_dir)
    scores = cv_scores(_fold_grams(prep, folded), "linear")
    mses = [s[1] for s in scores]
    mean, std = float(np.mean(mses)), float(np.std(mses))
    return spark.createDataFrame([(i, float(m), mean, std) for i, m in enumerate(mses)],
                                 "fold int, fold_mse double, mean_mse double, std_mse double")


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and validation MSE of the linear model at 10%..100% of each fold's training rows
    (the first rows by listing_id), mean and population std over five folds.

    Training subsets are nested prefixes, so each row is tagged, per other fold, with the first
    size whose prefix holds it; one aggregation gives a Gram per (fold, size step) and the
    cumulative sums give every subset's Gram.
    """
    prep, folded, n = linear_cv_data(spark, sf_dir)
    q, rem = divmod(n, FOLDS)
    sizes = [(q + 1) if f < rem else q for f in range(FOLDS)]
    starts = [sum(sizes[:f]) for f in range(FOLDS)]
    shares = [round(0.1 * s, 1) for s in range(1, 11)]
    m_of = {f: [max(1, int(math.floor(sh * (n - sizes[f]) + 1e-9))) for sh in shares] for f in range(FOLDS)}
    tags = []
    for f in range(FOLDS):
        pos = F.when(F.col("_rank") < starts[f], F.col("_rank")).otherwise(F.col("_rank") - sizes[f])
        step = F.lit(None).cast("int")
        for s in reversed(range(10)):
            step = F.when(pos < m_of[f][s], F.lit(s)).otherwise(step)
        tags.append(F.when(F.col("fold") != f, F.struct(F.lit(f).alias("cv_fold"), step.alias("step"))))
    exploded = folded.select("*", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull() & t["step"].isNotNull())).alias("t"))
    exploded = exploded.withColumn("_key", F.col("t.cv_fold") * 100 + F.col("t.step"))
    step_grams = L.grams_by(exploded, "_key", prep.features, "label")
    fold_grams = _fold_grams(prep, folded)
    zero = next(iter(fold_grams.values()))
    rows = []
    for s, share in enumerate(shares):
        tr, va, nt = [], [], []
        for f in range(FOLDS):
            g = L.Gram(0.0, 0 * zero.zz, 0 * zero.zy, 0.0)
            for t in range(s + 1):
                if f * 100 + t in step_grams:
                    g = g + step_grams[f * 100 + t]
            theta = L.solve(g, "linear")
            tr.append(g.mse(theta))
            va.append(fold_grams[f].mse(theta))
            nt.append(g.n)
        rows.append((float(share), float(np.mean(nt)), float(np.mean(tr)), float(np.std(tr)), float(np.mean(va)), float(np.std(va))))
    return spark.createDataFrame(rows, "size_share double, n_train double, train_mean double, train_std double, valid_mean double, valid_std double")


RIDGE_ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validated grid search of the ridge alpha; scores are negated MSE, and the winner is
    refitted on all training rows and scored on the test split."""
    prep, folded, _ = linear_cv_data(spark, sf_dir)
    fold_grams = _fold_grams(prep, folded)
    total = sum(fold_grams.values(), start=L.Gram(0.0, 0 * fold_grams[0].zz, 0 * fold_grams[0].zy, 0.0))
    test_gram = L.gram(prep.test, prep.features, "label")
    results = []
    for a in RIDGE_ALPHAS:
        sc = cv_scores(fold_grams, "ridge", a)
        results.append((a, -float(np.mean([s[0] for s in sc])), -float(np.mean([s[1] for s in sc])), float(np.std([s[1] for s in sc]))))
    order = sorted(results, key=lambda r: (-r[2], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order)}
    best = order[0][0]
    test_score = -test_gram.mse(L.solve(total, "ridge", best))
    rows = [(a, tr, te, sd, rank[a], float(test_score)) for a, tr, te, sd in results]
    return spark.createDataFrame(rows, "alpha double, mean_train_score double, mean_test_score double, std_test_score double, rank int, test_score double")


def sequential_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Elastic net tuned in rounds: alpha with L1 ratio 0.5, then the L1 ratio with the best alpha
    kept; one row per round with its winner and best mean negated MSE."""
    prep, folded, _ = linear_cv_data(spark, sf_dir)
    fold_grams = _fold_grams(prep, folded)

    def score(alpha, ratio):
        return -float(np.mean([s[1] for s in cv_scores(fold_grams, "elastic_net", alpha, ratio)]))

    rounds = []
    best_alpha, best_ratio, best = None, 0.5, -math.inf
    for a in [0.001, 0.01, 0.1, 1.0, 10.0]:
        s = score(a, 0.5)
        if s > best:
            best_alpha, best = a, s
    rounds.append((1, best_alpha, 0.5, best))
    best2, best_ratio = -math.inf, None
    for r in [0.1, 0.3, 0.5, 0.7, 0.9]:
        s = score(best_alpha, r)
        if s > best2:
            best_ratio, best2 = r, s
    rounds.append((2, best_alpha, best_ratio, best2))
    return spark.createDataFrame(rounds, "round int, alpha double, l1_ratio double, best_score double")


def adaboost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AdaBoost.R2 with up to 50 depth-3 trees and linear loss; test-split predictions."""
    return _test_predictions(spark, sf_dir, "adaboost")


def svr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """RBF-kernel epsilon-insensitive regression (C 1, epsilon 0.1) on standardised features via
    random Fourier features; test-split predictions."""
    return _test_predictions(spark, sf_dir, "svr")


def mlp_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One hidden layer of 100 ReLU units, squared loss, full-batch Adam; test-split predictions."""
    return _test_predictions(spark, sf_dir, "mlp")


def random_search_params(n_iter: int = 20, seed: int = 42) -> list[dict]:
    """Seeded draws of random forest settings: n_estimators 50..200, max_depth in {none, 10, 20,
    30}, min_samples_leaf 1..4."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_iter):
        out.append({"n_estimators": rng.randint(50, 200), "max_depth": rng.choice([None, 10, 20, 30]),
                    "min_samples_leaf": rng.randint(1, 4)})
    return out


def params_json(p: dict) -> str:
    return json.dumps(p, sort_keys=True)


def interval_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap intervals of the linear model: 1000 least-squares refits on Poisson-resampled
    training rows (seed 42); per test listing the full-data prediction and the 2.5th and 97.5th
    percentiles of the replicate predictions. The band covers the mean prediction, not noise."""
    from tablelab.models.bootstrap import interval_columns, replicate_grams, solve_replicates

    prep = _prepared(spark, sf_dir, LINEAR_SPEC)
    full = R.fit(prep, "linear")
    grams = replicate_grams(prep.train, "listing_id", prep.features, "label", 1000, 42)
    thetas = solve_replicates(grams)
    bands = interval_columns(prep.test, "listing_id", prep.features, thetas, 2.5, 97.5)
    point = full.transform(prep.test).select("listing_id", F.col("prediction").cast("double").alias("prediction"))
    return point.join(bands, "listing_id").select("listing_id", "prediction", "lower", "upper")


PREPROCESS_NUMERIC = ["inches", "ram_gb"]
PREPROCESS_CATEGORICAL = ["typename", "status", "storage_type"]


def _fit_preprocessor(spark: SparkSession, sf_dir: str) -> tuple[dict, dict]:
    """Training-row statistics: numeric fill (mean) with the mean and population std of the
    filled values; categorical fill (mode, ties to the smallest) with the sorted filled levels."""
    from tablelab.functions.specs import ram_gb_strict
    from tablelab.models.prepare import split_listings
    from tablelab.operators.cleaning import categorical_fill_values, numeric_fill_values
    from tablelab.operators.encoding import sorted_levels

    split = split_listings(read_clean_listings(spark, sf_dir))
    train = split.filter("split = 'train'").withColumn("ram_gb", ram_gb_strict(F.col("ram")))
    means = numeric_fill_values(train, PREPROCESS_NUMERIC, "mean")
    filled = train.fillna({c: v for c, v in means.items() if v is not None})
    spread = filled.agg(*[F.stddev_pop(c).alias(c) for c in PREPROCESS_NUMERIC]).first()
    numeric = {c: (means[c], means[c], spread[c]) for c in PREPROCESS_NUMERIC}
    modes = categorical_fill_values(train, PREPROCESS_CATEGORICAL, "most_frequent")
    cat_filled = train.fillna({c: v for c, v in modes.items() if v is not None})
    categorical = {c: (modes[c], sorted_levels(cat_filled, c)) for c in PREPROCESS_CATEGORICAL}
    return numeric, categorical


def preprocessor_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted imputation, scaling and one-hot statistics of the training listings: one row per
    numeric feature and one per categorical level."""
    numeric, categorical = _fit_preprocessor(spark, sf_dir)
    rows = [(c, "numeric", None, repr(float(fill)), float(m), float(s)) for c, (fill, m, s) in numeric.items()]
    rows += [(c, "level", lv, fill, None, None) for c, (fill, levels) in categorical.items() for lv in levels]
    return spark.createDataFrame(rows, "feature string, kind string, level string, fill string, mean double, std double")


def preprocessor_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New listings transformed with the frozen training statistics: imputed and standardised
    numeric features, then one int column per fitted level (unseen values all zero)."""
    from tablelab.functions.specs import ram_gb_strict
    from tablelab.sources.tables import read_clean_new_listings

    numeric, categorical = _fit_preprocessor(spark, sf_dir)
    new = read_clean_new_listings(spark, sf_dir).withColumn("ram_gb", ram_gb_strict(F.col("ram")))
    cols = [F.col("listing_id")]
    for c, (fill, m, s) in numeric.items():
        v = F.coalesce(F.col(c).cast("double"), F.lit(fill))
        cols.append(((v - F.lit(m)) / F.lit(s) if s else F.lit(0.0)).alias(c))
    for c, (fill, levels) in categorical.items():
        v = F.coalesce(F.col(c), F.lit(fill))
        cols += [F.coalesce((v == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{c}_{lv}") for lv in levels]
    return new.select(*cols)


KNN_SPEC_NUMERIC = ["inches", "ram_gb"]


def knn_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean price of the five nearest training listings (Euclidean on screen size and RAM, filled
    with training means and standardised with training mean and population std; distance ties
    to the smaller listing_id) for each test listing."""
    from tablelab.models.knn import knn_predict
    from tablelab.models.prepare import FeatureSpec

    spec = FeatureSpec(strict_ram=True, numeric=KNN_SPEC_NUMERIC)
    prep = _prepared(spark, sf_dir, spec)
    stats = prep.train.agg(*[F.avg(c).alias(f"m_{c}") for c in KNN_SPEC_NUMERIC], *[F.stddev_pop(c).alias(f"s_{c}") for c in KNN_SPEC_NUMERIC]).first()
    z = {f"z_{c}": (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0) for c in KNN_SPEC_NUMERIC}
    data = prep.data.withColumns(z)
    feats = list(z)
    return knn_predict(data.filter("split = 'train'"), data.filter("split = 'test'"), feats, "listing_id", "label", 5)


def price_elasticity_by_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per listing type, the least-squares price change per extra GB of RAM and per extra inch of
    screen (both fitted jointly with an intercept) over priced listings with both specs; one
    grouped Gram aggregation serves every type."""
    from tablelab.functions.specs import ram_gb_strict

    df = read_clean_listings(spark, sf_dir).withColumn("ram_gb", ram_gb_strict(F.col("ram")))
    df = df.filter(F.col("price").isNotNull() & F.col("ram_gb").isNotNull() & F.col("inches").isNotNull() & F.col("typename").isNotNull())
    grams = L.grams_by(df, "typename", ["ram_gb", "inches"], "price")
    rows = []
    for typename, g in sorted(grams.items()):
        theta = L.solve(g, "linear") if g.n >= 3 else [None, None, None]
        rows.append((typename, int(g.n), *[None if t is None else float(t) for t in theta]))
    return spark.createDataFrame(rows, "typename string, listings bigint, intercept double, per_gb_ram double, per_inch double")
