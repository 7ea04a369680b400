"""Whole runs: train and rank the default models and save the best with its feature stages,
score new listings with the saved model, compare many presets, rank feature importance and
classify listing condition."""

from __future__ import annotations

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.models import regressors as R
from tablelab.models.classifiers import CLASSIFIERS, fit_classifier, probability_column
from tablelab.models.prepare import LINEAR_SPEC, RUN_SPEC, TREE_SPEC, prepare, split_listings
from tablelab.operators import evaluation as E
from tablelab.operators.evaluation import regression_metrics
from tablelab.session import artifacts_dir
from tablelab.sources.tables import read_clean_listings, read_clean_new_listings

log = logging.getLogger(__name__)

RUN_MODELS = ["linear", "ridge", "lasso", "random_forest"]


def _leaderboard(scored: DataFrame) -> DataFrame:
    """Train and test RMSE, MAE and R2 per model from rows with model, split, label, prediction."""
    m = regression_metrics(scored, ["model", "split"], "label", "prediction")
    return m.groupBy("model").agg(
        *[F.max(F.when(F.col("split") == s, F.col(k))).alias(f"{s}_{k}") for s in ("train", "test") for k in ("rmse", "mae", "r2")]
    )


def _rank_by_test_r2(board: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("test_r2").desc_nulls_last(), F.col("model"))
    # The leaderboard has one row per model, so this window is tiny.
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def fit_and_score(prep, kinds):
    """Fit each preset on the prepared training rows; a model that fails is skipped. Returns the
    fitted models, their scored rows (model, split, label, prediction) and fit seconds."""
    models, parts, seconds = {}, [], {}
    for kind in kinds:
        try:
            start = time.time()
            model = R.fit(prep, kind)
            seconds[kind] = time.time() - start
        except Exception:
            log.exception("model %s failed and is left out", kind)
            continue
        models[kind] = model
        parts.append(model.transform(prep.data).select(F.lit(kind).alias("model"), "split", "label",
                                                        F.col("prediction").cast("double").alias("prediction")))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return models, scored, seconds


def train_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, split, fit feature stages on training rows, fit linear, ridge, lasso and random
    forest, rank them by test R2, save the best model with its feature stages, and write the
    leaderboard and a run report next to it."""
    out_dir = artifacts_dir(spark, sf_dir)
    clean = read_clean_listings(spark, sf_dir)
    prep = prepare(clean, RUN_SPEC, with_vector=True)
    models, scored, seconds = fit_and_score(prep, RUN_MODELS)
    board = _rank_by_test_r2(_leaderboard(scored)).cache()
    rows = board.orderBy("rank").collect()
    best = rows[0]["model"]
    best_model = PipelineModel([*prep.stages.stages, models[best]])
    best_model.write().overwrite().save(f"{out_dir}/best_model")
    board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    split_counts = {r["split"]: r["count"] for r in prep.data.groupBy("split").count().collect()}
    report = {
        "features": prep.features,
        "split_rows": split_counts,
        "models": [r.asDict() for r in rows],
        "fit_seconds": seconds,
        "best_model": best,
    }
    spark.createDataFrame([(json.dumps(report, default=float),)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/run_report"
    )
    return board.select("model", "train_rmse", "train_mae", "train_r2", "test_rmse", "test_mae", "test_r2", "rank")


def best_model_name(spark: SparkSession, sf_dir: str) -> str:
    """The model that ranks first in the training run of these tables, which runs first if it has
    not yet."""
    try:
        board = spark.read.parquet(f"{artifacts_dir(spark, sf_dir)}/leaderboard")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        board = train_run(spark, sf_dir)
    return board.where("rank = 1").first()["model"]


def saved_model(spark: SparkSession, sf_dir: str) -> PipelineModel:
    """The best model saved by ``train_run`` for these tables, training it first if absent."""
    best_model_name(spark, sf_dir)
    return PipelineModel.load(f"{artifacts_dir(spark, sf_dir)}/best_model")


def score_listings(model: PipelineModel, listings: DataFrame, include_features: bool = False) -> DataFrame:
    """One predicted price per listing from a saved model with its feature stages; with
    ``include_features`` the prediction follows the input columns."""
    keep = listings.columns if include_features else ["listing_id"]
    return model.transform(listings).select(*keep, F.col("prediction").cast("double").alias("predicted_price"))


def batch_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every new listing with the saved best model and write the predictions table."""
    model = saved_model(spark, sf_dir)
    scored = score_listings(model, read_clean_new_listings(spark, sf_dir))
    path = f"{artifacts_dir(spark, sf_dir)}/predictions"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the run's linear model, save it with its feature stages, load it back and score the
    new listings with both; before and after must be identical."""
    prep = prepare(read_clean_listings(spark, sf_dir), RUN_SPEC)
    fitted = PipelineModel([*prep.stages.stages, R.fit(prep, "linear")])
    path = f"{artifacts_dir(spark, sf_dir)}/roundtrip_linear"
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    new = read_clean_new_listings(spark, sf_dir)
    before = fitted.transform(new).withColumnRenamed("prediction", "before")
    keep = ["listing_id", "before", *[c for c in new.columns if c != "listing_id"]]
    both = loaded.transform(before.select(*keep)).withColumnRenamed("prediction", "after")
    return both.select("listing_id", F.col("before").cast("double"), F.col("after").cast("double"))


MANY_MODELS = ["linear", "ridge", "lasso", "elastic_net", "decision_tree", "random_forest", "gradient_boosting", "knn", "svr",
               "boosted_deep", "boosted_leaf_limited", "boosted_subsampled"]


def train_many(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the preset list on one split; leaderboard of train and test scores and fit seconds,
    by test R2 descending. A preset that fails to fit is left out."""
    prep = prepare(read_clean_listings(spark, sf_dir), TREE_SPEC, with_vector=True)
    _, scored, seconds = fit_and_score(prep, MANY_MODELS)
    board = _leaderboard(scored)
    secs = spark.createDataFrame(list(seconds.items()), "model string, fit_seconds double")
    return board.join(secs, "model").select(
        "model", "train_rmse", "train_mae", "train_r2", "test_rmse", "test_mae", "test_r2", "fit_seconds"
    ).orderBy(F.col("test_r2").desc_nulls_last(), "model")


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top 20 features per model: normalised impurity importance of the forest, signed
    coefficients of the linear model (ranked by absolute value)."""
    clean = read_clean_listings(spark, sf_dir)
    split = split_listings(clean)
    tree_prep = prepare(clean, TREE_SPEC, with_vector=True, split=split)
    forest = R.fit(tree_prep, "random_forest")
    imp = forest.featureImportances.toArray()
    rows = [("random_forest", f, float(v), abs(float(v))) for f, v in zip(tree_prep.features, imp)]
    lin_prep = prepare(clean, LINEAR_SPEC, split=split)
    lin = R.fit(lin_prep, "linear")
    theta = lin.state["theta"]
    rows += [("linear_regression", f, float(w), abs(float(w))) for f, w in zip(lin_prep.features, theta[1:])]
    out = []
    for model in ("random_forest", "linear_regression"):
        ranked = sorted([r for r in rows if r[0] == model], key=lambda r: (-r[3], r[1]))[:20]
        out += [(m, f, v, i + 1) for i, (m, f, v, _) in enumerate(ranked)]
    return spark.createDataFrame(out, "model string, feature string, importance double, rank int")


STATUS_LABELS = ["New", "Refurbished", "Used"]

CLASSIFY_SPEC = TREE_SPEC.__class__(
    lenient=["ram_gb", "weight_kg", "cpu_ghz"],
    numeric=["inches", "ram_gb", "weight_kg", "cpu_ghz", "price"],
    categorical=["typename", "opsys"],
)


def _status_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test-split condition predictions with class probabilities and the actual label."""
    prep = prepare(read_clean_listings(spark, sf_dir), CLASSIFY_SPEC, with_vector=True)
    label_index = F.array_position(F.array(*[F.lit(s) for s in STATUS_LABELS]), F.col("status")) - 1
    data = prep.data.filter(F.col("status").isin(STATUS_LABELS)).withColumn("status_index", label_index.cast("double"))
    clf = RandomForestClassifier(featuresCol="features", labelCol="status_index", numTrees=50, maxDepth=10, maxBins=64, seed=42)
    model = clf.fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data.filter(F.col("split") == "test")).withColumn("_p", vector_to_array("probability"))
    p = [F.col("_p")[i] for i in range(3)]
    best = F.when((p[0] >= p[1]) & (p[0] >= p[2]), F.lit(STATUS_LABELS[0])).when(p[1] >= p[2], F.lit(STATUS_LABELS[1])).otherwise(F.lit(STATUS_LABELS[2]))
    return scored.select("listing_id", best.alias("predicted"), p[0].alias("p_new"), p[1].alias("p_refurbished"),
                         p[2].alias("p_used"), F.col("status").alias("actual"))


def classify_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Random-forest classifier of listing condition from specs and price; per test listing the
    predicted label (highest probability, ties in label order) and the three class
    probabilities."""
    return _status_predictions(spark, sf_dir).drop("actual")


STATUS_PROBABILITIES = {label: probability_column(label) for label in STATUS_LABELS}


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy, weighted F1 and mean one-vs-rest ROC AUC (ties counted half) of the condition
    classifier on test rows, computed exactly from its predictions."""
    predictions = _status_predictions(spark, sf_dir).withColumn("_all", F.lit(1)).checkpoint()
    return E.classification_metrics(predictions, ["_all"], "actual", "predicted", STATUS_PROBABILITIES).drop("_all")


def train_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a forest, boosted trees and a logistic model for listing condition on the same training
    rows, save each, and write and return their train and test scores. A model that fails is left
    out."""
    out_dir = f"{artifacts_dir(spark, sf_dir)}/classifiers"
    prep = prepare(read_clean_listings(spark, sf_dir), CLASSIFY_SPEC, with_vector=True)
    known = prep.data.where(F.col("status").isin(STATUS_LABELS))
    train = known.where("split = 'train'")

    def fitted(kind: str) -> DataFrame | None:
        try:
            model = fit_classifier(train, kind, "status", STATUS_LABELS, prep.features, CLASSIFY_SPEC.numeric)
            PipelineModel([*prep.stages.stages, *model.stages]).write().overwrite().save(f"{out_dir}/{kind}")
            scored = model.transform(known).select(F.lit(kind).alias("model"), "split", "status", "predicted", *STATUS_PROBABILITIES.values())
            return scored.checkpoint()
        except Exception:
            log.exception("classifier %s failed and is left out", kind)
            return None

    with ThreadPoolExecutor(max_workers=len(CLASSIFIERS)) as pool:
        parts = [part for part in pool.map(fitted, CLASSIFIERS) if part is not None]
    if not parts:
        raise RuntimeError("every classifier failed; the log has the reasons")
    metrics = E.classification_metrics(reduce(DataFrame.unionByName, parts), ["model", "split"], "status", "predicted", STATUS_PROBABILITIES)
    names = {"accuracy": "accuracy", "f1": "f1_weighted", "auc": "auc"}
    board = metrics.groupBy("model").agg(*[F.max(F.when(F.col("split") == s, F.col(c))).alias(f"{s}_{name}")
                                           for s in ("train", "test") for name, c in names.items()])
    # One row per model, so this window is tiny.
    place = F.row_number().over(Window.orderBy(F.col("test_accuracy").desc_nulls_last(), "model"))
    board.withColumn("best", place == 1).write.mode("overwrite").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")
