"""Exact k-nearest-neighbour regression on a few numeric features, without comparing every test
row with every training row.

Training rows are folded into distinct feature points; each point keeps its row count and only
its k smallest keys with their labels (a row-number limit that Spark applies before the
shuffle, so a point shared by a third of the rows costs k rows per task). Points are placed in
square grid cells. Each distinct test point looks at the cells within a ring of r cells around
its own; once its k-th nearest row lies within r cell widths, no row outside the ring can be
closer, so the answer is exact. Unresolved test points retry with a ring twice as wide.
Distance ties are broken by the smaller key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dist(xs: Sequence[str], ys: Sequence[str]) -> Column:
    s = F.lit(0.0)
    for a, b in zip(xs, ys):
        s = s + (F.col(a) - F.col(b)) * (F.col(a) - F.col(b))
    return F.sqrt(s)


def knn_predict(train: DataFrame, test: DataFrame, features: Sequence[str], key: str, label: str, k: int = 5) -> DataFrame:
    """Mean label of the k nearest training rows (Euclidean) for each test row: (key, prediction)."""
    feats = list(features)
    rank = Window.partitionBy(*feats).orderBy(key)
    top = train.select(key, label, *feats).withColumn("_rn", F.row_number().over(rank)).filter(F.col("_rn") <= k)
    points = top.groupBy(*feats).agg(F.collect_list(F.struct(F.col(key).alias("id"), F.col(label).alias("y"))).alias("rows"))
    counts = train.groupBy(*feats).agg(F.count(F.lit(1)).alias("cnt"))
    points = points.join(counts, feats)
    span = train.agg(*[(F.max(f) - F.min(f)).alias(f) for f in feats]).first()
    n_points = points.count()
    total_rows = train.count()
    width = max([span[f] or 0.0 for f in feats] + [1e-9]) / max(1.0, n_points ** (1.0 / len(feats)))
    cell = [F.floor(F.col(f) / width).cast("long").alias(f"_c{i}") for i, f in enumerate(feats)]
    points = points.select("*", *cell).cache()
    box = points.agg(*[F.min(f"_c{i}").alias(f"lo{i}") for i in range(len(feats))],
                     *[F.max(f"_c{i}").alias(f"hi{i}") for i in range(len(feats))]).first()
    targets = test.select(*feats).distinct().select(*[F.col(f).alias(f"t_{f}") for f in feats],
                                                    *[F.floor(F.col(f) / width).cast("long").alias(f"_t{i}") for i, f in enumerate(feats)])
    # The ring, in cells, that reaches every training cell from a test point's own cell.
    reach = F.greatest(*[F.greatest(F.abs(F.col(f"_t{i}") - F.lit(box[f"lo{i}"])), F.abs(F.col(f"_t{i}") - F.lit(box[f"hi{i}"])))
                         for i in range(len(feats))], F.lit(0))
    targets = targets.withColumn("_reach", reach)
    need = min(k, total_rows)
    resolved_parts = []
    ring = 1
    pending = targets
    while True:
        offsets = F.sequence(F.lit(-ring), F.lit(ring))
        probe = pending
        for i in range(len(feats)):
            probe = probe.withColumn(f"_o{i}", F.explode(offsets)).withColumn(f"_c{i}", F.col(f"_t{i}") + F.col(f"_o{i}")).drop(f"_o{i}")
        cand = probe.join(points, [f"_c{i}" for i in range(len(feats))])
        cand = cand.withColumn("_d", _dist(feats, [f"t_{f}" for f in feats])).select(*[f"t_{f}" for f in feats], "_reach", "_d", F.explode("rows").alias("r"))
        w = Window.partitionBy(*[f"t_{f}" for f in feats]).orderBy("_d", "r.id")
        nearest = cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= need)
        summary = nearest.groupBy(*[f"t_{f}" for f in feats], "_reach").agg(
            F.count(F.lit(1)).alias("_n"), F.max("_d").alias("_dk"), F.avg("r.y").alias("prediction")
        )
        covered = F.col("_reach") <= ring
        ok = ((F.col("_n") >= need) & (F.col("_dk") <= F.lit(ring * width))) | covered
        summary = summary.checkpoint(eager=True)
        resolved_parts.append(summary.filter(ok).select(*[f"t_{f}" for f in feats], "prediction"))
        done_keys = summary.filter(ok).select(*[f"t_{f}" for f in feats])
        pending = pending.join(done_keys, [f"t_{f}" for f in feats], "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        ring *= 2
    points.unpersist()
    resolved = resolved_parts[0]
    for p in resolved_parts[1:]:
        resolved = resolved.unionByName(p)
    cond = [test[f].eqNullSafe(resolved[f"t_{f}"]) for f in feats]
    return test.join(resolved, cond).select(key, F.col("prediction").cast("double").alias("prediction"))
