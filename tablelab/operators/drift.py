"""How far the values of one table have moved from those of another, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.stats import with_running_sum
from tablelab.session import ensure_checkpoint_dir


def column_drift(old: DataFrame, new: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """One row per column: kind, share of nulls on both sides, distance and unseen share.

    The distance over non-null values is the largest gap between the two cumulative
    distributions for numbers, and half the summed differences in share for categories. Unseen
    is the share of new values outside the old range, or whose level the old side lacks. Both
    are null when a side has no values; null shares are null for an empty table.
    """

    def cells(side: DataFrame, is_new: int) -> DataFrame:
        number = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"), F.lit(None).cast("string").alias("level")) for c in numbers]
        category = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("x"), F.col(c).alias("level")) for c in categories]
        return side.select(F.inline(F.array(*number, *category)), F.lit(is_new).alias("is_new"))

    ensure_checkpoint_dir(old.sparkSession)
    counts = cells(old, 0).unionByName(cells(new, 1)).groupBy("feature", "x", "level").agg(
        F.sum(1 - F.col("is_new")).alias("old"), F.sum("is_new").alias("new")).checkpoint()

    filled = F.col("x").isNotNull() | F.col("level").isNotNull()
    in_old = filled & (F.col("old") > 0)
    sides = counts.groupBy("feature").agg(
        F.sum("old").alias("rows_old"), F.sum("new").alias("rows_new"),
        F.sum(F.when(filled, F.col("old"))).alias("n_old"), F.sum(F.when(filled, F.col("new"))).alias("n_new"),
        F.min(F.when(in_old, F.col("x"))).alias("low"), F.max(F.when(in_old, F.col("x"))).alias("high"),
    )
    placed = with_running_sum(counts.where("x IS NOT NULL"), "x", ["old", "new"], ["feature"], inclusive=True)
    gap = F.abs(F.col("old_before") / F.col("old_total") - F.col("new_before") / F.col("new_total"))
    both = (F.col("old_total") > 0) & (F.col("new_total") > 0)
    number_gaps = placed.groupBy("feature").agg(F.max(F.when(both, gap)).alias("number_gap"))

    measured = counts.where(filled).join(sides, "feature").where("n_old > 0 AND n_new > 0")
    unseen = F.when(F.col("x").isNotNull(), (F.col("x") < F.col("low")) | (F.col("x") > F.col("high"))).otherwise(F.col("old") == 0)
    moved = measured.groupBy("feature").agg(
        (F.sum(F.abs(F.col("old") / F.col("n_old") - F.col("new") / F.col("n_new"))) / 2).alias("level_gap"),
        (F.sum(F.when(unseen, F.col("new")).otherwise(0)) / F.first("n_new")).alias("unseen_share"),
    )
    kinds = [(c, "number") for c in numbers] + [(c, "category") for c in categories]
    columns = old.sparkSession.createDataFrame(kinds, "feature string, kind string")
    found = columns.join(sides, "feature", "left").join(number_gaps, "feature", "left").join(moved, "feature", "left")

    def null_share(side: str):
        rows = F.col(f"rows_{side}")
        return F.when(rows > 0, 1 - F.coalesce(F.col(f"n_{side}"), F.lit(0)) / rows).alias(f"null_share_{side}")

    distance = F.when(F.col("kind") == "number", F.col("number_gap")).otherwise(F.col("level_gap"))
    return found.select("feature", "kind", null_share("old"), null_share("new"), distance.alias("distance"), "unseen_share")
