"""Exact running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def running_start(rows: DataFrame, group: str, amount: Column, key: list[str], rows_in_all: int) -> DataFrame:
    """Add ``start_in_group``: the total of ``amount`` over the rows that come before in the same group.

    The order is pseudo-random but fixed by ``key``. Each group is dealt into hash buckets of
    bounded size; buckets are summed first, so no task sorts a whole group. ``group`` must not
    be null.
    """
    buckets = rows_in_all // ROWS_PER_BUCKET + 1
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets))).withColumn("_amount", amount)
    sums = dealt.groupBy(group, "_bucket").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_bucket").orderBy(F.xxhash64(*key, F.lit(1)), *key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(base, [group, "_bucket"])
        .withColumn("start_in_group", F.col("_base") + F.col("_inside"))
        .drop("_bucket", "_amount", "_inside", "_base")
    )
