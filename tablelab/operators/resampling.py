"""Bootstrap resampling of grouped means, without moving or repeating any row."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mean_replicates(rows: DataFrame, keys: Sequence[str], column: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Resampled means per group: the keys, ``replicate`` (from 0) and ``replicate_mean``.

    Drawing rows with replacement gives each about Poisson(1) copies, so ``c`` rows of one value
    have Poisson(c) copies together. Rows are therefore first counted by value, and each distinct
    value draws its copies from a generator seeded by its group and itself: results do not depend
    on the order or placement of rows. Null values are left out, and so are the replicates in
    which a small group has no rows.
    """
    counted = rows.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).cast("double").alias("_value")).count()
    # A null key is marked beside its value, as hashing skips nulls.
    marks = [c for k in keys for c in (F.col(k), F.col(k).isNull())]
    group = F.xxhash64(*marks)
    seeded = counted.select(group.alias("_group"), F.xxhash64(F.lit(seed), group, "_value").alias("_seed"), "_value", "count")

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("_group"):
                copies, total = np.zeros(replicates), np.zeros(replicates)
                for key, value, count in zip(part["_seed"], part["_value"], part["count"]):
                    drawn = np.random.default_rng(int(key) & 0xFFFFFFFFFFFFFFFF).poisson(count, replicates)
                    copies += drawn
                    total += drawn * value
                yield pd.DataFrame({"_group": name, "replicate": np.arange(replicates, dtype=np.int32), "_copies": copies, "_total": total})

    sums = seeded.mapInPandas(partial_sums, "_group long, replicate int, _copies double, _total double")
    means = sums.groupBy("_group", "replicate").agg((F.try_divide(F.sum("_total"), F.sum("_copies"))).alias("replicate_mean"))
    groups = counted.select(*keys, group.alias("_group")).distinct()
    return groups.join(means.where("replicate_mean IS NOT NULL"), "_group").select(*keys, "replicate", "replicate_mean")
