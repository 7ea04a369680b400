"""Seeded train/test splits that depend only on the seed and the row keys.

Each row gets a 64-bit hash of (seed, key). The test rows are the k rows with the smallest
(hash, key), found without sorting the table: rows are counted per 16-bit hash prefix, the
prefix holding the k-th row is refined by the next 16 bits, and only the handful of rows left
in that sub-range reach the driver. Every pass is a map-side-combined count, so the split
holds at any scale and is unchanged by repartitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import qcol


def seeded_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def _kth_smallest(df: DataFrame, group_cols: Sequence[str], k_by_group: dict[tuple, int]) -> dict[tuple, tuple[int, int]]:
    """Per group, the (hash, key) of the k-th smallest row (1-based) by (_h, _key)."""
    out: dict[tuple, tuple[int, int]] = {}
    need = {g: k for g, k in k_by_group.items() if k > 0}
    if not need:
        return out
    top = F.shiftright(F.col("_h"), 48)
    counts = df.groupBy(*group_cols, top.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    by_group: dict[tuple, list[tuple[int, int]]] = {}
    for r in counts:
        by_group.setdefault(tuple(r[c] for c in group_cols), []).append((r["_p"], r["_n"]))
    chosen = {}
    for g, k in need.items():
        seen = 0
        for p, n in sorted(by_group.get(g, [])):
            if seen + n >= k:
                chosen[g] = (p, k - seen)
                break
            seen += n
    # Second level: the next 16 bits inside the chosen top prefix of each group.
    mid = F.shiftright(F.col("_h"), 32).bitwiseAND(F.lit(0xFFFF))
    cond = F.lit(False)
    for g, (p, _) in chosen.items():
        c = top == F.lit(p)
        for name, val in zip(group_cols, g):
            c = c & (qcol(name) == F.lit(val))
        cond = cond | c
    counts2 = df.filter(cond).groupBy(*group_cols, top.alias("_p"), mid.alias("_q")).agg(F.count(F.lit(1)).alias("_n")).collect()
    by_group2: dict[tuple, list[tuple[int, int]]] = {}
    for r in counts2:
        g = tuple(r[c] for c in group_cols)
        if g in chosen and r["_p"] == chosen[g][0]:
            by_group2.setdefault(g, []).append((r["_q"], r["_n"]))
    chosen2 = {}
    for g, (p, rem) in chosen.items():
        seen = 0
        for q, n in sorted(by_group2.get(g, [])):
            if seen + n >= rem:
                chosen2[g] = (p, q, rem - seen)
                break
            seen += n
    cond = F.lit(False)
    for g, (p, q, _) in chosen2.items():
        c = (top == F.lit(p)) & (mid == F.lit(q))
        for name, val in zip(group_cols, g):
            c = c & (qcol(name) == F.lit(val))
        cond = cond | c
    rows = df.filter(cond).select(*group_cols, "_h", "_key").collect()
    per: dict[tuple, list[tuple[int, int]]] = {}
    for r in rows:
        per.setdefault(tuple(r[c] for c in group_cols), []).append((r["_h"], r["_key"]))
    for g, (p, q, rem) in chosen2.items():
        cand = [x for x in sorted(per.get(g, [])) if (x[0] >> 48) == p and ((x[0] >> 32) & 0xFFFF) == q]
        out[g] = cand[rem - 1]
    return out


def _below(threshold: tuple[int, int] | None) -> Column:
    if threshold is None:
        return F.lit(False)
    h, k = threshold
    return (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col("_key") <= F.lit(k)))


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Label each row 'train' or 'test'; exactly ceil(test_size * n) rows are 'test'."""
    tagged = df.withColumn("_h", seeded_hash(qcol(key), seed)).withColumn("_key", qcol(key))
    n = tagged.count()
    k = int(math.ceil(test_size * n - 1e-9))
    thr = _kth_smallest(tagged, [], {(): k}).get(())
    return tagged.withColumn(split_col, F.when(_below(thr), F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_key")


def stratified_quotas(counts: dict[tuple, int], test_size: float) -> dict[tuple, int]:
    """Largest-remainder test quotas per stratum summing to ceil(test_size * n), each within 1 of
    test_size * n_s; remainders tie by stratum order."""
    total = sum(counts.values())
    k = int(math.ceil(test_size * total - 1e-9))
    base = {g: int(math.floor(test_size * n)) for g, n in counts.items()}
    rest = k - sum(base.values())
    order = sorted(counts, key=lambda g: (-(test_size * counts[g] - base[g]), g))
    for g in order[:max(rest, 0)]:
        base[g] += 1
    return base


def stratified_split(df: DataFrame, key: str, strata: str, test_size: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """As ``train_test_split``, with each stratum's share of test rows kept."""
    tagged = df.withColumn("_h", seeded_hash(qcol(key), seed)).withColumn("_key", qcol(key))
    counts = {(r[strata],): r["count"] for r in tagged.groupBy(strata).count().collect()}
    quotas = stratified_quotas(counts, test_size)
    thr = _kth_smallest(tagged, [strata], quotas)
    cond = F.lit(False)
    for g, t in thr.items():
        stratum = qcol(strata).isNull() if g[0] is None else (qcol(strata) == F.lit(g[0]))
        cond = cond | (stratum & _below(t))
    return tagged.withColumn(split_col, F.when(cond, F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_key")
