"""Correlation matrices over numeric columns, each pair on the rows where both are non-null.

Pearson is one aggregation for every pair. Spearman and Kendall first fold the rows of each
pair into weighted cells (a, b, count), so a value repeated on a third of the rows is one cell;
ranks and Kendall's pair counts come from distributed running sums over the distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import qcol
from tablelab.operators.stats import with_running_sum
from tablelab.session import ensure_checkpoint_dir


def _pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def _r_from(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    denom = F.sqrt(sxx * syy)
    return F.when((n >= 2) & (denom > 0), sxy / denom)


def _symmetric(spark, pairs_r: list[tuple[str, str, int, float | None]], diag: dict[str, tuple[int, float | None]]):
    rows = []
    for a, b, n, r in pairs_r:
        rows += [(a, b, n, r), (b, a, n, r)]
    rows += [(c, c, n, r) for c, (n, r) in diag.items()]
    return spark.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def pearson_pairs(df: DataFrame, columns: Sequence[str]) -> dict[tuple[str, str], tuple[int, float | None]]:
    """(n, r) for every unordered pair and every column with itself."""
    pairs = _pairs(columns) + [(c, c) for c in columns]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = qcol(a).cast("double"), qcol(b).cast("double")
        n = F.regr_count(y, x)
        aggs.append(F.struct(n.alias("n"), _r_from(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), n).alias("r")).alias(f"p{k}"))
    row = df.agg(*aggs).first()
    return {(a, b): (int(row[f"p{k}"]["n"]), row[f"p{k}"]["r"]) for k, (a, b) in enumerate(pairs)}


def corr_pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    res = pearson_pairs(df, columns)
    return _symmetric(df.sparkSession, [(a, b, *res[(a, b)]) for a, b in _pairs(columns)], {c: res[(c, c)] for c in columns})


def pair_cells(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Rows folded into weighted cells per pair, by default every unordered one and each column
    with itself: (pair, a, b, w), both non-null."""
    items = []
    for a, b in pairs or _pairs(columns) + [(c, c) for c in columns]:
        x, y = qcol(a).cast("double"), qcol(b).cast("double")
        items.append(F.when(x.isNotNull() & y.isNotNull(), F.struct(F.lit(f"{a}|{b}").alias("pair"), x.alias("a"), y.alias("b"))))
    exploded = df.select(F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("c")).select("c.*")
    return exploded.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).cast("double").alias("w"))


def _avg_ranks(cells: DataFrame, col: str) -> DataFrame:
    """Average rank (1-based, ties share the mean) of each distinct value of ``col`` per pair."""
    vals = cells.groupBy("pair", F.col(col).alias("v")).agg(F.sum("w").alias("w"))
    ranked = with_running_sum(vals, "v", ["w"], partition_cols=["pair"])
    return ranked.select("pair", F.col("v").alias(col), (F.col("w_before") + (F.col("w") + 1) / 2).alias(f"r_{col}"))


def corr_spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = pair_cells(df, columns).cache()
    ranked = cells.join(_avg_ranks(cells, "a"), ["pair", "a"]).join(_avg_ranks(cells, "b"), ["pair", "b"])
    w, x, y = F.col("w"), F.col("r_a"), F.col("r_b")
    agg = ranked.groupBy("pair").agg(
        F.sum(w).alias("n"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"), F.sum(w * x * x).alias("sxx"),
        F.sum(w * y * y).alias("syy"), F.sum(w * x * y).alias("sxy"),
    ).collect()
    cells.unpersist()
    res = {}
    for r in agg:
        n = r["n"]
        sxx = r["sxx"] - r["sx"] ** 2 / n
        syy = r["syy"] - r["sy"] ** 2 / n
        sxy = r["sxy"] - r["sx"] * r["sy"] / n
        val = sxy / np.sqrt(sxx * syy) if n >= 2 and sxx > 1e-12 * max(r["sxx"], 1) and syy > 1e-12 * max(r["syy"], 1) else None
        res[tuple(r["pair"].split("|"))] = (int(n), None if val is None else float(val))
    for a, b in _pairs(columns) + [(c, c) for c in columns]:
        res.setdefault((a, b), (0, None))
    return _symmetric(df.sparkSession, [(a, b, *res[(a, b)]) for a, b in _pairs(columns)], {c: res[(c, c)] for c in columns})


def _level_bits(cells: DataFrame) -> DataFrame:
    """The cells once for every binary digit of the rank of ``b``: (pair, level, prefix, a, zero,
    one), where ``prefix`` is made of the digits before and the weight stands under the digit."""
    values = cells.select("pair", "b").distinct()
    ranked = with_running_sum(values.withColumn("one", F.lit(1)), "b", ["one"], partition_cols=["pair"])
    placed = cells.join(ranked.select("pair", "b", F.col("one_before").alias("rank"), F.col("one_total").alias("ranks")), ["pair", "b"])
    digits = F.greatest(F.length(F.bin(F.col("ranks") - 1)), F.lit(1))
    levels = placed.withColumn("level", F.explode(F.sequence(F.lit(0), digits - 1)))
    digit = F.expr("shiftright(rank, level) & 1")
    return levels.groupBy("pair", "level", F.expr("shiftright(rank, level + 1)").alias("prefix"), "a").agg(
        F.sum(F.when(digit == 0, F.col("w")).otherwise(0.0)).alias("zero"), F.sum(F.when(digit == 1, F.col("w")).otherwise(0.0)).alias("one")
    )


def _tied_pairs(cells: DataFrame, column: str) -> DataFrame:
    """Rows of each pair of columns, and how many pairs of rows are tied on one of them."""
    counts = cells.groupBy("pair", column).agg(F.sum("w").alias("c"))
    return counts.groupBy("pair").agg(F.sum("c").alias("n"), F.sum(F.col("c") * (F.col("c") - 1) / 2).alias(f"tied_{column}"))


def kendall_tau_b(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Kendall's tau-b over all pairs of rows, exact, without comparing every pair of rows.

    Two different values of ``b`` first differ at one binary digit of their ranks. So at every
    digit, among cells that agree on the digits before, running sums over ``a`` count the rows
    with a smaller ``a`` and a smaller or larger ``b``. Each row takes part once per digit, and the
    running sums are cut into value ranges, so no task holds a whole column. The column with fewer
    values serves as ``b``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    distinct = df.agg(*[F.approx_count_distinct(qcol(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    values = dict(zip(columns, distinct))
    pairs = _pairs(columns)
    turned = [(a, b) if values[a] >= values[b] else (b, a) for a, b in pairs]
    cells = pair_cells(df, columns, [*turned, *((c, c) for c in columns)]).checkpoint()
    bits = _level_bits(cells.where(~F.col("pair").isin([f"{c}|{c}" for c in columns]))).checkpoint()
    running = with_running_sum(bits, "a", ["zero", "one"], partition_cols=["pair", "level", "prefix"])
    balance = running.groupBy("pair").agg(F.sum(F.col("zero_before") * F.col("one") - F.col("one_before") * F.col("zero")).alias("s"))
    rows = _tied_pairs(cells, "a").join(_tied_pairs(cells, "b").drop("n"), "pair").join(balance, "pair", "left").collect()
    found = {}
    for r in rows:
        a, b = r["pair"].split("|")
        total = r["n"] * (r["n"] - 1) / 2
        spread = ((total - r["tied_a"]) * (total - r["tied_b"])) ** 0.5
        balance_of = total - r["tied_a"] if a == b else r["s"] or 0.0
        found[frozenset((a, b))] = (int(r["n"]), float(balance_of / spread) if spread > 0 else None)
    result = {(a, b): found.get(frozenset((a, b)), (0, None)) for a, b in [*pairs, *((c, c) for c in columns)]}
    return _symmetric(df.sparkSession, [(a, b, *result[(a, b)]) for a, b in pairs], {c: result[(c, c)] for c in columns})
