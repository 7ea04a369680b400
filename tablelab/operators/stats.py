"""Statistical building blocks shared by the operators: exact and approximate quantiles,
equal-width binning and a distributed global rank.

Everything here is an aggregation or a projection that Spark partitions; only small results
(a handful of statistics, or one row per rank bucket) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import qcol
from tablelab.session import ensure_checkpoint_dir


def quantile(c: Column, probs: float | Sequence[float], approx: bool = False, accuracy: int = 100_000) -> Column:
    """Quantiles of ``c`` with linear interpolation between order statistics (position p*(n-1)).

    The exact form keeps one counter per distinct value in each partial aggregate, which is
    merged map-side; ``approx=True`` switches to a bounded-memory sketch for very large groups.
    """
    if approx:
        return F.percentile_approx(c, probs if isinstance(probs, float) else list(probs), accuracy)
    return F.percentile(c, probs if isinstance(probs, float) else list(probs))


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of ``value`` among ``bins`` equal-width bins on [lo, hi], the last bin closed.

    When lo equals hi the range is widened by 0.5 on each side. Null values give null.
    """
    same = lo == hi
    lo2 = F.when(same, lo - 0.5).otherwise(lo)
    hi2 = F.when(same, hi + 0.5).otherwise(hi)
    width = (hi2 - lo2) / F.lit(float(bins))
    raw = F.floor((value - lo2) / width).cast("int")
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    )


def widened_bounds(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


# Most rows one range of a distributed sort should hold, and the finest cut into ranges.
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 4096
# Up to so many cuts, comparing with each of them is faster than a search.
PLAIN_CUTS = 64


def _range_of(df: DataFrame, order_col: str) -> Column:
    """Number of the value range of ``order_col`` a row falls in, rising with the value (null: 0).

    Ranges hold about equally many rows. There are as many as shuffle partitions, and more once
    they would exceed ``ROWS_PER_RANGE`` rows each.
    """
    value = qcol(order_col).cast("double")

    def cut_into(ranges: int) -> tuple[int, list[float]]:
        probs = [i / ranges for i in range(1, ranges)] or [0.5]
        found = df.agg(F.count(value).alias("n"), F.percentile_approx(value, probs, 20 * ranges).alias("q")).first()
        return found["n"], sorted(set(found["q"] or []))

    ranges = min(MAX_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows, cuts = cut_into(ranges)
    if rows // ROWS_PER_RANGE > ranges:
        _, cuts = cut_into(min(MAX_RANGES, rows // ROWS_PER_RANGE))
    if len(cuts) <= PLAIN_CUTS:
        return F.coalesce(reduce(add, [(value >= c).cast("int") for c in cuts], F.lit(1)), F.lit(0))
    # Two short searches, first among every width-th cut and then within one block of cuts.
    cuts = [float("-inf"), *cuts]
    width = math.isqrt(len(cuts) - 1) + 1
    blocks = [cuts[i : i + width] for i in range(0, len(cuts), width)]

    def at_or_below(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda x: x <= value))

    block = F.greatest(at_or_below(F.lit([b[0] for b in blocks])), F.lit(1))
    inside = at_or_below(F.element_at(F.array(*[F.lit(b) for b in blocks]), block))
    return (block - 1) * width + inside


def join_by_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; the keys come from the left side."""
    renamed = right.withColumnsRenamed({k: f"_key{i}" for i, k in enumerate(keys)})
    same = reduce(and_, [qcol(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)], F.lit(True))
    return left.join(renamed, same, how).drop(*[f"_key{i}" for i in range(len(keys))])


def with_global_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str = "rank", partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based row number by ``order_cols`` (ascending), within ``partition_cols`` groups.

    A window without a partition would sort the whole table in one task. Instead the first
    order column is cut into ranges, rows are counted per (group, range), the small count table
    turns into offsets, and the row number is computed within each range in parallel. Order
    columns must give a total order for a unique result.
    """
    groups = list(partition_cols)
    tagged = df.withColumn("_bucket", _range_of(df, order_cols[0]))
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy(*groups, "_bucket").orderBy(*[qcol(c) for c in order_cols])
    rank = (F.row_number().over(within) - 1 + F.col("_offset")).cast("long")
    return join_by_keys(tagged, offsets, [*groups, "_bucket"]).withColumn(rank_col, rank).drop("_bucket", "_offset")


def with_running_sum(
    df: DataFrame, order_col: str, value_cols: Sequence[str], partition_cols: Sequence[str] = (), inclusive: bool = False
) -> DataFrame:
    """Add ``{v}_before`` = sum of ``v`` over rows with a smaller ``order_col`` (or not larger,
    with ``inclusive``) within each partition group, for rows with distinct order values, and
    ``{v}_total`` = sum of ``v`` over the whole group.

    As in ``with_global_rank``, the order column is cut into ranges, each range is summed, and
    the running sum inside a range is a window over that range only.
    """
    groups = list(partition_cols)
    tagged = df.withColumn("_bucket", _range_of(df, order_col))
    sums = tagged.groupBy(*groups, "_bucket").agg(*[F.sum(qcol(v)).alias(f"_s_{v}") for v in value_cols])
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_s_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
        *[F.sum(f"_s_{v}").over(whole).alias(f"{v}_total") for v in value_cols],
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(qcol(order_col))
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    before = {f"{v}_before": F.coalesce(F.sum(qcol(v)).over(within), F.lit(0)) + F.col(f"_o_{v}") for v in value_cols}
    return join_by_keys(tagged, offsets, [*groups, "_bucket"]).withColumns(before).drop("_bucket", *[f"_o_{v}" for v in value_cols])


def exact_quantiles_by(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles (position p*(n-1)) per group: the group columns and ``q{i}``
    per probability. Null values don't count; a group without any other value has no row.

    Rows are first counted per distinct value. Running sums of those counts, distributed over
    value ranges, tell which values stand at the wanted positions, so no task holds a group.
    """
    keys = list(group_cols)
    values = df.select(*[qcol(g) for g in keys], qcol(value_col).cast("double").alias("_v")).where("_v IS NOT NULL")
    ensure_checkpoint_dir(df.sparkSession)
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    placed = with_running_sum(counts, "_v", ["_n"], keys)

    def value_at(position: Column) -> Column:
        here = (F.col("_n_before") <= position) & (position < F.col("_n_before") + F.col("_n"))
        return F.max(F.when(here, F.col("_v")))

    found = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("_n_total") - 1)
        found += [value_at(F.floor(position)).alias(f"_lo{i}"), value_at(F.ceil(position)).alias(f"_hi{i}"),
                  F.max(position - F.floor(position)).alias(f"_part{i}")]
    quantiles = [(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_part{i}")).alias(f"q{i}") for i in range(len(probs))]
    return placed.groupBy(*keys).agg(*found).select(*keys, *quantiles)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column; nulls for a column without values."""
    cells = [F.struct(F.lit(c).alias("column"), qcol(c).cast("double").alias("value")) for c in columns]
    if not cells:
        return {}
    found = exact_quantiles_by(df.select(F.inline(F.array(*cells))), ["column"], "value", probs).collect()
    by_column = {r["column"]: [r[f"q{i}"] for i in range(len(probs))] for r in found}
    return {c: by_column.get(c, [None] * len(probs)) for c in columns}
