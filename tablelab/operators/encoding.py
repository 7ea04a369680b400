"""Categorical encodings and numeric scalings as fit-then-project operators.

One-hot columns and saved model stages need their level list at fit time; ``MAX_LEVELS`` makes a
column with too many fail clearly. Ordinal codes have no such limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import qcol
from tablelab.operators.stats import column_quantiles, with_global_rank

MAX_LEVELS = 10_000


def sorted_levels(df: DataFrame, column: str, null_level: str | None = None) -> list[str]:
    """Distinct values of a column sorted by string order (code point order). Nulls are left out,
    or included as ``null_level`` when given."""
    c = qcol(column).cast("string")
    if null_level is not None:
        c = F.coalesce(c, F.lit(null_level))
    levels = df.select(c.alias("v")).filter(F.col("v").isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"column {column!r} has more than {MAX_LEVELS} levels")
    return sorted(r["v"] for r in levels)


def levels_by_column(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """The ``sorted_levels`` of several columns from one pass over the rows."""
    if not columns:
        return {}
    cells = F.array(*[F.struct(F.lit(i).alias("i"), qcol(c).cast("string").alias("v")) for i, c in enumerate(columns)])
    # With more rows than this, some column has too many levels.
    found = df.select(F.inline(cells)).where("v IS NOT NULL").distinct().limit(MAX_LEVELS * len(columns) + 1).collect()
    levels = {c: sorted(r["v"] for r in found if r["i"] == i) for i, c in enumerate(columns)}
    for column, values in levels.items():
        if len(values) > MAX_LEVELS:
            raise ValueError(f"column {column!r} has more than {MAX_LEVELS} levels")
    return levels


def onehot_columns(column: str, levels: Sequence[str], drop_first: bool = False, source: Column | None = None) -> list[Column]:
    """``{c}_{level}`` = 1 where the value equals the level, else 0 (null gives all zeros)."""
    src = source if source is not None else qcol(column)
    use = list(levels)[1:] if drop_first else list(levels)
    return [F.coalesce((src == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{column}_{lv}") for lv in use]


def label_code(column: str, levels: Sequence[str], null_level: str | None = "nan", unseen: int = -1) -> Column:
    """0-based rank of the value among the sorted levels; nulls take ``null_level``; a value not
    among the levels gets ``unseen``."""
    src = qcol(column).cast("string")
    if null_level is not None:
        src = F.coalesce(src, F.lit(null_level))
    mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return F.coalesce(F.element_at(mapping, src), F.lit(unseen)).cast("int")


def encode_onehot(df: DataFrame, columns: Sequence[str], drop_first: bool = True) -> DataFrame:
    keep = [qcol(c) for c in df.columns if c not in columns]
    new = []
    for c in columns:
        new += onehot_columns(c, sorted_levels(df, c), drop_first)
    return df.select(*keep, *new)


def with_label_code(df: DataFrame, column: str, name: str, null_level: str = "nan", source: DataFrame | None = None) -> DataFrame:
    """Add the 0-based rank of the value among the sorted levels. Levels are ranked and joined back
    as a table, so their number is not limited. They come from ``source``, by default ``df``: to code
    several columns in turn, give the table as it was before the first, or each code makes Spark
    work out all earlier ones twice."""
    value = F.coalesce(qcol(column).cast("string"), F.lit(null_level))
    # the first six bytes as a number sort like the string itself
    prefix = F.conv(F.rpad(F.hex(F.encode(F.col("_level"), "UTF-8")), 12, "0"), 16, 10).cast("double")
    levels = with_global_rank((df if source is None else source).select(value.alias("_level")).distinct().withColumn("_prefix", prefix), ["_prefix", "_level"], "_code")
    coded = df.withColumn("_level", value).join(levels.select("_level", F.col("_code").cast("int").alias("_code")), "_level")
    return coded.select(*[qcol(c) for c in df.columns if c != name], F.col("_code").alias(name))


def encode_label(df: DataFrame, columns: Sequence[str], suffix: str = "_code") -> DataFrame:
    source = df
    for c in columns:
        df = with_label_code(df, c, f"{c}{suffix}", source=source)
    return df


def encode_auto(df: DataFrame, columns: Sequence[str], drop_first: bool = True, onehot_max: int = 10) -> DataFrame:
    """Skip constant columns; cast two-valued columns to int where every value parses; one-hot
    below ``onehot_max`` levels, ordinal codes from there on."""
    counts = df.agg(*[F.count_distinct(qcol(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    many = [c for i, c in enumerate(columns) if counts[f"n{i}"] >= onehot_max and counts[f"n{i}"] > 2]
    source = df
    for c in many:
        df = with_label_code(df, c, c, source=source)
    few = [c for c in columns if c not in many]
    new: list[Column] = []
    for c in few:
        levels = sorted_levels(source, c)
        if len(levels) <= 1:
            new.append(qcol(c))
        elif len(levels) == 2 and all(_is_int(lv) for lv in levels):
            new.append(qcol(c).cast("string").try_cast("int").alias(c))
        else:
            new += onehot_columns(c, levels, drop_first)
    return df.select(*[qcol(c) for c in df.columns if c not in few], *new)


def _is_int(s: str) -> bool:
    try:
        int(s)
        return True
    except ValueError:
        return False


def standard_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.avg(qcol(c)).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(qcol(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standard_column(c: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / population std; 0 when the std is 0; nulls stay null."""
    if mean is None:
        return c.cast("double")
    if not std:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c - F.lit(mean)) / F.lit(std)


def scale_standard(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stats = standard_stats(df, columns)
    return df.withColumns({c: standard_column(qcol(c), *stats[c]) for c in columns})


def scale_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min); 0 when max equals min; nulls stay null."""
    row = df.agg(*[F.min(qcol(c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(qcol(c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    repl = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        v = qcol(c)
        if lo is None:
            repl[c] = v.cast("double")
        elif hi == lo:
            repl[c] = F.when(v.isNotNull(), F.lit(0.0))
        else:
            repl[c] = (v - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(repl)


def scale_robust(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - median) / IQR with interpolated quartiles; a zero IQR divides by 1."""
    repl = {}
    for c, q in column_quantiles(df, columns, [0.25, 0.5, 0.75]).items():
        if q[0] is None:
            continue
        iqr = q[2] - q[0]
        repl[c] = (qcol(c) - F.lit(q[1])) / F.lit(iqr if iqr != 0 else 1.0)
    return df.withColumns(repl)
