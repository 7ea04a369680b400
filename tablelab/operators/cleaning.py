"""Missing values, outliers and rare levels.

Each operator fits its statistics with one aggregation (collected as a handful of numbers per
column) and applies them as a single projection, so the fitted form can be reused on other
rows, such as a test split, without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.columns import qcol
from tablelab.operators.profile import column_roles
from tablelab.operators.stats import column_quantiles


def _clamp(v: Column, lo: float | None, hi: float | None) -> Column:
    """Clamp without touching nulls (least/greatest would replace a null by the bound)."""
    if lo is None or hi is None:
        return v
    return F.when(v.isNull(), v).when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v)


def null_shares(df: DataFrame) -> dict[str, float]:
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(qcol(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    rows = row["_rows"]
    return {c: (row[f"n{i}"] / rows if rows else 0.0) for i, c in enumerate(df.columns)}


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Drop columns whose null share is strictly above ``threshold``.

    Returns (report, table): one report row per column with its null share and whether it is
    kept, and the input without the dropped columns (all rows kept).
    """
    shares = null_shares(df)
    report = df.sparkSession.createDataFrame(
        [(c, float(s), bool(s <= threshold)) for c, s in shares.items()], "column string, null_share double, kept boolean"
    )
    kept = [c for c, s in shares.items() if s <= threshold]
    return report, df.select(*[qcol(c) for c in kept])


def drop_null_rows(df: DataFrame) -> DataFrame:
    return df.na.drop(how="any")


def numeric_fill_values(df: DataFrame, columns: Sequence[str], strategy: str = "mean") -> dict[str, float | None]:
    """Fill value per column: mean, interpolated median or 0 of the non-null values."""
    if strategy in ("zero", "constant") or not columns:
        return {c: 0.0 for c in columns}
    if strategy == "median":
        return {c: q[0] for c, q in column_quantiles(df, columns, [0.5]).items()}
    if strategy != "mean":
        raise ValueError(f"unknown numeric strategy {strategy!r}")
    row = df.agg(*[F.avg(qcol(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"v{i}"] for i, c in enumerate(columns)}


def categorical_fill_values(df: DataFrame, columns: Sequence[str], strategy: str = "most_frequent") -> dict[str, str | None]:
    """Fill value per column: the most frequent non-null value (smallest on a tie) or 'Unknown'."""
    if strategy in ("constant", "unknown") or not columns:
        return {c: "Unknown" for c in columns}
    if strategy != "most_frequent":
        raise ValueError(f"unknown categorical strategy {strategy!r}")
    row = df.agg(*[F.mode(qcol(c), deterministic=True).alias(f"v{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"v{i}"] for i, c in enumerate(columns)}


def fill(df: DataFrame, values: dict[str, object], suffix: str = "") -> list[Column]:
    """Columns with nulls replaced by the fitted values (named ``{c}{suffix}``)."""
    return [F.coalesce(qcol(c), F.lit(v)).alias(f"{c}{suffix}") for c, v in values.items()]


def handle_missing_auto(
    df: DataFrame,
    threshold: float = 0.5,
    numeric_strategy: str = "mean",
    categorical_strategy: str = "most_frequent",
    protect: Sequence[str] = (),
) -> DataFrame:
    """Drop columns over the null-share threshold, infer roles again, then fill numeric columns
    with the mean (or median) and categorical and binary columns with the mode. Text, id and
    datetime columns keep their nulls; ``protect`` names columns that are never dropped."""
    shares = null_shares(df)
    kept = [c for c, s in shares.items() if s <= threshold or c in protect]
    df = df.select(*[qcol(c) for c in kept])
    roles = {r["column"]: r["role"] for r in column_roles(df).collect()}
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in kept if roles[c] == "numeric" and isinstance(types[c], T.NumericType) and c not in protect]
    numeric_str = [c for c in kept if roles[c] == "numeric" and isinstance(types[c], T.StringType)]
    categorical = [c for c in kept if roles[c] in ("categorical", "binary") and c not in protect]
    num_fill = numeric_fill_values(df, numeric, numeric_strategy) if numeric else {}
    cat_num = [c for c in categorical if isinstance(types[c], T.NumericType)]
    cat_str = [c for c in categorical if not isinstance(types[c], T.NumericType)]
    cat_fill = categorical_fill_values(df, cat_str, categorical_strategy) if cat_str else {}
    # Two-valued numeric columns are filled with their most frequent value, never a string.
    num_mode = categorical_fill_values(df, cat_num, "most_frequent") if cat_num else {}
    out = []
    for c in kept:
        if c in num_fill:
            out.append(F.coalesce(qcol(c), F.lit(num_fill[c])).alias(c))
        elif c in cat_fill:
            out.append(F.coalesce(qcol(c), F.lit(cat_fill[c])).alias(c))
        elif c in num_mode:
            out.append(F.coalesce(qcol(c), F.lit(num_mode[c]).cast(types[c])).alias(c))
        elif c in numeric_str:
            out.append(qcol(c).try_cast("double").alias(c))
        else:
            out.append(qcol(c))
    return df.select(*out)


def mean_std(df: DataFrame, columns: Sequence[str], population: bool = False) -> dict[str, tuple[float | None, float | None]]:
    std = F.stddev_pop if population else F.stddev_samp
    row = df.agg(*[F.avg(qcol(c)).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[std(qcol(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def outlier_clip(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Clamp each column to mean -/+ threshold * sample std; nulls stay null."""
    stats = mean_std(df, columns)
    repl = {}
    for c in columns:
        m, s = stats[c]
        repl[c] = _clamp(qcol(c), None, None) if m is None or s is None else _clamp(qcol(c), m - threshold * s, m + threshold * s)
    return df.withColumns(repl)


def outlier_remove(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Drop rows with abs(z) above the threshold, column by column in order; each column's mean
    and sample std are computed on the rows that survived the previous columns. Rows with a
    null in the tested column are kept."""
    out = df
    for c in columns:
        m, s = mean_std(out, [c])[c]
        if m is None or not s:
            continue
        v = qcol(c)
        out = out.filter(v.isNull() | (F.abs((v - F.lit(m)) / F.lit(s)) <= threshold))
        # Cut the lineage so the next column's statistics do not re-run every earlier filter.
        out = out.checkpoint(eager=True) if len(columns) > 2 else out
    return out


def winsorize_bounds(df: DataFrame, columns: Sequence[str], threshold: float = 3.0, iqr_t: float = 1.5) -> dict[str, tuple[float, float]]:
    """IQR fences of the columns that have a value with abs(z) above the threshold (z from the mean
    and sample std); other columns are not treated and are absent from the result."""
    aggs = []
    for i, c in enumerate(columns):
        v = qcol(c).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    treated = []
    for i, c in enumerate(columns):
        m, s, lo, hi = row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]
        if m is not None and s and max(abs(lo - m), abs(hi - m)) / s > threshold:
            treated.append(c)
    quartiles = column_quantiles(df, treated, [0.25, 0.75])
    return {c: (q1 - iqr_t * (q3 - q1), q3 + iqr_t * (q3 - q1)) for c, (q1, q3) in quartiles.items()}


def clamp_columns(bounds: dict[str, tuple[float, float]]) -> dict[str, Column]:
    return {c: _clamp(qcol(c), lo, hi) for c, (lo, hi) in bounds.items()}


def outlier_winsorize(df: DataFrame, columns: Sequence[str], threshold: float = 3.0, iqr_t: float = 1.5) -> DataFrame:
    """Clamp to the IQR fences, but only columns where some value has abs(z) above the threshold
    (z from the mean and sample std)."""
    repl = clamp_columns(winsorize_bounds(df, columns, threshold, iqr_t))
    return df.withColumns(repl) if repl else df


def rare_levels_kept(df: DataFrame, column: str, threshold: float = 0.01) -> list[str]:
    """Levels whose row share is at least ``threshold``: at most 1/threshold of them exist."""
    total = df.count()
    counts = df.filter(qcol(column).isNotNull()).groupBy(qcol(column).alias("v")).count()
    return [r["v"] for r in counts.filter(F.col("count") >= F.lit(threshold * total)).collect()]


def group_rare_categories(df: DataFrame, columns: Sequence[str], threshold: float = 0.01, other: str = "Other") -> DataFrame:
    """Non-null levels with fewer than ``threshold`` of all rows become ``other``; nulls stay."""
    repl = {}
    for c in columns:
        kept = rare_levels_kept(df, c, threshold)
        v = qcol(c)
        repl[c] = F.when(v.isNull() | v.isin(kept), v).otherwise(F.lit(other))
    return df.withColumns(repl)


def resolve_label(columns: Sequence[str], wanted: str = "price") -> str:
    """The label column: ``wanted`` exactly, else ignoring case, else the first name containing it."""
    if wanted in columns:
        return wanted
    for c in columns:
        if c.lower() == wanted.lower():
            return c
    for c in columns:
        if wanted.lower() in c.lower():
            return c
    raise ValueError(f"no label column like {wanted!r}")


def select_features(df: DataFrame, wanted_label: str = "price", keep: Sequence[str] = ()) -> DataFrame:
    """Numeric feature columns (not the label, not names ending in 'id') and the label, renamed
    ``label``, for rows with a label; booleans become doubles."""
    label = resolve_label(df.columns, wanted_label)
    feats = []
    for f in df.schema.fields:
        if f.name == label or f.name.lower().endswith("id"):
            continue
        if isinstance(f.dataType, T.BooleanType):
            feats.append(qcol(f.name).cast("double").alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            feats.append(qcol(f.name))
    return df.filter(qcol(label).isNotNull()).select(*[qcol(k) for k in keep], *feats, qcol(label).cast("double").alias("label"))


def dedupe(df: DataFrame, subset: Sequence[str] | None = None, keep: str | bool = "first", order_by: Sequence[str] = ()) -> DataFrame:
    """Remove repeated rows, judged on ``subset`` (all columns by default).

    ``keep='first'`` or ``'last'`` keeps one member of each group, the first or last by
    ``order_by`` (required then, since rows have no inherent order); ``keep=False`` drops every
    member of a repeated group. Whole-row de-duplication needs no order.
    """
    from pyspark.sql import Window

    cols = list(subset or df.columns)
    if keep is False:
        w = Window.partitionBy(*[qcol(c) for c in cols])
        return df.withColumn("_cnt", F.count(F.lit(1)).over(w)).filter(F.col("_cnt") == 1).drop("_cnt")
    if not subset or set(cols) == set(df.columns):
        return df.dropDuplicates()
    if not order_by:
        raise ValueError("keeping the first or last member of a group needs order_by")
    order = [qcol(c).asc() if keep == "first" else qcol(c).desc() for c in order_by]
    w = Window.partitionBy(*[qcol(c) for c in cols]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
