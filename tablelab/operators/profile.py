"""Profiling reports: the tables behind the usual exploratory charts.

Each report is a function from a DataFrame to a small DataFrame in long form. Per-column
statistics come from one aggregation over all columns, unpivoted with ``inline``; statistics
needed before a second pass (bounds, bin edges) are fitted once and passed on as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.columns import normal_pdf, qcol
from tablelab.operators.stats import column_quantiles, equal_width_bin, exact_quantiles_by, widened_bounds


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _inline(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _is_null_or_nan(field: T.StructField) -> Column:
    c = qcol(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: rows, distinct whole rows, groups of repeated rows and the rows in them.

    Grouping treats NaN as equal to NaN and null as equal to null.
    """
    groups = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("rows_in_groups"),
    ).withColumn("rows_removed", F.col("rows") - F.col("distinct_rows"))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: SQL type name, null count (NaN counts as null for floating columns),
    and the table's row count and extra copies of whole rows."""
    dup = duplicate_summary(df).first()
    stats = df.agg(*[F.count_if(_is_null_or_nan(f)).alias(f"n{i}") for i, f in enumerate(df.schema.fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").cast("long").alias("nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return stats.select(_inline(rows)).select(
        "column",
        "data_type",
        "nulls",
        F.lit(dup["rows"]).cast("long").alias("rows"),
        F.lit(dup["rows_removed"]).cast("long").alias("extra_copies"),
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    columns = list(columns or numeric_columns(df))
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        v = qcol(c).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"c{i}").cast("long").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.lit(quartiles[c][0]).cast("double").alias("q1"),
            F.lit(quartiles[c][1]).cast("double").alias("median"),
            F.lit(quartiles[c][2]).cast("double").alias("q3"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(_inline(rows))


def iqr_fences(df: DataFrame, columns: Sequence[str], t: float = 1.5) -> dict[str, tuple[float | None, float | None]]:
    """Fitted (lower, upper) fences q1 - t*iqr and q3 + t*iqr per column over non-null values."""
    out = {}
    for c, q in column_quantiles(df, columns, [0.25, 0.75]).items():
        if q[0] is None:
            out[c] = (None, None)
        else:
            iqr = q[1] - q[0]
            out[c] = (q[0] - t * iqr, q[1] + t * iqr)
    return out


def consistency_check(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: IQR fences and the count of values strictly outside them, with the
    number of complete rows and whether column names are unique."""
    columns = list(columns or numeric_columns(df))
    fences = iqr_fences(df, columns)
    complete = F.lit(True)
    for f in df.schema.fields:
        complete = complete & ~_is_null_or_nan(f)
    aggs = [F.count_if(complete).alias("complete")]
    for i, c in enumerate(columns):
        lo, hi = fences[c]
        v = qcol(c).cast("double")
        if lo is None:
            aggs.append(F.lit(0).alias(f"o{i}"))
        else:
            aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"))
    names_unique = len(set(df.columns)) == len(df.columns)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(fences[c][0]).cast("double").alias("lower"),
            F.lit(fences[c][1]).cast("double").alias("upper"),
            F.col(f"o{i}").cast("long").alias("outside"),
            F.col("complete").cast("long").alias("complete_rows"),
            F.lit(names_unique).alias("names_unique"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(_inline(rows))


def column_roles(
    df: DataFrame, numeric_threshold: float = 0.7, categorical_max_unique: int = 20
) -> DataFrame:
    """A modelling role per column, first rule that holds.

    Timestamps are datetime. Numeric columns: binary (at most two values, null counted as one),
    id (name ends in 'id'), numeric. Strings: numeric (share of all rows parsing as a number
    after trimming at least ``numeric_threshold``), datetime (every non-null value parses as a
    date and none as a number), binary, categorical (at most ``categorical_max_unique``
    distinct values), id, text. Distinct counts are exact.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = qcol(f.name)
        aggs += [F.count_distinct(c).alias(f"d{i}"), F.count(c).alias(f"nn{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.trim(c).try_cast("double")).alias(f"num{i}"))
            aggs.append(F.count(F.try_to_timestamp(F.trim(c))).alias(f"ts{i}"))
    stats = df.agg(*aggs).first()
    rows = stats["rows"]
    out = []
    for i, f in enumerate(fields):
        distinct = stats[f"d{i}"]
        non_null = stats[f"nn{i}"]
        name_is_id = f.name.lower().endswith("id")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            role = "datetime"
        elif isinstance(f.dataType, (T.NumericType, T.BooleanType)):
            with_null = distinct + (1 if non_null < rows else 0)
            role = "binary" if with_null <= 2 else ("id" if name_is_id else "numeric")
        elif isinstance(f.dataType, T.StringType):
            if rows > 0 and stats[f"num{i}"] >= numeric_threshold * rows:
                role = "numeric"
            elif non_null > 0 and stats[f"ts{i}"] == non_null and stats[f"num{i}"] == 0:
                role = "datetime"
            elif distinct <= 2:
                role = "binary"
            elif distinct <= categorical_max_unique:
                role = "categorical"
            elif name_is_id:
                role = "id"
            else:
                role = "text"
        else:
            role = "other"
        out.append((f.name, role, int(distinct)))
    schema = "column string, role string, n_distinct bigint"
    return _spark(df).createDataFrame(out, schema)


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percent (two places, half to even) of each column that has nulls, largest
    first, ties by column name."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(_is_null_or_nan(f)).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(F.lit(f.name).alias("column"), F.col(f"n{i}").cast("long").alias("missing"), F.col("rows").alias("rows"))
        for i, f in enumerate(fields)
    ]
    return (
        agg.select(_inline(rows))
        .filter(F.col("missing") > 0)
        .select("column", "missing", F.bround(F.lit(100.0) * F.col("missing") / F.col("rows"), 2).alias("percent"))
        .orderBy(F.col("missing").desc(), F.col("column"))
    )


def _shape_aggs(v: Column, prefix: str) -> list[Column]:
    return [
        F.count(v).alias(f"{prefix}n"),
        F.avg(v).alias(f"{prefix}mean"),
        F.stddev_samp(v).alias(f"{prefix}std"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
        F.skewness(v).alias(f"{prefix}skewness"),
        F.kurtosis(v).alias(f"{prefix}kurtosis"),
    ]


def distribution_stats(df: DataFrame, column: str) -> DataFrame:
    """Shape statistics of a column and of its natural log.

    The log row carries values only when every row, nulls included, is above zero (a single
    null or non-positive value disables it), as a log view of such a column is undefined.
    """
    v = qcol(column).cast("double")
    all_positive = F.count(F.lit(1)) == F.count_if(v > 0)
    log_v = F.log(F.when(v > 0, v))
    medians = column_quantiles(df.select(v.alias("r_median"), log_v.alias("l_median")), ["r_median", "l_median"], [0.5])
    agg = df.agg(*_shape_aggs(v, "r_"), *_shape_aggs(log_v, "l_"), all_positive.alias("ok"))
    agg = agg.withColumns({name: F.lit(q[0]).cast("double") for name, q in medians.items()})
    names = ["mean", "median", "std", "min", "max", "skewness", "kurtosis"]
    raw = F.struct(F.lit("raw").alias("scale"), F.col("r_n").cast("long").alias("n"), *[F.col(f"r_{k}").alias(k) for k in names])
    log = F.struct(
        F.lit("log").alias("scale"),
        F.when(F.col("ok"), F.col("l_n")).otherwise(F.lit(0)).cast("long").alias("n"),
        *[F.when(F.col("ok"), F.col(f"l_{k}")).alias(k) for k in names],
    )
    return agg.select(_inline([raw, log]))


def adjusted_skewness(g1: Column, n: Column) -> Column:
    """Adjusted Fisher-Pearson skewness G1 from the biased moment skewness g1."""
    return F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def target_skew_check(df: DataFrame, column: str) -> DataFrame:
    """Adjusted skewness of the label and, when it is above 1 in absolute value, that of its log
    over positive values. The label itself is not transformed."""
    v = qcol(column).cast("double")
    lv = F.log(F.when(v > 0, v))
    agg = df.agg(
        F.count(v).alias("n"), F.skewness(v).alias("g1"), F.count(lv).alias("ln"), F.skewness(lv).alias("lg1")
    )
    g = adjusted_skewness(F.col("g1"), F.col("n").cast("double"))
    lg = adjusted_skewness(F.col("lg1"), F.col("ln").cast("double"))
    return agg.select(
        F.col("n").cast("long").alias("n"),
        g.alias("skew_g1"),
        F.coalesce(F.abs(g) > 1, F.lit(False)).alias("needs_log"),
        F.when(F.abs(g) > 1, lg).alias("log_skew"),
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the non-null values, the last bin closed, empty bins included."""
    v = qcol(column).cast("double")
    b = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = _spark(df)
    if b["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    lo, hi = widened_bounds(b["lo"], b["hi"])
    counts = (
        df.select(equal_width_bin(v, F.lit(b["lo"]), F.lit(b["hi"]), bins).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    width = (hi - lo) / bins
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def _kde_from_stats(
    df: DataFrame, value: Column, grid_lo: Column, grid_hi: Column, points: int, h: Column, n: Column, keys: list[str]
) -> DataFrame:
    """Gaussian density on a grid: every value contributes to each of the ``points`` grid points
    through ``explode``; partial aggregation folds the contributions map-side."""
    step = (grid_hi - grid_lo) / F.lit(points - 1)
    # Repeated values are folded first, so the grid expansion grows with distinct values only.
    folded = df.select(*[qcol(k) for k in keys], value.alias("_v"), step.alias("_step"), grid_lo.alias("_lo"), h.alias("_h"),
                       n.alias("_n")).groupBy(*keys, "_v", "_step", "_lo", "_h", "_n").agg(F.count(F.lit(1)).alias("_w"))
    exploded = folded.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point") * F.col("_step")
    contrib = F.col("_w") * normal_pdf((x - F.col("_v")) / F.col("_h")) / (F.col("_n") * F.col("_h"))
    return exploded.groupBy(*keys, "point").agg(F.first(x).alias("x"), F.sum(contrib).alias("density"))


def kde_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min - 3h to max + 3h, with Scott's
    bandwidth h = s * n^(-1/5)."""
    v = qcol(column).cast("double")
    b = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = _spark(df)
    if not b["n"] or b["n"] < 2 or not b["s"]:
        return spark.createDataFrame([], "point int, x double, density double")
    n = float(b["n"])
    h = b["s"] * n ** (-0.2)
    lo, hi = b["lo"] - 3 * h, b["hi"] + 3 * h
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    out = _kde_from_stats(vals, F.col("v"), F.lit(lo), F.lit(hi), points, F.lit(h), F.lit(n), [])
    return out.select(F.col("point").cast("int"), "x", "density").orderBy("point")


def violin_density(df: DataFrame, group: str, column: str, points: int = 100) -> DataFrame:
    """Per-group Gaussian density on one grid shared by all groups (overall min to max); each group
    has its own Scott bandwidth. Groups with fewer than two values or no spread are absent."""
    v = qcol(column).cast("double")
    g = qcol(group)
    data = df.select(g.alias("_g"), v.alias("_v")).filter(F.col("_g").isNotNull() & F.col("_v").isNotNull())
    overall = data.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    spark = _spark(df)
    schema = f"{group} string, point int, x double, density double"
    if overall["lo"] is None:
        return spark.createDataFrame([], schema)
    per_group = data.groupBy("_g").agg(F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"))
    per_group = per_group.filter((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        "_g", F.col("_n").cast("double").alias("_n"), (F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).alias("_h")
    )
    # One row per group: the bandwidth table is as small as the number of groups.
    joined = data.join(per_group, "_g", "inner")
    out = _kde_from_stats(joined, F.col("_v"), F.lit(overall["lo"]), F.lit(overall["hi"]), points, F.col("_h"), F.col("_n"), ["_g"])
    return out.select(F.col("_g").alias(group), F.col("point").cast("int"), "x", "density").orderBy(group, "point")


def category_counts(df: DataFrame, column: str, top_n: int | None = None) -> DataFrame:
    """Rows per non-null level, most frequent first (ties by level); percent is of all rows,
    null rows included."""
    c = qcol(column)
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    out = (
        df.filter(c.isNotNull())
        .groupBy(c.alias(column))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(qcol(column), F.col("count").cast("long"), (F.lit(100.0) * F.col("count") / F.lit(total)).alias("percent"))
        .orderBy(F.col("count").desc(), qcol(column))
    )
    return out.limit(top_n) if top_n else out


def target_by_category(df: DataFrame, category: str, target: str, top_n: int | None = None) -> DataFrame:
    """count, mean, sample std, min and max of the target per non-null level, by mean descending
    (nulls last), then level. Levels without target values appear with count 0."""
    c, t = qcol(category), qcol(target).cast("double")
    out = (
        df.filter(c.isNotNull())
        .groupBy(c.alias(category))
        .agg(
            F.count(t).cast("long").alias("count"),
            F.avg(t).alias("mean"),
            F.stddev_samp(t).alias("std"),
            F.min(t).alias("min"),
            F.max(t).alias("max"),
        )
        .orderBy(F.col("mean").desc_nulls_last(), qcol(category))
    )
    return out.limit(top_n) if top_n else out


def box_stats(df: DataFrame, group: str, column: str) -> DataFrame:
    """Box-plot statistics per group: interpolated quartiles, whiskers at the most extreme values
    within 1.5 IQR of the box, and the count of values strictly beyond the fences."""
    g, v = qcol(group), qcol(column).cast("double")
    data = df.select(g.alias("_g"), v.alias("_v")).filter(F.col("_g").isNotNull() & F.col("_v").isNotNull())
    # Exact quartiles with bounded memory: a large group (one type holds most rows) is resolved
    # through a sketch bracket instead of one in-memory value table.
    quart = exact_quantiles_by(data, ["_g"], "_v", [0.25, 0.5, 0.75])
    n = data.groupBy("_g").agg(F.count(F.lit(1)).alias("n"))
    q = quart.join(n, "_g").select(
        "_g", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # The quartile table has one row per group; the join back is planned by size at runtime.
    j = data.join(q.select("_g", "_lo", "_hi"), "_g")
    w = j.groupBy("_g").agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_hi"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).cast("long").alias("n_beyond"),
    )
    return q.join(w, "_g").select(
        F.col("_g").alias(group), F.col("n").cast("long"), "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_beyond"
    ).orderBy(group)


def group_mean_ci(df: DataFrame, keys: Sequence[Column], key_names: Sequence[str], column: str, z: float = 1.959964) -> DataFrame:
    """Mean of the value per key combination with a normal confidence interval
    mean -/+ z * s / sqrt(n) (s the sample std; null below two values)."""
    v = qcol(column).cast("double")
    data = df.filter(v.isNotNull()).select(*[k.alias(n) for k, n in zip(keys, key_names)], v.alias("_v"))
    agg = data.groupBy(*key_names).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("_s")
    )
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    return agg.select(
        *key_names,
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("lo"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("hi"),
    )


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """2-D equal-width histogram of every unordered pair of numeric columns (by name), over the
    rows where both are non-null, each axis spanning that pair's own min and max."""
    cols = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = qcol(a).isNotNull() & qcol(b).isNotNull()
        aggs += [
            F.min(F.when(both, qcol(a))).alias(f"alo{k}"),
            F.max(F.when(both, qcol(a))).alias(f"ahi{k}"),
            F.min(F.when(both, qcol(b))).alias(f"blo{k}"),
            F.max(F.when(both, qcol(b))).alias(f"bhi{k}"),
        ]
    bounds = df.agg(*aggs).first()
    cells = []
    for k, (a, b) in enumerate(pairs):
        if bounds[f"alo{k}"] is None:
            continue
        both = qcol(a).isNotNull() & qcol(b).isNotNull()
        cells.append(
            F.when(
                both,
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    equal_width_bin(qcol(a), F.lit(bounds[f"alo{k}"]), F.lit(bounds[f"ahi{k}"]), bins).alias("bin_a"),
                    equal_width_bin(qcol(b), F.lit(bounds[f"blo{k}"]), F.lit(bounds[f"bhi{k}"]), bins).alias("bin_b"),
                ),
            )
        )
    if not cells:
        return _spark(df).createDataFrame([], "col_a string, col_b string, bin_a int, bin_b int, count bigint")
    exploded = df.select(F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("c")).select("c.*")
    return exploded.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).cast("long").alias("count"))


def outliers_iqr(df: DataFrame, columns: Sequence[str], id_col: str, t: float = 1.5) -> DataFrame:
    """Rows with a value strictly outside the IQR fences, per column, with the column's fences,
    outlier count and outlier percent of its non-null values."""
    fences = iqr_fences(df, columns, t)
    parts = []
    counts_aggs = []
    for i, c in enumerate(columns):
        lo, hi = fences[c]
        if lo is None:
            continue
        v = qcol(c).cast("double")
        outside = (v < F.lit(lo)) | (v > F.lit(hi))
        counts_aggs += [F.count_if(outside).alias(f"o{i}"), F.count(v).alias(f"n{i}")]
    counts = df.agg(*counts_aggs).first() if counts_aggs else None
    for i, c in enumerate(columns):
        lo, hi = fences[c]
        if lo is None:
            continue
        v = qcol(c).cast("double")
        n_out, n_all = counts[f"o{i}"], counts[f"n{i}"]
        parts.append(
            df.filter((v < F.lit(lo)) | (v > F.lit(hi))).select(
                F.lit(c).alias("column"),
                qcol(id_col).alias(id_col),
                v.alias("value"),
                F.lit(lo).alias("lower"),
                F.lit(hi).alias("upper"),
                F.lit(n_out).cast("long").alias("n_outliers"),
                F.lit(100.0 * n_out / n_all if n_all else None).cast("double").alias("percent"),
            )
        )
    if not parts:
        return _spark(df).createDataFrame([], f"column string, {id_col} bigint, value double, lower double, upper double, n_outliers bigint, percent double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outliers_zscore(df: DataFrame, columns: Sequence[str], id_col: str, threshold: float = 1.5) -> DataFrame:
    """Rows whose z-score, with the population std, exceeds the threshold in absolute value."""
    stats = df.agg(
        *[F.avg(qcol(c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(qcol(c)).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    parts = []
    for i, c in enumerate(columns):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or not s:
            continue
        v = qcol(c).cast("double")
        z = (v - F.lit(m)) / F.lit(s)
        parts.append(
            df.filter(F.abs(z) > threshold).select(F.lit(c).alias("column"), qcol(id_col).alias(id_col), v.alias("value"), z.alias("z"))
        )
    if not parts:
        return _spark(df).createDataFrame([], f"column string, {id_col} bigint, value double, z double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resample_monthly_mean(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Mean of the value per calendar month, labelled by the month's last day; every month from
    the first to the last with any row appears, empty ones with a null mean."""
    return resample_mean(df, time_col, value_col, "M")


_PERIODS = {
    # start of the period containing a date, its end, and the step between periods
    "D": (lambda d: d, lambda s: s, "INTERVAL 1 DAY"),
    "W": (lambda d: F.date_sub(d, F.weekday(d)), lambda s: F.date_add(s, 6), "INTERVAL 7 DAY"),
    "M": (lambda d: F.trunc(d, "month"), lambda s: F.last_day(s), "INTERVAL 1 MONTH"),
    "Q": (lambda d: F.trunc(d, "quarter"), lambda s: F.last_day(F.add_months(s, 2)), "INTERVAL 3 MONTH"),
    "Y": (lambda d: F.trunc(d, "year"), lambda s: F.last_day(F.add_months(s, 11)), "INTERVAL 1 YEAR"),
}


def resample_mean(df: DataFrame, time_col: str, value_col: str, freq: str = "M") -> DataFrame:
    """Mean of the value per calendar period (D day, W week from Monday, M month, Q quarter,
    Y year), labelled by the period's last day; every period from the first to the last with any
    row appears, empty ones with a null mean. Only one row per period is built, so the calendar
    side stays small whatever the row count."""
    start_of, end_of, step = _PERIODS[freq]
    period = start_of(F.to_date(qcol(time_col)))
    v = qcol(value_col).cast("double")
    grouped = df.filter(qcol(time_col).isNotNull()).groupBy(period.alias("_m")).agg(F.avg(v).alias("mean"), F.count(v).cast("long").alias("n"))
    span = grouped.agg(F.min("_m").alias("a"), F.max("_m").alias("b"))
    periods = span.select(F.explode(F.sequence(F.col("a"), F.col("b"), F.expr(step))).alias("_m"))
    return (
        periods.join(grouped, "_m", "left")
        .select(end_of(F.col("_m")).alias("period_end"), "mean", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
        .orderBy("period_end")
    )
