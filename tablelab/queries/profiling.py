"""Profiling jobs over the listings: table overview, summaries, distributions, outliers and
time series. Each job takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import qcol
from tablelab.functions.specs import lenient_specs
from tablelab.operators import profile as P
from tablelab.operators.stats import exact_quantiles_by
from tablelab.queries.sql_common import CLEAN_LISTINGS_CTE, PARSED_SPECS_CTE
from tablelab.sources.tables import read_clean_listings, read_table

NUMERIC_LISTING_COLUMNS = ["listing_id", "seller_id", "inches", "price"]


def table_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-column type and null count of the raw listings, with row and extra-copy counts."""
    return P.table_overview(read_table(spark, sf_dir, "listings"))


def dedupe_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many raw listing rows are repeated deliveries and what de-duplication removes."""
    return P.duplicate_summary(read_table(spark, sf_dir, "listings")).select(
        "rows", "distinct_rows", "duplicate_groups", "rows_in_groups", "rows_removed"
    )


DEDUPE_REPORT_SQL = """
WITH g AS (SELECT count(*) AS n FROM listings GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_groups,
       (sum(n) - count(*))::BIGINT AS rows_removed
FROM g
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "listing_id, seller_id, listed_at, ingested_at, company, typename, inches, screenresolution, touch, cpu, ram, "
    "memory, storage_type, gpu, opsys, weight, status, description, price",
)


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric column of the clean listings."""
    return P.describe(read_clean_listings(spark, sf_dir), NUMERIC_LISTING_COLUMNS)


DESCRIBE_NUMERIC_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
long AS (
  SELECT 'listing_id' AS col, listing_id::DOUBLE AS v FROM clean UNION ALL
  SELECT 'seller_id', seller_id::DOUBLE FROM clean UNION ALL
  SELECT 'inches', inches FROM clean UNION ALL
  SELECT 'price', price FROM clean)
SELECT col AS "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY col
"""


def consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """IQR fences and outside counts per numeric column, complete rows and name uniqueness."""
    return P.consistency_check(read_clean_listings(spark, sf_dir), NUMERIC_LISTING_COLUMNS)


def column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A modelling role per column of the clean listings."""
    return P.column_roles(read_clean_listings(spark, sf_dir))


def missing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null count and share per column of the clean listings, largest first."""
    return P.missing_profile(read_clean_listings(spark, sf_dir))


def distribution_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shape statistics of the price and of its log."""
    return P.distribution_stats(read_clean_listings(spark, sf_dir), "price")


def target_skew_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjusted skewness of the price label and whether to profile its log."""
    return P.target_skew_check(read_clean_listings(spark, sf_dir), "price")


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """30-bin equal-width histogram of price."""
    return P.histogram(read_clean_listings(spark, sf_dir), "price", 30)


HISTOGRAM_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
b AS (SELECT min(price) AS lo0, max(price) AS hi0 FROM clean WHERE price IS NOT NULL),
w AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
binned AS (SELECT least(greatest(floor((price - w.lo) / ((w.hi - w.lo) / 30.0))::INT, 0), 29) AS bin
           FROM clean, w WHERE price IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT g.bin::INT AS bin, w.lo + g.bin * ((w.hi - w.lo) / 30.0) AS lo, w.lo + (g.bin + 1) * ((w.hi - w.lo) / 30.0) AS hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM range(30) g(bin) CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""


def kde_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian kernel density of price on 200 grid points."""
    return P.kde_density(read_clean_listings(spark, sf_dir), "price", 200)


def category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings per brand exactly as stored, most frequent first."""
    return P.category_counts(read_clean_listings(spark, sf_dir), "company")


CATEGORY_COUNTS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}
SELECT company, count(*)::BIGINT AS count, 100.0 * count(*) / (SELECT count(*) FROM clean) AS percent
FROM clean WHERE company IS NOT NULL GROUP BY company
"""


def target_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price statistics per listing type, by mean price descending."""
    return P.target_by_category(read_clean_listings(spark, sf_dir), "typename", "price")


TARGET_BY_CATEGORY_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}
SELECT typename, count(price)::BIGINT AS count, avg(price) AS mean, stddev_samp(price) AS std,
       min(price) AS min, max(price) AS max
FROM clean WHERE typename IS NOT NULL GROUP BY typename
"""


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Box-plot statistics of price per listing type."""
    return P.box_stats(read_clean_listings(spark, sf_dir), "typename", "price")


BOX_STATS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
d AS (SELECT typename, price FROM clean WHERE typename IS NOT NULL AND price IS NOT NULL),
q AS (SELECT typename, count(*)::BIGINT AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM d GROUP BY typename),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.typename, f.n, f.q1, f.median, f.q3,
       min(d.price) FILTER (WHERE d.price >= f.lo) AS whisker_lo,
       max(d.price) FILTER (WHERE d.price <= f.hi) AS whisker_hi,
       count(*) FILTER (WHERE d.price < f.lo OR d.price > f.hi)::BIGINT AS n_beyond
FROM f JOIN d USING (typename) GROUP BY f.typename, f.n, f.q1, f.median, f.q3
"""


def violin_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kernel density of price per listing status on a shared 100-point grid."""
    return P.violin_density(read_clean_listings(spark, sf_dir), "status", "price", 100)


def group_mean_ci(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean price per normalised brand and status with a 95% normal interval."""
    df = read_clean_listings(spark, sf_dir)
    return P.group_mean_ci(df, [F.lower(F.trim(F.col("company"))), F.col("status")], ["brand", "status"], "price")


GROUP_MEAN_CI_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
g AS (SELECT lower(trim(company)) AS brand, status, count(*)::BIGINT AS n, avg(price) AS mean,
             stddev_samp(price) AS s FROM clean WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT brand, status, n, mean,
       CASE WHEN n >= 2 THEN mean - 1.959964 * s / sqrt(n) END AS lo,
       CASE WHEN n >= 2 THEN mean + 1.959964 * s / sqrt(n) END AS hi
FROM g
"""


def pair_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """20 x 20 joint histogram of every pair of inches, price, RAM and weight."""
    df = lenient_specs(read_clean_listings(spark, sf_dir))
    return P.pair_density(df, ["inches", "price", "ram_gb", "weight_kg"], 20)


def outliers_iqr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings outside the 1.5 IQR fences of inches or price."""
    return P.outliers_iqr(read_clean_listings(spark, sf_dir), ["inches", "price"], "listing_id", 1.5)


OUTLIERS_IQR_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
long AS (SELECT 'inches' AS col, listing_id, inches AS v FROM clean WHERE inches IS NOT NULL
         UNION ALL SELECT 'price', listing_id, price FROM clean WHERE price IS NOT NULL),
q AS (SELECT col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(*) AS nn FROM long GROUP BY col),
f AS (SELECT col, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, nn FROM q),
o AS (SELECT long.col, listing_id, v, lower, upper, nn FROM long JOIN f USING (col) WHERE v < lower OR v > upper)
SELECT col AS "column", listing_id, v AS value, lower, upper,
       (count(*) OVER (PARTITION BY col))::BIGINT AS n_outliers,
       100.0 * count(*) OVER (PARTITION BY col) / nn AS percent
FROM o
"""


def outliers_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings whose inches or price z-score (population std) exceeds 1.5."""
    return P.outliers_zscore(read_clean_listings(spark, sf_dir), ["inches", "price"], "listing_id", 1.5)


OUTLIERS_ZSCORE_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
long AS (SELECT 'inches' AS col, listing_id, inches AS v FROM clean WHERE inches IS NOT NULL
         UNION ALL SELECT 'price', listing_id, price FROM clean WHERE price IS NOT NULL),
s AS (SELECT col, avg(v) AS m, stddev_pop(v) AS sd FROM long GROUP BY col)
SELECT col AS "column", listing_id, v AS value, (v - m) / sd AS z
FROM long JOIN s USING (col) WHERE sd > 0 AND abs((v - m) / sd) > 1.5
"""


def resample_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly mean price by listing time, empty months as null."""
    return P.resample_monthly_mean(read_clean_listings(spark, sf_dir), "listed_at", "price")


RESAMPLE_MEAN_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
m AS (SELECT date_trunc('month', listed_at)::DATE AS mo, avg(price) AS mean, count(price)::BIGINT AS n
      FROM clean WHERE listed_at IS NOT NULL GROUP BY 1),
span AS (SELECT unnest(generate_series(min(mo), max(mo), INTERVAL 1 MONTH))::DATE AS mo FROM m)
SELECT last_day(span.mo) AS period_end, m.mean, coalesce(m.n, 0)::BIGINT AS n
FROM span LEFT JOIN m USING (mo)
"""


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings per calendar day of listing time, with those that arrived over a day late and the
    longest delay in hours."""
    df = read_clean_listings(spark, sf_dir)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("listed_at"), F.col("ingested_at"))
    return (
        df.filter(F.col("listed_at").isNotNull())
        .groupBy(F.to_date("listed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("listings"),
            F.count_if(delay_us > F.lit(24 * 3600 * 1_000_000)).cast("long").alias("late"),
            (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
        .orderBy("day")
    )


LATE_ARRIVALS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
d AS (SELECT listed_at::DATE AS day, date_diff('microsecond', listed_at, ingested_at) AS us FROM clean
      WHERE listed_at IS NOT NULL)
SELECT day, count(*)::BIGINT AS listings, count(*) FILTER (WHERE us > 86400000000)::BIGINT AS late,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY day
"""


def seller_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per seller: listing count and median of price relative to the median of the same type.

    Medians are exact but bounded in memory: small groups use the exact aggregate, large ones
    (the hot reseller holds a tenth of the rows) are bracketed by a sketch and resolved by
    ranking only the few values inside the bracket.
    """
    df = read_clean_listings(spark, sf_dir).filter(F.col("price").isNotNull() & F.col("typename").isNotNull())
    per_type = exact_quantiles_by(df, ["typename"], "price", [0.5]).withColumnRenamed("q0", "_m")
    rated = df.select("seller_id", "typename", "price").join(per_type, "typename").withColumn(
        "ratio", F.when(F.col("_m") != 0, F.col("price") / F.col("_m"))
    )
    medians = exact_quantiles_by(rated, ["seller_id"], "ratio", [0.5]).withColumnRenamed("q0", "median_ratio")
    counts = rated.groupBy("seller_id").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    return counts.join(medians, "seller_id", "left").select("seller_id", "listings", "median_ratio")


SELLER_PRICE_INDEX_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
d AS (SELECT * FROM clean WHERE price IS NOT NULL AND typename IS NOT NULL),
t AS (SELECT typename, quantile_cont(price, 0.5) AS m FROM d GROUP BY typename)
SELECT seller_id, count(*)::BIGINT AS listings,
       quantile_cont(CASE WHEN m <> 0 THEN price / m END, 0.5) AS median_ratio
FROM d JOIN t USING (typename) GROUP BY seller_id
"""


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate price deciles per listing type with a bounded-memory sketch (rank error well
    under 1% of each group)."""
    df = read_clean_listings(spark, sf_dir).filter(F.col("price").isNotNull() & F.col("typename").isNotNull())
    probs = [round(0.1 * k, 1) for k in range(1, 10)]
    agg = df.groupBy("typename").agg(F.percentile_approx("price", probs, 10_000).alias("_v"))
    return agg.select(
        "typename",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_v").alias("value"))),
    )


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct non-null values of seller, brand, CPU, GPU and description (HyperLogLog++,
    2% relative standard deviation)."""
    df = read_table(spark, sf_dir, "listings")
    cols = ["seller_id", "company", "cpu", "gpu", "description"]
    agg = df.agg(*[F.approx_count_distinct(qcol(c), 0.02).alias(f"d{i}") for i, c in enumerate(cols)])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"d{i}").cast("long").alias("approx_distinct")) for i, c in enumerate(cols)]))
    )


MISSING_PROFILE_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
n AS (SELECT count(*) AS rows FROM clean),
u AS (UNPIVOT (SELECT
        count(*) FILTER (WHERE listing_id IS NULL) AS listing_id, count(*) FILTER (WHERE seller_id IS NULL) AS seller_id,
        count(*) FILTER (WHERE listed_at IS NULL) AS listed_at, count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at,
        count(*) FILTER (WHERE company IS NULL) AS company, count(*) FILTER (WHERE typename IS NULL) AS typename,
        count(*) FILTER (WHERE inches IS NULL) AS inches, count(*) FILTER (WHERE screenresolution IS NULL) AS screenresolution,
        count(*) FILTER (WHERE touch IS NULL) AS touch, count(*) FILTER (WHERE cpu IS NULL) AS cpu,
        count(*) FILTER (WHERE ram IS NULL) AS ram, count(*) FILTER (WHERE memory IS NULL) AS memory,
        count(*) FILTER (WHERE storage_type IS NULL) AS storage_type, count(*) FILTER (WHERE gpu IS NULL) AS gpu,
        count(*) FILTER (WHERE opsys IS NULL) AS opsys, count(*) FILTER (WHERE weight IS NULL) AS weight,
        count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE description IS NULL) AS description,
        count(*) FILTER (WHERE price IS NULL) AS price FROM clean)
      ON COLUMNS(*) INTO NAME col VALUE missing)
SELECT col AS "column", missing::BIGINT AS missing, round_even(100.0 * missing / rows, 2) AS percent
FROM u, n WHERE missing > 0
"""

DISTRIBUTION_STATS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
ok AS (SELECT count(*) = count(*) FILTER (WHERE price > 0) AS ok FROM clean),
r AS (SELECT 'raw' AS scale, count(price)::BIGINT AS n, avg(price) AS mean, quantile_cont(price, 0.5) AS median,
             stddev_samp(price) AS std, min(price) AS min, max(price) AS max,
             skewness(price) * (count(price) - 2) / sqrt(count(price) * (count(price) - 1)) AS skewness,
             kurtosis_pop(price) AS kurtosis FROM clean),
lp AS (SELECT CASE WHEN price > 0 THEN ln(price) END AS v FROM clean),
l AS (SELECT 'log' AS scale, CASE WHEN ok THEN count(v) ELSE 0 END::BIGINT AS n,
             CASE WHEN ok THEN avg(v) END AS mean, CASE WHEN ok THEN quantile_cont(v, 0.5) END AS median,
             CASE WHEN ok THEN stddev_samp(v) END AS std, CASE WHEN ok THEN min(v) END AS min,
             CASE WHEN ok THEN max(v) END AS max,
             CASE WHEN ok THEN skewness(v) * (count(v) - 2) / sqrt(count(v) * (count(v) - 1)) END AS skewness,
             CASE WHEN ok THEN kurtosis_pop(v) END AS kurtosis
      FROM lp, ok GROUP BY ok)
SELECT * FROM r UNION ALL SELECT * FROM l
"""

CONSISTENCY_CHECK_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
cr AS (SELECT count(*) FILTER (WHERE listing_id IS NOT NULL AND seller_id IS NOT NULL AND listed_at IS NOT NULL
        AND ingested_at IS NOT NULL AND company IS NOT NULL AND typename IS NOT NULL AND inches IS NOT NULL
        AND screenresolution IS NOT NULL AND touch IS NOT NULL AND cpu IS NOT NULL AND ram IS NOT NULL
        AND memory IS NOT NULL AND storage_type IS NOT NULL AND gpu IS NOT NULL AND opsys IS NOT NULL
        AND weight IS NOT NULL AND status IS NOT NULL AND description IS NOT NULL AND price IS NOT NULL)::BIGINT AS c
       FROM clean),
long AS (SELECT 'listing_id' AS col, listing_id::DOUBLE AS v FROM clean UNION ALL
         SELECT 'seller_id', seller_id::DOUBLE FROM clean UNION ALL
         SELECT 'inches', inches FROM clean UNION ALL SELECT 'price', price FROM clean),
q AS (SELECT col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY col),
f AS (SELECT col, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.col AS "column", lower, upper, count(*) FILTER (WHERE v < lower OR v > upper)::BIGINT AS outside,
       any_value(cr.c) AS complete_rows, true AS names_unique
FROM f JOIN long USING (col), cr GROUP BY f.col, lower, upper
"""

TARGET_SKEW_CHECK_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
s AS (SELECT count(price) AS n, skewness(price) AS g FROM clean WHERE price IS NOT NULL),
l AS (SELECT skewness(ln(price)) AS lg FROM clean WHERE price > 0)
SELECT n::BIGINT AS n, g AS skew_g1, abs(g) > 1 AS needs_log, CASE WHEN abs(g) > 1 THEN lg END AS log_skew FROM s, l
"""

PAIR_DENSITY_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}, {PARSED_SPECS_CTE},
long AS (
  SELECT 'inches' AS a, 'price' AS b, inches AS x, price AS y FROM specs UNION ALL
  SELECT 'inches', 'ram_gb', inches, ram_gb FROM specs UNION ALL
  SELECT 'inches', 'weight_kg', inches, weight_kg FROM specs UNION ALL
  SELECT 'price', 'ram_gb', price, ram_gb FROM specs UNION ALL
  SELECT 'price', 'weight_kg', price, weight_kg FROM specs UNION ALL
  SELECT 'ram_gb', 'weight_kg', ram_gb, weight_kg FROM specs),
d AS (SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL),
b AS (SELECT a, b, min(x) AS xl0, max(x) AS xh0, min(y) AS yl0, max(y) AS yh0 FROM d GROUP BY a, b),
w AS (SELECT a, b,
        CASE WHEN xl0 = xh0 THEN xl0 - 0.5 ELSE xl0 END AS xl, CASE WHEN xl0 = xh0 THEN xh0 + 0.5 ELSE xh0 END AS xh,
        CASE WHEN yl0 = yh0 THEN yl0 - 0.5 ELSE yl0 END AS yl, CASE WHEN yl0 = yh0 THEN yh0 + 0.5 ELSE yh0 END AS yh
      FROM b)
SELECT a AS col_a, b AS col_b,
       least(greatest(floor((x - xl) / ((xh - xl) / 20.0))::INT, 0), 19) AS bin_a,
       least(greatest(floor((y - yl) / ((yh - yl) / 20.0))::INT, 0), 19) AS bin_b,
       count(*)::BIGINT AS count
FROM d JOIN w USING (a, b) GROUP BY ALL
"""


KDE_DENSITY_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
v AS (SELECT price FROM clean WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(price) * pow(count(*), -0.2) AS h, min(price) AS lo, max(price) AS hi FROM v),
g AS (SELECT p.point::INT AS point, (s.lo - 3 * s.h) + p.point * (((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199) AS x, s.n, s.h
      FROM range(200) p(point), s)
SELECT point, any_value(x) AS x, sum(exp(-0.5 * ((x - price) / h) ^ 2) / sqrt(2 * pi())) / (any_value(n) * any_value(h)) AS density
FROM g, v GROUP BY point
"""


_LISTING_TYPES = [
    ("listing_id", "bigint"), ("seller_id", "bigint"), ("listed_at", "timestamp_ntz"), ("ingested_at", "timestamp_ntz"),
    ("company", "string"), ("typename", "string"), ("inches", "double"), ("screenresolution", "string"), ("touch", "string"),
    ("cpu", "string"), ("ram", "string"), ("memory", "string"), ("storage_type", "string"), ("gpu", "string"),
    ("opsys", "string"), ("weight", "string"), ("status", "string"), ("description", "string"), ("price", "double"),
]

TABLE_OVERVIEW_SQL = (
    "WITH d AS (SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS extra FROM listings)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", '{t}' AS data_type, "
        + (f"(SELECT count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) FROM listings)::BIGINT" if t == "double"
           else f"(SELECT count(*) FILTER (WHERE {c} IS NULL) FROM listings)::BIGINT")
        + " AS nulls, rows::BIGINT AS rows, extra::BIGINT AS extra_copies FROM d"
        for c, t in _LISTING_TYPES
    )
)

VIOLIN_DENSITY_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
v AS (SELECT status, price FROM clean WHERE status IS NOT NULL AND price IS NOT NULL),
b AS (SELECT min(price) AS lo, max(price) AS hi FROM v),
g AS (SELECT status, count(*) AS n, stddev_samp(price) * pow(count(*), -0.2) AS h FROM v GROUP BY status
      HAVING count(*) >= 2 AND stddev_samp(price) > 0),
grid AS (SELECT p.point::INT AS point, b.lo + p.point * ((b.hi - b.lo) / 99) AS x FROM range(100) p(point), b)
SELECT g.status, grid.point, any_value(grid.x) AS x,
       sum(exp(-0.5 * ((grid.x - v.price) / g.h) ^ 2) / sqrt(2 * pi())) / (any_value(g.n) * any_value(g.h)) AS density
FROM g JOIN v USING (status), grid GROUP BY g.status, grid.point
"""


def price_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly exact median asking price per listing type, with the change from the type's
    previous month that has listings; shows how the market moves under each type.

    Medians are exact with bounded memory (``exact_quantiles_by``); the month-over-month change
    is a window partitioned by type over at most one row per month.
    """
    from pyspark.sql import Window

    df = read_clean_listings(spark, sf_dir).filter(F.col("price").isNotNull() & F.col("typename").isNotNull())
    monthly = df.withColumn("month", F.trunc(F.to_date("listed_at"), "month"))
    med = exact_quantiles_by(monthly, ["typename", "month"], "price", [0.5]).withColumnRenamed("q0", "median_price")
    counts = monthly.groupBy("typename", "month").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    w = Window.partitionBy("typename").orderBy("month")
    return (
        med.join(counts, ["typename", "month"])
        .withColumn("change", F.col("median_price") - F.lag("median_price").over(w))
        .select("typename", "month", "listings", "median_price", "change")
    )


PRICE_DRIFT_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
m AS (SELECT typename, date_trunc('month', listed_at)::DATE AS month, count(*)::BIGINT AS listings,
             quantile_cont(price, 0.5) AS median_price
      FROM clean WHERE price IS NOT NULL AND typename IS NOT NULL GROUP BY 1, 2)
SELECT typename, month, listings, median_price,
       median_price - lag(median_price) OVER (PARTITION BY typename ORDER BY month) AS change
FROM m
"""
