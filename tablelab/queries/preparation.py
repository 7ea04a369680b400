"""Cleaning, feature, encoding, scaling and split jobs over the clean listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablelab.functions.specs import (
    cpu_class,
    gpu_class,
    lenient,
    panel_flags as panel_flag_columns,
    lenient_specs,
    ram_gb_strict,
    spec_numbers,
)
from tablelab.operators import cleaning as C
from tablelab.operators import encoding as E
from tablelab.operators import features as FE
from tablelab.operators.formulas import add_formulas
from tablelab.operators.profile import column_roles
from tablelab.operators.split import stratified_split as _stratified_split
from tablelab.operators.split import train_test_split as _train_test_split
from tablelab.queries.sql_common import CLEAN_LISTINGS_CTE, PARSED_SPECS_CTE
from tablelab.session import artifacts_dir
from tablelab.sources.tables import read_clean_listings


def _clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_clean_listings(spark, sf_dir)


def drop_sparse_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null share per listing column and whether it is kept at threshold 0.5; writes the listings
    without the dropped columns."""
    report, kept = C.drop_sparse_columns(_clean(spark, sf_dir), 0.5)
    kept.write.mode("overwrite").parquet(f"{artifacts_dir(spark, sf_dir)}/listings_without_sparse_columns")
    return report


def drop_null_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Only complete listings."""
    return C.drop_null_rows(_clean(spark, sf_dir))


DROP_NULL_ROWS_SQL = f"WITH {CLEAN_LISTINGS_CTE} SELECT * FROM clean WHERE " + " AND ".join(
    f"{c} IS NOT NULL"
    for c in [
        "listing_id", "seller_id", "listed_at", "ingested_at", "company", "typename", "inches", "screenresolution",
        "touch", "cpu", "ram", "memory", "storage_type", "gpu", "opsys", "weight", "status", "description", "price",
    ]
)


def impute_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen size and price with nulls filled by the mean, the median and zero."""
    df = _clean(spark, sf_dir)
    cols = ["inches", "price"]
    mean = C.numeric_fill_values(df, cols, "mean")
    median = C.numeric_fill_values(df, cols, "median")
    return df.select(
        "listing_id",
        *C.fill(df, {c: mean[c] for c in cols}, "_mean"),
        *C.fill(df, {c: median[c] for c in cols}, "_median"),
        *C.fill(df, {c: 0.0 for c in cols}, "_zero"),
    ).select("listing_id", "inches_mean", "price_mean", "inches_median", "price_median", "inches_zero", "price_zero")


IMPUTE_NUMERIC_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
s AS (SELECT avg(inches) AS mi, avg(price) AS mp, quantile_cont(inches, 0.5) AS di, quantile_cont(price, 0.5) AS dp FROM clean)
SELECT listing_id, coalesce(inches, mi) AS inches_mean, coalesce(price, mp) AS price_mean,
       coalesce(inches, di) AS inches_median, coalesce(price, dp) AS price_median,
       coalesce(inches, 0) AS inches_zero, coalesce(price, 0) AS price_zero
FROM clean, s
"""


def impute_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Storage type and GPU with nulls filled by the mode and by 'Unknown'."""
    df = _clean(spark, sf_dir)
    cols = ["storage_type", "gpu"]
    mode = C.categorical_fill_values(df, cols, "most_frequent")
    return df.select(
        "listing_id",
        *C.fill(df, mode, "_mode"),
        *C.fill(df, {c: "Unknown" for c in cols}, "_unknown"),
    ).select("listing_id", "storage_type_mode", "gpu_mode", "storage_type_unknown", "gpu_unknown")


IMPUTE_CATEGORICAL_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
ms AS (SELECT storage_type AS v FROM clean WHERE storage_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mg AS (SELECT gpu AS v FROM clean WHERE gpu IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT listing_id, coalesce(storage_type, ms.v) AS storage_type_mode, coalesce(gpu, mg.v) AS gpu_mode,
       coalesce(storage_type, 'Unknown') AS storage_type_unknown, coalesce(gpu, 'Unknown') AS gpu_unknown
FROM clean, ms, mg
"""


def handle_missing_auto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings after automatic missing-value handling (sparse columns dropped, numeric gaps
    filled with the mean, categorical gaps with the mode; the price label is left as is)."""
    return C.handle_missing_auto(_clean(spark, sf_dir), 0.5, "mean", "most_frequent", protect=["price", "listing_id"])


def outlier_clip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen size and price clamped to mean -/+ 3 sample std."""
    return C.outlier_clip(_clean(spark, sf_dir).select("listing_id", "inches", "price"), ["inches", "price"], 3.0)


OUTLIER_CLIP_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
s AS (SELECT avg(inches) AS mi, stddev_samp(inches) AS si, avg(price) AS mp, stddev_samp(price) AS sp FROM clean)
SELECT listing_id,
       CASE WHEN inches IS NULL THEN NULL ELSE least(greatest(inches, mi - 3 * si), mi + 3 * si) END AS inches,
       CASE WHEN price IS NULL THEN NULL ELSE least(greatest(price, mp - 3 * sp), mp + 3 * sp) END AS price
FROM clean, s
"""


def outlier_remove(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings left after removing price, then screen-size, z-score outliers (threshold 3)."""
    df = _clean(spark, sf_dir).select("listing_id", "price", "inches")
    return C.outlier_remove(df, ["price", "inches"], 3.0)


OUTLIER_REMOVE_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
sp AS (SELECT avg(price) AS m, stddev_samp(price) AS s FROM clean),
a AS (SELECT listing_id, price, inches FROM clean, sp WHERE price IS NULL OR abs((price - m) / s) <= 3),
si AS (SELECT avg(inches) AS m, stddev_samp(inches) AS s FROM a)
SELECT listing_id, price, inches FROM a, si WHERE inches IS NULL OR abs((inches - m) / s) <= 3
"""


def outlier_winsorize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen size and price clamped to the IQR fences where a z-score outlier exists."""
    df = _clean(spark, sf_dir).select("listing_id", "inches", "price")
    return C.outlier_winsorize(df, ["inches", "price"], 3.0)


def group_rare_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Brand, GPU and OS with levels under 1% of rows replaced by 'Other'."""
    df = _clean(spark, sf_dir).select("listing_id", "company", "gpu", "opsys")
    return C.group_rare_categories(df, ["company", "gpu", "opsys"], 0.01)


GROUP_RARE_CATEGORIES_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
n AS (SELECT count(*) AS rows FROM clean),
kc AS (SELECT company AS v FROM clean, n WHERE company IS NOT NULL GROUP BY company, rows HAVING count(*) >= 0.01 * rows),
kg AS (SELECT gpu AS v FROM clean, n WHERE gpu IS NOT NULL GROUP BY gpu, rows HAVING count(*) >= 0.01 * rows),
ko AS (SELECT opsys AS v FROM clean, n WHERE opsys IS NOT NULL GROUP BY opsys, rows HAVING count(*) >= 0.01 * rows)
SELECT listing_id,
       CASE WHEN company IS NULL OR company IN (SELECT v FROM kc) THEN company ELSE 'Other' END AS company,
       CASE WHEN gpu IS NULL OR gpu IN (SELECT v FROM kg) THEN gpu ELSE 'Other' END AS gpu,
       CASE WHEN opsys IS NULL OR opsys IN (SELECT v FROM ko) THEN opsys ELSE 'Other' END AS opsys
FROM clean
"""


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric features and the resolved price label of listings that have one."""
    return C.select_features(_clean(spark, sf_dir), "price", keep=["listing_id"])


SELECT_FEATURES_SQL = f"WITH {CLEAN_LISTINGS_CTE} SELECT listing_id, inches, price AS label FROM clean WHERE price IS NOT NULL"


def extract_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """RAM, weight, clock, storage and resolution numbers read strictly from the spec strings."""
    return spec_numbers(_clean(spark, sf_dir))


EXTRACT_SPECS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
m AS (SELECT *, regexp_extract(memory, '(\\d+(?:\\.\\d+)?)(GB|TB)', 1) AS mn,
             regexp_extract(memory, '(\\d+(?:\\.\\d+)?)(GB|TB)', 2) AS mu FROM clean)
SELECT listing_id,
  coalesce(TRY_CAST(NULLIF(regexp_extract(ram, '(\\d+)GB', 1), '') AS DOUBLE), 0) AS ram_gb,
  coalesce(TRY_CAST(NULLIF(regexp_extract(weight, '(\\d+(?:\\.\\d+)?)kg', 1), '') AS DOUBLE), 0) AS weight_kg,
  coalesce(TRY_CAST(NULLIF(regexp_extract(cpu, '(\\d+(?:\\.\\d+)?)GHz', 1), '') AS DOUBLE), 0) AS cpu_ghz,
  coalesce(CASE WHEN mu = 'TB' THEN TRY_CAST(mn AS DOUBLE) * 1024 ELSE TRY_CAST(NULLIF(mn, '') AS DOUBLE) END, 0) AS storage_gb,
  coalesce(TRY_CAST(NULLIF(regexp_extract(screenresolution, '(\\d+)x\\d+', 1), '') AS DOUBLE), 0) AS res_w,
  coalesce(TRY_CAST(NULLIF(regexp_extract(screenresolution, '\\d+x(\\d+)', 1), '') AS DOUBLE), 0) AS res_h
FROM m
"""


def cpu_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Processor and graphics family labels from text patterns, first match wins."""
    df = _clean(spark, sf_dir)
    return df.select("listing_id", cpu_class(F.col("cpu")).alias("cpu_class"), gpu_class(F.col("gpu")).alias("gpu_class"))


CPU_FAMILY_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}
SELECT listing_id,
  CASE WHEN lower(cpu) LIKE '%v9%' OR lower(cpu) LIKE '%v7%' OR lower(cpu) LIKE '%ryza 9%' OR lower(cpu) LIKE '%ryza 7%' THEN 'high'
       WHEN lower(cpu) LIKE '%v5%' OR lower(cpu) LIKE '%ryza 5%' THEN 'mid'
       WHEN lower(cpu) LIKE '%v3%' OR lower(cpu) LIKE '%ryza 3%' OR lower(cpu) LIKE '%celera%' OR lower(cpu) LIKE '%pentix%' THEN 'entry'
       ELSE 'Other' END AS cpu_class,
  CASE WHEN lower(gpu) LIKE '%forcegt%' OR lower(gpu) LIKE '%quadra%' OR lower(gpu) LIKE '%rx %' THEN 'dedicated'
       WHEN lower(gpu) LIKE '%graphics%' OR lower(gpu) LIKE '%radix%' THEN 'integrated'
       ELSE 'Other' END AS gpu_class
FROM clean
"""


def panel_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """IPS, touchscreen, SSD, HDD and flash flags from the listing text."""
    return panel_flag_columns(_clean(spark, sf_dir))


PANEL_FLAGS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}
SELECT listing_id,
  coalesce(lower(screenresolution) LIKE '%ips%', false)::INT AS ips,
  coalesce(lower(screenresolution) LIKE '%touchscreen%', false)::INT AS touchscreen,
  coalesce(lower(memory) LIKE '%ssd%', false)::INT AS ssd,
  coalesce(lower(memory) LIKE '%hdd%', false)::INT AS hdd,
  coalesce(lower(memory) LIKE '%flash%' OR lower(memory) LIKE '%emmc%', false)::INT AS flash
FROM clean
"""


def _with_ram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _clean(spark, sf_dir).withColumn("ram_gb", ram_gb_strict(F.col("ram")))


def interaction_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products, quotients, sums and differences of RAM and screen size."""
    df = _with_ram(spark, sf_dir)
    return df.select("listing_id", *FE.interaction_columns("ram_gb", "inches"))


_RAM_STRICT = "TRY_CAST(NULLIF(regexp_extract(ram, '(\\d+)GB', 1), '') AS DOUBLE)"

INTERACTION_FEATURES_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}, r AS (SELECT listing_id, {_RAM_STRICT} AS a, inches AS b FROM clean)
SELECT listing_id, a * b AS ram_gb_x_inches, CASE WHEN b <> 0 THEN a / b END AS ram_gb_div_inches,
       CASE WHEN a <> 0 THEN b / a END AS inches_div_ram_gb, a + b AS ram_gb_plus_inches,
       a - b AS ram_gb_minus_inches, b - a AS inches_minus_ram_gb
FROM r
"""


def polynomial_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Squares and cubes of screen size and RAM."""
    df = _with_ram(spark, sf_dir)
    return df.select("listing_id", *FE.polynomial_columns(["inches", "ram_gb"], 3))


POLYNOMIAL_FEATURES_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}, r AS (SELECT listing_id, inches, {_RAM_STRICT} AS ram_gb FROM clean)
SELECT listing_id, pow(inches, 2) AS inches_pow2, pow(inches, 3) AS inches_pow3,
       pow(ram_gb, 2) AS ram_gb_pow2, pow(ram_gb, 3) AS ram_gb_pow3 FROM r
"""


def ratio_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price and RAM over screen size and weight."""
    df = _with_ram(spark, sf_dir).withColumn("weight_kg", lenient(F.col("weight"), "kg"))
    return df.select("listing_id", *FE.ratio_columns(["price", "ram_gb"], ["inches", "weight_kg"]))


def bin_quantile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price in five quantile bins with range labels."""
    df = _clean(spark, sf_dir)
    edges = FE.quantile_edges(df, "price", 5)
    b, label = FE.bin_column(F.col("price"), edges)
    return df.select("listing_id", b.alias("price_bin"), label.alias("price_binned"))


def bin_uniform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen size in five equal-width bins with range labels."""
    df = _clean(spark, sf_dir)
    edges = FE.uniform_edges(df, "inches", 5)
    b, label = FE.bin_column(F.col("inches"), edges)
    return df.select("listing_id", b.alias("inches_bin"), label.alias("inches_binned"))


def bin_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price in five 1-D k-means bins with each bin's centre."""
    df = _clean(spark, sf_dir)
    centres = FE.kmeans_1d(df, "price", 5)
    b, centre = FE.kmeans_bin(F.col("price"), centres)
    return df.select("listing_id", b.alias("price_bin"), centre.alias("centre"))


def price_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means price segments with count and price statistics per segment."""
    df = _clean(spark, sf_dir)
    centres = FE.kmeans_1d(df, "price", 5)
    b, _ = FE.kmeans_bin(F.col("price"), centres)
    stats = df.filter(F.col("price").isNotNull()).groupBy(b.alias("segment")).agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"), F.count(F.lit(1)).cast("long").alias("count"),
        F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
    )
    seg = spark.createDataFrame([(j, float(c)) for j, c in enumerate(centres)], "segment int, centre double")
    return seg.join(stats, "segment", "left").select(
        "segment", "centre", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean", "std"
    ).orderBy("segment")


def date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar parts of the listing time, replacing it."""
    df = _clean(spark, sf_dir)
    ts = F.col("listed_at")
    with_time = FE.has_time_of_day(df, ts)
    return df.select("listing_id", *FE.calendar_parts(ts, "listed_at", with_time))


DATE_PARTS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}
SELECT listing_id, year(listed_at)::INT AS listed_at_year, month(listed_at)::INT AS listed_at_month,
  day(listed_at)::INT AS listed_at_day, (isodow(listed_at) - 1)::INT AS listed_at_dayofweek,
  quarter(listed_at)::INT AS listed_at_quarter, (isodow(listed_at) >= 6)::INT AS listed_at_is_weekend,
  hour(listed_at)::INT AS listed_at_hour, minute(listed_at)::INT AS listed_at_minute
FROM clean
"""


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar and cyclic time features of the listing time, keeping it."""
    df = _clean(spark, sf_dir)
    ts = F.col("listed_at")
    with_time = FE.has_time_of_day(df, ts, hour_only=True)
    return df.select("listing_id", "listed_at", *FE.time_features(ts, with_time))


TIME_FEATURES_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}, t AS (SELECT listing_id, listed_at, month(listed_at)::INT AS month,
  (isodow(listed_at) - 1)::INT AS dow, hour(listed_at)::INT AS hour FROM clean)
SELECT listing_id, listed_at, month, dow AS dayofweek, hour, minute(listed_at)::INT AS minute,
  second(listed_at)::INT AS second, coalesce((dow >= 5)::INT, 0) AS is_weekend,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
  sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos
FROM t
"""


def group_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-seller and per-brand price mean, std, min and max attached to every listing."""
    df = _clean(spark, sf_dir).select("listing_id", "seller_id", "company", "price")
    out = FE.group_statistics(df, ["seller_id", "company"], ["price"])
    return out.select(
        "listing_id",
        *[f"price_by_{g}_{op}" for g in ("seller_id", "company") for op in ("mean", "std", "min", "max")],
    )


GROUP_STATISTICS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
s AS (SELECT seller_id, avg(price) AS a, stddev_samp(price) AS b, min(price) AS c, max(price) AS d FROM clean
      WHERE seller_id IS NOT NULL GROUP BY seller_id),
k AS (SELECT company, avg(price) AS a, stddev_samp(price) AS b, min(price) AS c, max(price) AS d FROM clean
      WHERE company IS NOT NULL GROUP BY company)
SELECT clean.listing_id, s.a AS price_by_seller_id_mean, s.b AS price_by_seller_id_std, s.c AS price_by_seller_id_min,
       s.d AS price_by_seller_id_max, k.a AS price_by_company_mean, k.b AS price_by_company_std,
       k.c AS price_by_company_min, k.d AS price_by_company_max
FROM clean LEFT JOIN s USING (seller_id) LEFT JOIN k USING (company)
"""


def encode_onehot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot listing type and status, first level dropped."""
    df = _clean(spark, sf_dir).select("listing_id", "typename", "status")
    return E.encode_onehot(df, ["typename", "status"], drop_first=True)


ENCODE_ONEHOT_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}
SELECT listing_id, coalesce(typename = 'Gaming', false)::INT AS typename_Gaming,
  coalesce(typename = 'Netbook', false)::INT AS typename_Netbook, coalesce(typename = 'Notebook', false)::INT AS typename_Notebook,
  coalesce(typename = 'Ultrabook', false)::INT AS typename_Ultrabook,
  coalesce(typename = 'Workstation', false)::INT AS typename_Workstation,
  coalesce(status = 'Refurbished', false)::INT AS status_Refurbished, coalesce(status = 'Used', false)::INT AS status_Used
FROM clean
"""


def encode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal codes of brand and operating system by sorted level."""
    df = _clean(spark, sf_dir).select("listing_id", "company", "opsys")
    return E.encode_label(df, ["company", "opsys"]).select("listing_id", "company_code", "opsys_code")


ENCODE_LABEL_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
c AS (SELECT listing_id, coalesce(company, 'nan') AS company, coalesce(opsys, 'nan') AS opsys FROM clean)
SELECT listing_id,
  (dense_rank() OVER (ORDER BY company COLLATE "C") - 1)::INT AS company_code,
  (dense_rank() OVER (ORDER BY opsys COLLATE "C") - 1)::INT AS opsys_code
FROM c
"""


def encode_auto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every listing column with the role of a category encoded by its level count. Brands count as
    equal whatever their case and surrounding blanks."""
    df = _clean(spark, sf_dir).withColumn("company", F.lower(F.trim("company")))
    texts = df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])
    roles = column_roles(texts).where("role IN ('binary', 'categorical')").collect()
    cats = [r["column"] for r in roles]
    return E.encode_auto(df.select("listing_id", *cats), cats)


def scale_standard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardised screen size and price (population std)."""
    return E.scale_standard(_clean(spark, sf_dir).select("listing_id", "inches", "price"), ["inches", "price"])


SCALE_STANDARD_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
s AS (SELECT avg(inches) AS mi, stddev_pop(inches) AS si, avg(price) AS mp, stddev_pop(price) AS sp FROM clean)
SELECT listing_id, CASE WHEN si = 0 THEN 0 * inches ELSE (inches - mi) / si END AS inches,
       CASE WHEN sp = 0 THEN 0 * price ELSE (price - mp) / sp END AS price
FROM clean, s
"""


def scale_minmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen size and price scaled to [0, 1]."""
    return E.scale_minmax(_clean(spark, sf_dir).select("listing_id", "inches", "price"), ["inches", "price"])


SCALE_MINMAX_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
s AS (SELECT min(inches) AS li, max(inches) AS hi, min(price) AS lp, max(price) AS hp FROM clean)
SELECT listing_id, CASE WHEN hi = li THEN 0 * inches ELSE (inches - li) / (hi - li) END AS inches,
       CASE WHEN hp = lp THEN 0 * price ELSE (price - lp) / (hp - lp) END AS price
FROM clean, s
"""


def scale_robust(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen size and price centred on the median and divided by the IQR."""
    return E.scale_robust(_clean(spark, sf_dir).select("listing_id", "inches", "price"), ["inches", "price"])


SCALE_ROBUST_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
s AS (SELECT quantile_cont(inches, 0.5) AS mi, quantile_cont(inches, 0.75) - quantile_cont(inches, 0.25) AS ii,
             quantile_cont(price, 0.5) AS mp, quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS ip FROM clean)
SELECT listing_id, (inches - mi) / CASE WHEN ii = 0 THEN 1 ELSE ii END AS inches,
       (price - mp) / CASE WHEN ip = 0 THEN 1 ELSE ip END AS price
FROM clean, s
"""


def _priced_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _clean(spark, sf_dir).filter(F.col("price").isNotNull())


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded 80/20 split of priced listings by hash of listing_id."""
    return _train_test_split(_priced_listings(spark, sf_dir).select("listing_id"), "listing_id", 0.2, 42)


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded 80/20 split of priced listings keeping each status's share."""
    df = _priced_listings(spark, sf_dir).select("listing_id", "status")
    return _stratified_split(df, "listing_id", "status", 0.2, 42)


DROP_SPARSE_COLUMNS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
u AS (UNPIVOT (SELECT
        avg((listing_id IS NULL)::INT) AS listing_id, avg((seller_id IS NULL)::INT) AS seller_id,
        avg((listed_at IS NULL)::INT) AS listed_at, avg((ingested_at IS NULL)::INT) AS ingested_at,
        avg((company IS NULL)::INT) AS company, avg((typename IS NULL)::INT) AS typename,
        avg((inches IS NULL)::INT) AS inches, avg((screenresolution IS NULL)::INT) AS screenresolution,
        avg((touch IS NULL)::INT) AS touch, avg((cpu IS NULL)::INT) AS cpu, avg((ram IS NULL)::INT) AS ram,
        avg((memory IS NULL)::INT) AS memory, avg((storage_type IS NULL)::INT) AS storage_type,
        avg((gpu IS NULL)::INT) AS gpu, avg((opsys IS NULL)::INT) AS opsys, avg((weight IS NULL)::INT) AS weight,
        avg((status IS NULL)::INT) AS status, avg((description IS NULL)::INT) AS description,
        avg((price IS NULL)::INT) AS price FROM clean)
      ON COLUMNS(*) INTO NAME col VALUE share)
SELECT col AS "column", share::DOUBLE AS null_share, share <= 0.5 AS kept FROM u
"""

_WEIGHT_LENIENT = "TRY_CAST(NULLIF(regexp_extract(weight, '(?i)(\\d+(?:\\.\\d+)?)\\s*kg', 1), '') AS DOUBLE)"

RATIO_FEATURES_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
r AS (SELECT listing_id, price, inches, {_RAM_STRICT} AS ram_gb, {_WEIGHT_LENIENT} AS weight_kg FROM clean)
SELECT listing_id, CASE WHEN inches <> 0 THEN price / inches END AS price_to_inches_ratio,
       CASE WHEN weight_kg <> 0 THEN price / weight_kg END AS price_to_weight_kg_ratio,
       CASE WHEN inches <> 0 THEN ram_gb / inches END AS ram_gb_to_inches_ratio,
       CASE WHEN weight_kg <> 0 THEN ram_gb / weight_kg END AS ram_gb_to_weight_kg_ratio
FROM r
"""

BIN_UNIFORM_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
b AS (SELECT min(inches) AS lo, max(inches) AS hi FROM clean),
e AS (SELECT lo, hi, (hi - lo) / 5 AS step FROM b)
SELECT listing_id,
  CASE WHEN inches IS NULL THEN NULL ELSE
    ((inches >= lo + 1 * step)::INT + (inches >= lo + 2 * step)::INT + (inches >= lo + 3 * step)::INT + (inches >= lo + 4 * step)::INT) END AS inches_bin,
  CASE WHEN inches IS NULL THEN NULL ELSE
    CASE ((inches >= lo + 1 * step)::INT + (inches >= lo + 2 * step)::INT + (inches >= lo + 3 * step)::INT + (inches >= lo + 4 * step)::INT)
      WHEN 0 THEN printf('%.2f-%.2f', lo, lo + step) WHEN 1 THEN printf('%.2f-%.2f', lo + step, lo + 2 * step)
      WHEN 2 THEN printf('%.2f-%.2f', lo + 2 * step, lo + 3 * step) WHEN 3 THEN printf('%.2f-%.2f', lo + 3 * step, lo + 4 * step)
      ELSE printf('%.2f-%.2f', lo + 4 * step, hi) END END AS inches_binned
FROM clean, e
"""


FORMULAS = {
    "ram_per_kg": "ram_gb / weight_kg",
    "price_per_area": "price / (inches * inches)",
    "log_price": "ln(price)",
    "half_ram": "ram_gb / (2",
    "margin": "price - cost",
    "inches": "inches * 2.54",
}


def formula_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the features that users wrote as formulas to the clean listings and write the result;
    per formula its error, or how many listings have a value and the mean value."""
    listings, errors = add_formulas(lenient_specs(_clean(spark, sf_dir)), FORMULAS)
    path = f"{artifacts_dir(spark, sf_dir)}/formula_features"
    listings.write.mode("overwrite").parquet(path)
    valid = [name for name, error in errors.items() if error is None]
    measures = [F.struct(F.lit(c).alias("name"), F.count(c).alias("non_null"), F.avg(c).alias("mean")) for c in valid]
    found = spark.read.parquet(path).agg(F.array(*measures).alias("m")).select(F.inline("m"))
    return spark.createDataFrame(list(errors.items()), "name string, error string").join(found, "name", "left")


FORMULA_FEATURES_SQL = f"""
WITH {CLEAN_LISTINGS_CTE}, {PARSED_SPECS_CTE},
v AS (SELECT ram_gb / nullif(weight_kg, 0) AS r, price / nullif(inches * inches, 0) AS a, CASE WHEN price > 0 THEN ln(price) END AS l FROM specs)
SELECT 'ram_per_kg' AS name, NULL::VARCHAR AS error, count(r) AS non_null, avg(r) AS mean FROM v
UNION ALL SELECT 'price_per_area', NULL, count(a), avg(a) FROM v
UNION ALL SELECT 'log_price', NULL, count(l), avg(l) FROM v
UNION ALL VALUES ('half_ram', 'syntax', NULL, NULL), ('margin', 'unknown_column', NULL, NULL), ('inches', 'name_taken', NULL, NULL)
"""
