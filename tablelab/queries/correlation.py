"""Correlation jobs over the listing specs (inches, price, and RAM and weight parsed leniently)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.specs import lenient_specs
from tablelab.operators import correlation as C
from tablelab.queries.sql_common import CLEAN_LISTINGS_CTE, PARSED_SPECS_CTE
from tablelab.sources.tables import read_clean_listings

SPEC_COLUMNS = ["inches", "price", "ram_gb", "weight_kg"]


def _specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lenient_specs(read_clean_listings(spark, sf_dir)).select("listing_id", *SPEC_COLUMNS, "cpu_ghz")


def corr_pearson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson matrix (ordered pairs, diagonal included) over the specs and price."""
    return C.corr_pearson(_specs(spark, sf_dir), SPEC_COLUMNS)


_PAIRS = [(a, b) for a in SPEC_COLUMNS for b in SPEC_COLUMNS]

CORR_PEARSON_SQL = f"WITH {CLEAN_LISTINGS_CTE}, {PARSED_SPECS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a})::BIGINT AS n, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM specs"
    for a, b in _PAIRS
)


def corr_spearman(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spearman matrix: Pearson on average ranks taken within each pair's non-null rows."""
    return C.corr_spearman(_specs(spark, sf_dir), SPEC_COLUMNS)


def corr_kendall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kendall tau-b matrix over all pairs of rows, computed exactly."""
    return C.kendall_tau_b(_specs(spark, sf_dir), SPEC_COLUMNS)


def target_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features ranked by absolute Pearson correlation with price (nulls last, then by name)."""
    feats = ["inches", "ram_gb", "weight_kg"]
    res = C.pearson_pairs(_specs(spark, sf_dir).select("price", *feats), ["price", *feats])
    rows = [(f, res[("price", f)][1]) for f in feats]
    order = sorted(rows, key=lambda r: (r[1] is None, -abs(r[1]) if r[1] is not None else 0, r[0]))
    out = [(f, r, abs(r) if r is not None else None, i + 1, i < 3) for i, (f, r) in enumerate(order)]
    return spark.createDataFrame(out, "feature string, r double, abs_r double, rank int, top3 boolean")


def top_correlated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to five distinct feature pairs with the strongest absolute Pearson correlation."""
    feats = sorted(["inches", "ram_gb", "weight_kg", "cpu_ghz"])
    res = C.pearson_pairs(_specs(spark, sf_dir), feats)
    pairs = [(a, b, res[(a, b)][1]) for i, a in enumerate(feats) for b in feats[i + 1:] if res[(a, b)][1] is not None]
    top = sorted(pairs, key=lambda p: (-abs(p[2]), p[0], p[1]))[:5]
    return spark.createDataFrame([(i + 1, a, b, r) for i, (a, b, r) in enumerate(top)], "rank int, col_a string, col_b string, r double")
