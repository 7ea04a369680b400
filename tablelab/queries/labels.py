"""Jobs that decide which listings and which prices a model may learn from: a quality gate for
deliveries, labels near the sale price, and what condition takes off the price of a new machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.specs import lenient
from tablelab.operators.resampling import mean_replicates
from tablelab.operators.stats import join_by_keys
from tablelab.queries.sql_common import CLEAN_LISTINGS_CTE
from tablelab.session import artifacts_dir, ensure_checkpoint_dir
from tablelab.sources.tables import read_clean_listings, read_table


def delivery_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every delivered listing before training. Sound listings and rejected ones, these with
    the names of the rules they fail, are written as the two partitions of one table, so one pass
    over the deliveries serves both."""

    def positive(c):
        # NaN sorts above infinity, so one upper bound turns both away.
        return F.coalesce((c > 0) & (c < float("inf")), F.lit(False))

    rules = {
        "price": positive(F.col("price")),
        "inches": positive(F.col("inches")),
        "ram": positive(lenient(F.col("ram"), "GB")),
        "weight": positive(lenient(F.col("weight"), "kg")),
        "arrival": F.coalesce(F.col("ingested_at") >= F.col("listed_at"), F.lit(True)),
    }
    failed = F.concat_ws(",", *[F.when(~passed, F.lit(name)) for name, passed in rules.items()])
    delivered = read_table(spark, sf_dir, "listings").dropDuplicates(["listing_id"])
    checked = delivered.withColumn("reasons", F.when(failed != "", failed)).withColumn("accepted", F.col("reasons").isNull())
    path = f"{artifacts_dir(spark, sf_dir)}/checked_deliveries"
    checked.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return spark.read.parquet(path).select("listing_id", F.col("accepted").cast("boolean").alias("accepted"), "reasons")


DELIVERY_QUALITY_GATE_SQL = r"""
WITH d AS (SELECT DISTINCT ON (listing_id) * FROM listings),
r AS (SELECT listing_id, concat_ws(',',
    CASE WHEN price > 0 AND isfinite(price) THEN NULL ELSE 'price' END,
    CASE WHEN inches > 0 AND isfinite(inches) THEN NULL ELSE 'inches' END,
    CASE WHEN TRY_CAST(regexp_extract(ram, '(?i)([0-9]+(\.[0-9]+)?)\s*GB', 1) AS DOUBLE) > 0 THEN NULL ELSE 'ram' END,
    CASE WHEN TRY_CAST(regexp_extract(weight, '(?i)([0-9]+(\.[0-9]+)?)\s*kg', 1) AS DOUBLE) > 0 THEN NULL ELSE 'weight' END,
    CASE WHEN ingested_at < listed_at THEN 'arrival' END) AS failed FROM d)
SELECT listing_id, failed = '' AS accepted, nullif(failed, '') AS reasons FROM r
"""


def sale_price_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels nearer to sale prices than the first asking price: each listing's last price before
    it was first taken off, its price cuts and its days on offer. Writes the clean listings with
    ``last_price`` as label.

    The windows share one shuffle by listing and only look at the rows around them or at running
    values, so a listing that changes very often needs time but no more memory.
    """
    listings = read_clean_listings(spark, sf_dir).withColumn("first_price", F.col("price"))
    changes = read_table(spark, sf_dir, "listing_updates").dropDuplicates(["update_id"]).select(
        "listing_id", "update_id", "op", "updated_at", F.nanvl("price", F.lit(None).cast("double")).alias("set_price"))
    offered = changes.join(listings.select("listing_id", "listed_at", "first_price"), "listing_id")
    offered = offered.where("listed_at IS NULL OR updated_at >= listed_at")
    in_order = Window.partitionBy("listing_id").orderBy("updated_at", "update_id")
    first_offer = offered.withColumn("_deletes", F.count_if(F.col("op") == "delete").over(in_order))
    removed = (F.col("op") == "delete") & (F.col("_deletes") == 1)
    sets = (F.col("op") == "upsert") & (F.col("_deletes") == 0) & F.col("set_price").isNotNull()
    earlier = F.last(F.when(sets, F.col("set_price")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    priced = first_offer.withColumn("_before", F.coalesce(earlier, "first_price"))
    offers = priced.groupBy("listing_id").agg(
        F.max(F.when(removed, F.col("updated_at"))).alias("removed_at"),
        F.max_by("set_price", F.when(sets, F.struct("updated_at", "update_id"))).alias("_last"),
        F.count_if(sets & (F.col("set_price") < F.col("_before"))).alias("cuts"))
    days = F.expr("timestampdiff(MICROSECOND, listed_at, removed_at)") / 86_400_000_000
    labelled = listings.join(offers, "listing_id", "left").withColumns({
        "days_on_offer": days, "last_price": F.coalesce("_last", "first_price"), "cuts": F.coalesce("cuts", F.lit(0)).cast("long")})
    path = f"{artifacts_dir(spark, sf_dir)}/sale_price_listings"
    labelled.drop("price", "_last").withColumn("label", F.col("last_price")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("listing_id", "removed_at", "days_on_offer", "first_price", "last_price", "cuts")


SALE_PRICE_LABELS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE},
u AS (SELECT DISTINCT ON (update_id) * FROM listing_updates),
c AS (SELECT u.*, clean.price AS first_price FROM u JOIN clean USING (listing_id) WHERE u.updated_at >= clean.listed_at),
e AS (SELECT listing_id, min((updated_at, update_id)) AS gone, min(updated_at) AS removed_at FROM c WHERE op = 'delete' GROUP BY listing_id),
s AS (SELECT c.* FROM c LEFT JOIN e USING (listing_id)
      WHERE op = 'upsert' AND c.price IS NOT NULL AND NOT isnan(c.price) AND (gone IS NULL OR (updated_at, update_id) < gone)),
p AS (SELECT *, coalesce(lag(price) OVER (PARTITION BY listing_id ORDER BY updated_at, update_id), first_price) AS before FROM s),
g AS (SELECT listing_id, arg_max(price, (updated_at, update_id)) AS last_price, count(*) FILTER (WHERE price < before) AS cuts FROM p GROUP BY listing_id)
SELECT listing_id, removed_at, date_diff('microsecond', listed_at, removed_at) / 86400000000.0 AS days_on_offer,
       price AS first_price, coalesce(last_price, price) AS last_price, coalesce(cuts, 0)::BIGINT AS cuts
FROM clean LEFT JOIN e USING (listing_id) LEFT JOIN g USING (listing_id)
"""

REPLICATES = 1000
LIMITS = (0.025, 0.975)


def condition_discount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean price per brand and condition, and its ratio to the brand's new listings, each with a
    95% percentile bootstrap interval. Groups are resampled independently of each other."""
    ensure_checkpoint_dir(spark)
    listings = read_clean_listings(spark, sf_dir).where(F.col("price").isNotNull())
    brand = F.lower(F.regexp_replace("company", r"^\s+|\s+$", "")).alias("brand")
    rows = listings.select(brand, "status", "price")
    keys = ["brand", "status"]
    means = rows.groupBy(keys).agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"))
    replicates = mean_replicates(rows, keys, "price", REPLICATES).checkpoint()

    def against_new(groups: DataFrame, on: list[str], value: str) -> DataFrame:
        new = groups.where("status = 'New'").select(*on, F.col(value).alias("_new"))
        return join_by_keys(groups, new, on, "left").withColumn("ratio", F.when(F.col("_new") != 0, F.col(value) / F.col("_new"))).drop("_new")

    limits = against_new(replicates, ["brand", "replicate"], "replicate_mean").groupBy(keys).agg(
        *[F.percentile(c, F.lit(p)).alias(f"{name}_{end}")
          for c, name in (("replicate_mean", "mean"), ("ratio", "ratio")) for p, end in zip(LIMITS, ("lo", "hi"))])
    found = join_by_keys(against_new(means, ["brand"], "mean"), limits, keys, "left")
    is_new = F.col("status").eqNullSafe("New")
    ends = [F.when(is_new | F.col("ratio").isNull(), F.col("ratio")).otherwise(F.col(c)).alias(c) for c in ("ratio_lo", "ratio_hi")]
    return found.select("brand", "status", "n", "mean", "mean_lo", "mean_hi", "ratio", *ends)
