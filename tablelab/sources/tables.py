"""Declared schemas and readers for the listing tables, and the cleaning every job starts from.

Reading with a declared schema skips inference and fixes the types the jobs rely on. The
clean listings table has one row per ``listing_id`` (repeated deliveries are exact copies),
NaN in double columns as null, and empty or whitespace-only strings as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.columns import blank_to_null, nan_to_null, qcol
from tablelab.session import table_path

_LISTING_COLUMNS = [
    ("listing_id", T.LongType()),
    ("seller_id", T.LongType()),
    ("listed_at", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
    ("company", T.StringType()),
    ("typename", T.StringType()),
    ("inches", T.DoubleType()),
    ("screenresolution", T.StringType()),
    ("touch", T.StringType()),
    ("cpu", T.StringType()),
    ("ram", T.StringType()),
    ("memory", T.StringType()),
    ("storage_type", T.StringType()),
    ("gpu", T.StringType()),
    ("opsys", T.StringType()),
    ("weight", T.StringType()),
    ("status", T.StringType()),
    ("description", T.StringType()),
    ("price", T.DoubleType()),
]

LISTINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _LISTING_COLUMNS])

NEW_LISTINGS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in _LISTING_COLUMNS if n not in ("ingested_at", "price")]
)

LISTING_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("pred_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)

TUNING_TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("candidate", T.IntegerType()),
        T.StructField("params", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("train_score", T.DoubleType()),
        T.StructField("test_score", T.DoubleType()),
        T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

PLANS_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "new_listings": NEW_LISTINGS_SCHEMA,
    "listing_updates": LISTING_UPDATES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "tuning_trials": TUNING_TRIALS_SCHEMA,
    "plans": PLANS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one parquet table of ``base_dir``, with its declared schema when one exists."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def normalise_missing(df: DataFrame) -> DataFrame:
    """NaN in floating columns and empty or whitespace-only strings become null; nothing else
    changes (no trimming, no case change)."""
    cols = []
    for field in df.schema.fields:
        c = qcol(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        elif isinstance(field.dataType, T.StringType):
            c = blank_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def clean_listings(raw: DataFrame) -> DataFrame:
    """One row per ``listing_id`` with missing markers as null; rows without a key are rejected.

    Repeated deliveries of a listing are exact copies, so keeping any one is exact; the
    de-duplication shuffles on ``listing_id`` only.
    """
    return normalise_missing(raw).filter(F.col("listing_id").isNotNull()).dropDuplicates(["listing_id"])


def read_clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_listings(read_table(spark, base_dir, "listings"))


def read_clean_new_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalise_missing(read_table(spark, base_dir, "new_listings"))


def ingest_listings(spark: SparkSession, source_dir: str, target_path: str) -> DataFrame:
    """Read raw deliveries with the declared schema, normalise missing markers, drop repeated
    deliveries and (over)write the clean listings table at ``target_path``.

    Re-running on the same input writes the same table: the output depends only on the set of
    distinct listings, never on delivery order.
    """
    clean = read_clean_listings(spark, source_dir)
    clean.write.mode("overwrite").parquet(target_path)
    return spark.read.schema(LISTINGS_SCHEMA).parquet(target_path)