"""Delimited-text sources and sinks, and column-name cleaning for tables read from them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.columns import qcol

# Tokens read as missing values in delimited text, besides the empty string.
NA_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
             "n/a", "nan", "null"]

# Both ways keep blanks, microseconds and line breaks inside quoted fields.
_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True) -> DataFrame:
    """Read delimited text with a header row. Missing-value tokens and empty fields become null
    before types are decided: with a schema the fields are cast with ``try_cast``; without one,
    a column becomes a double or a long when every non-null value parses as one."""
    raw = spark.read.options(**_OPTIONS, multiLine=True, inferSchema=False).csv(path)
    cleaned = raw.select(*[F.when(F.trim(qcol(c)).isin(NA_TOKENS) | (F.trim(qcol(c)) == ""), F.lit(None)).otherwise(qcol(c)).alias(c)
                           for c in raw.columns])
    if schema is not None:
        return cleaned.select(*[qcol(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    if not infer:
        return cleaned
    checks = cleaned.agg(*[F.count(qcol(c)).alias(f"n{i}") for i, c in enumerate(cleaned.columns)],
                         *[F.count(qcol(c).try_cast("long")).alias(f"l{i}") for i, c in enumerate(cleaned.columns)],
                         *[F.count(qcol(c).try_cast("double")).alias(f"d{i}") for i, c in enumerate(cleaned.columns)]).first()
    cols = []
    for i, c in enumerate(cleaned.columns):
        n = checks[f"n{i}"]
        if n and checks[f"l{i}"] == n:
            cols.append(qcol(c).try_cast("long").alias(c))
        elif n and checks[f"d{i}"] == n:
            cols.append(qcol(c).try_cast("double").alias(c))
        else:
            cols.append(qcol(c))
    return cleaned.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write with a header row and no index column."""
    df.write.mode(mode).options(**_OPTIONS, timestampNTZFormat=_TIMESTAMP, timestampFormat=_TIMESTAMP).csv(path)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Drop unnamed columns (blank headers, which Spark names ``_c<n>``, or names containing
    'Unnamed'); lower-case the rest and turn spaces into underscores. Names that would collide
    after cleaning are rejected."""
    keep = [c for c in df.columns if c.strip() and "Unnamed" not in c and not re.fullmatch(r"_c\d+", c)]
    new = [c.strip().lower().replace(" ", "_") for c in keep]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after cleaning: {new}")
    return df.select(*[qcol(c).alias(n) for c, n in zip(keep, new)])
