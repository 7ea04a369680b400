"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents its predecessor kept; its result is written as Parquet and read
again, so a lost executor costs one stage at most. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.llm.fertility import quality_rules
from tablelab.llm.minhash import drop_near_duplicates
from tablelab.llm.mixing import mixed_documents
from tablelab.llm.packing import training_sequences
from tablelab.llm.pseudonyms import pseudonymise, pseudonym_key
from tablelab.session import scratch_path, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language; null and empty texts don't."""
    return quality_rules(docs, column="_rules").where("_rules.kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data and secrets replaced by pseudonyms."""
    return pseudonymise(docs, pseudonym_key(spark))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until every source has its share."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length that hold all documents."""
    return training_sequences(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
