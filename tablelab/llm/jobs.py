"""One job per operator over a folder of corpus tables: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.fertility import quality_rules
from tablelab.llm.minhash import near_duplicates
from tablelab.llm.mixing import mix_sources, words_taken
from tablelab.llm.neighbours import score_quality
from tablelab.llm.packing import pack_documents
from tablelab.llm.passages import remove_repeated_passages
from tablelab.llm.pseudonyms import pseudonym_key, pseudonymise
from tablelab.llm.search import rank_documents
from tablelab.llm.suffixes import remove_repeated_strings
from tablelab.llm.toxicity import score_toxicity
from tablelab.llm.vectors import near_vectors
from tablelab.llm.whitening import whiten_vectors
from tablelab.session import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def tokeniser_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    rated = quality_rules(_documents(spark, folder)).select("doc_id", "quality.*")
    extra = ["n_tokens", "n_byte_tokens", "token_entropy"]
    return rated.select(*[c for c in rated.columns if c not in extra], *extra)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(_documents(spark, folder), shingle_words=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return words_taken(mix_sources(_documents(spark, folder)))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return pack_documents(_documents(spark, folder), with_ids=False)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by pseudonyms."""
    return pseudonymise(_documents(spark, folder), pseudonym_key(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all near-equal embeddings of the same label."""
    return near_vectors(spark.read.parquet(table_path(folder, "embeddings")))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return remove_repeated_passages(_documents(spark, folder))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the first principal components, one row for each component."""
    whitened, fitted = whiten_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]) if fitted else F.array().cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def unique_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without byte strings that occur more than once."""
    cleaned = remove_repeated_strings(_documents(spark, folder))
    return cleaned.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
