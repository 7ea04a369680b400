"""Held-out folds, labelled samples and scores shared by the document classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.groups import slices
from tablelab.llm.words import chunks


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all learning: one third, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label) of the labelled documents that may be learned from."""
    return labels.where(~held_out(F.col("doc_id")) & F.col(column).isNotNull()).select("doc_id", F.col(column).cast("int").alias("label"))


def sample(rows: DataFrame, size: int) -> DataFrame:
    """``size`` rows, the same in every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def texts_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(label, text) of a bounded sample of labelled rows."""
    return docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("label", "text")


def score_documents(docs: DataFrame, score: Callable[[list[str | None]], np.ndarray], threshold: float) -> DataFrame:
    """Apply ``score`` to every whole text. Returns doc_id, held_out, score and predicted."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            values = np.concatenate([score(texts[part]) for part in chunks(texts)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], names=["doc_id", "score"])

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(scored, "doc_id long, score double")
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
    )
