"""Remove passages that other documents already have, word for word.

A passage is any run of ``PASSAGE_WORDS`` words. Comparing all of them would take a row for every
word, so texts are first compared by anchors: the anchor of a passage is the lowest hash among its
runs of ``ANCHOR_WORDS`` words. Equal passages have equal anchors, and neighbouring passages mostly
share theirs. Only passages whose anchor another document has are then compared themselves. The
document with the smallest id keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.groups import slices
from tablelab.llm.words import TextBatch, chunks

# Repeated stretches shorter than this, such as set phrases and licence lines, stay.
PASSAGE_WORDS = 30
ANCHOR_WORDS = 8


def passages(words: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digest, the anchor and the first word of every passage."""
    hashed = words.word_hashes()
    digest, at = words.windows(PASSAGE_WORDS, hashed)
    runs, begin = words.windows(ANCHOR_WORDS, hashed)
    lowest = np.full(len(hashed), np.iinfo(np.uint64).max, np.uint64)
    lowest[begin] = runs
    width, wanted = 1, PASSAGE_WORDS - ANCHOR_WORDS + 1
    while width < wanted:  # the lowest of ``width`` runs from each word on
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return digest, lowest[at], at


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for part in chunks(texts):
            words = TextBatch(texts[part], lower=True)
            _, anchor, at = passages(words)
            doc = words.doc_of(words.start[at])
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), pa.array(ids[part][doc[new]], pa.int64())], names=["anchor", "doc_id"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each text whose anchor is among its ``_anchors``."""
    for batch in slices(batches):
        batch = batch.filter(batch["_anchors"].is_valid())
        ids, texts, shared = batch["doc_id"].to_numpy(), batch["text"].to_pylist(), batch["_anchors"]
        for part in chunks(texts):
            words = TextBatch(texts[part], lower=True)
            digest, anchor, at = passages(words)
            edge = np.searchsorted(at, words.first)
            found = [a + np.flatnonzero(np.isin(anchor[a:b].view(np.int64), shared[part.start + i].values.to_numpy())) for i, (a, b) in enumerate(zip(edge[:-1], edge[1:]))]
            keep = np.concatenate(found)
            doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest[keep].view(np.int64)), pa.array(ids[part][doc], pa.int64()), pa.array((at[keep] - words.first[doc]).astype(np.int32))], names=["digest", "doc_id", "begin"]
            )


def _without(text: str, begins: np.ndarray) -> tuple[str, int]:
    """``text`` without the passages that begin at the given words, and the words removed."""
    begins = np.sort(begins)
    gap = np.flatnonzero(np.diff(begins) > PASSAGE_WORDS)
    first, last = begins[np.append(0, gap + 1)], begins[np.append(gap, len(begins) - 1)] + PASSAGE_WORDS
    words = TextBatch([text])
    raw, edge = text.encode("utf-8", "surrogatepass"), np.append(words.start, len(words.data) - 1)
    kept, at = [], 0
    for begin, until in zip(first, last):
        kept.append(raw[at : edge[begin]])
        at = edge[until]
    kept.append(raw[at:])
    return b"".join(kept).decode("utf-8", "surrogatepass"), int((last - first).sum())


_CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.LongType())])


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Each ``key`` that several documents have, with the smallest ``doc_id``."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select(key, "first")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with passages taken out of ``text`` that a document with a smaller ``doc_id`` also
    has, and a new column ``removed_words``.

    Needs a unique long ``doc_id``. Letter case (ASCII) and white space do not matter. Every run
    of ``PASSAGE_WORDS`` words or more that an earlier document has is removed to its exact ends.
    What repeats only inside one document stays. Null and empty texts stay as they are; a later
    full copy of a document loses its text but not its row; an input column named
    ``removed_words`` is replaced.
    """

    @F.arrow_udf(_CLEANED)
    def cleaned(texts: pa.Array, begins: pa.Array) -> pa.Array:
        out = [_without(text.as_py(), found.values.to_numpy()) if found.is_valid else (text.as_py(), 0) for text, found in zip(texts, begins)]
        return pa.array([{"text": t, "removed": n} for t, n in out], pa.struct([("text", pa.string()), ("removed", pa.int64())]))

    kept = docs.drop("removed_words")
    anchors = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_anchors, "anchor long, doc_id long")
    shared = anchors.join(_in_several(anchors, "anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("_anchors"))
    # Both joins with the texts take all columns and all rows, so that Spark deals the texts out once.
    candidates = kept.join(shared, "doc_id", "left").mapInArrow(_candidates, "digest long, doc_id long, begin int")
    repeated = candidates.join(_in_several(candidates, "digest"), "digest").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("begin").alias("_begins"))  # at most one for each word of a text
    joined = kept.join(repeated, "doc_id", "left").withColumn("_clean", cleaned.asNondeterministic()("text", "_begins"))
    return joined.withColumn("text", F.col("_clean.text")).withColumn("removed_words", F.col("_clean.removed")).select(*[c for c in docs.columns if c != "removed_words"], "removed_words")
