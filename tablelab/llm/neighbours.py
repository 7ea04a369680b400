"""Document quality by a vote of the nearest labelled documents.

Quality shows in a text's form: capitals, symbol noise, tables, words said over and over. Texts
become counts of word shapes and shape pairs, these become latent-semantic vectors, and every
document is compared with all labelled vectors by cosine; the nearest ones vote, weighted by
similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.labelled import sample, score_documents, texts_of, training_labels
from tablelab.llm.words import TextBatch, chunks, mix

THRESHOLD = 0.5
MAX_LABELLED = 4_000
MAX_TERMS = 1_000
DIMENSIONS = 32
NEIGHBOURS = 15

# Bytes by class: lower-case and non-ASCII letters, capitals, digits; the rest stand for themselves.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[97:123] = _CLASS[128:] = ord("a")
_CLASS[65:91] = ord("A")
_CLASS[48:58] = ord("0")
_REPEATED = np.uint64(1)


def shape_counts(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text the distinct terms and their counts: the shape of each word (runs of one
    character class count as one), each pair of adjacent shapes, and words equal to the one
    before or to the one two before."""
    batch = TextBatch(texts)
    if not len(batch.start):
        return [(np.empty(0, np.uint64), np.empty(0, np.int64))] * len(texts)
    words = batch.word_hashes()
    kind = _CLASS[batch.data]
    new = np.append(True, kind[1:] != kind[:-1])
    new[batch.start] = True
    # positions of each word in the text with runs collapsed
    place = np.concatenate(([0], np.cumsum(new)))
    short = TextBatch([])
    short.data = kind[new]
    shape = short.hashes(place[batch.start], place[batch.end])
    out = []
    for a, b in zip(batch.first[:-1], batch.first[1:]):
        own, w = shape[a:b], words[a:b]
        repeats = int((w[1:] == w[:-1]).sum() + (w[2:] == w[:-2]).sum())
        pairs = mix(own[:-1] * np.uint64(3) + own[1:])
        found, count = np.unique(np.concatenate([own, pairs, np.full(repeats, _REPEATED)]), return_counts=True)
        out.append((found, count))
    return out


@dataclass(frozen=True)
class NeighbourModel:
    """Term projection and the labelled documents' unit vectors."""

    terms: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return _unit(_matrix(counts, self.terms) @ self.projection)

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embedded = self.embed(shape_counts(texts))
        similar = embedded @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, near, 1), 0) + 1e-6
        vote = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(np.where(embedded.any(axis=1), vote, self.labels.mean()), 0, 1).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _matrix(counts: list[tuple[np.ndarray, np.ndarray]], vocabulary: np.ndarray) -> np.ndarray:
    """Square roots of term shares, one row per text."""
    out = np.zeros((len(counts), len(vocabulary)), np.float32)
    for i, (found, count) in enumerate(counts):
        if len(found):
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            hit = vocabulary[at] == found
            out[i, at[hit]] = np.sqrt(count[hit] / count.sum())
    return out


def fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = DIMENSIONS) -> NeighbourModel:
    """Weigh terms by rarity and keep the leading singular directions. Without labelled texts
    every score is one half."""
    if not len(labels) or not sum(len(f) for f, _ in counts):
        return NeighbourModel(np.empty(0, np.uint64), np.empty((0, 1), np.float32), np.empty((0, 1), np.float32), np.empty(0))
    found, documents = np.unique(np.concatenate([f for f, _ in counts]), return_counts=True)
    common = np.sort(np.argsort(-documents, kind="stable")[:MAX_TERMS])
    rarity = np.log1p(len(counts) / documents[common]).astype(np.float32)
    x = _matrix(counts, found[common]) * rarity
    _, _, directions = np.linalg.svd(x.T @ x)  # terms by terms, whatever the number of texts
    projection = rarity[:, None] * directions[:dimensions].T
    return NeighbourModel(found[common], projection, _unit(x @ directions[:dimensions].T), labels.astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourModel:
    """Fit on at most ``max_labelled`` training labels."""
    rows = sample(training_labels(labels, "quality"), max_labelled)

    def featured(batches):
        import pyarrow as pa

        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [c for part in chunks(texts) for c in shape_counts(texts[part])]
            columns = [pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["label", "terms", "counts"])

    collected = texts_of(docs, rows).mapInArrow(featured, "label int, terms binary, counts binary").collect()  # bounded by the sample size
    counts = [(np.frombuffer(r["terms"], np.uint64), np.frombuffer(r["counts"], np.int64)) for r in collected]
    return fit(counts, np.array([r["label"] for r in collected]))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for quality.

    ``labels`` (doc_id, quality 0/1 or null) is learned from except for the held-out third of
    ids. Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on). Null
    and empty texts, and texts without any known term, get the mean label; repeated rows score
    alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))  # at most ``MAX_LABELLED`` vectors
    return score_documents(docs, lambda texts: model.value.score(texts), threshold)
