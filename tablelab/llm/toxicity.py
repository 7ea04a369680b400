"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic documents count as labels. All other text is unlabelled: it may hold toxic
documents nobody has marked. The risk of calling unlabelled text toxic is therefore corrected by
the class prior, and kept from going below zero, where a flexible model would overfit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.labelled import held_out, sample, score_documents, texts_of, training_labels
from tablelab.llm.words import TextBatch, chunks, mix

THRESHOLD = 0.7
MAX_TOXIC, MAX_UNLABELLED = 2_000, 6_000
MAX_TERMS = 500

# Terms are words and their first bytes, so that inflected and spelled-out variants share terms.
_PREFIXES = (4, 5, 6)
_GAPS = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


def terms(batch: TextBatch) -> list[np.ndarray]:
    """For each way to cut a word, one term hash per word of the batch."""
    out = [batch.word_hashes()]
    for n in _PREFIXES:
        out.append(mix(batch.hashes(batch.start, np.minimum(batch.end, batch.start + n)) + np.uint64(n)))
    return out


def _text_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct terms of each text."""
    out = []
    for part in chunks(texts):
        batch = TextBatch(texts[part], lower=True, gaps=_GAPS)
        found = np.stack(terms(batch))
        out += [np.unique(found[:, a:b]) for a, b in zip(batch.first[:-1], batch.first[1:])]
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the terms that tell toxic text, sorted by term hash."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        batch = TextBatch(texts, lower=True, gaps=_GAPS)
        total = np.full(len(texts), self.bias)
        if len(self.terms) and len(batch.start):
            doc, pairs = batch.doc_of(batch.start), []
            for found in terms(batch):
                at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
                hit = self.terms[at] == found
                pairs.append(doc[hit] * len(self.terms) + at[hit])
            once = np.unique(np.concatenate(pairs))
            total += np.bincount(once // len(self.terms), weights=self.weights[once % len(self.terms)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _telling_terms(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Terms that toxic texts have clearly more often than the non-toxic part of the unlabelled
    ones, whose rate follows from the class prior."""
    found, count = np.unique(np.concatenate(toxic), return_counts=True)
    other, other_count = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(other, found), len(other) - 1)
    rate = count / len(toxic)
    mixed = np.where(other[at] == found, other_count[at], 0) / len(unlabelled)
    clean = np.clip((mixed - prior * rate) / (1 - prior), 0, 1)
    low = rate - 2 * np.sqrt(rate * (1 - rate) / len(toxic))
    high = clean + 2 * np.sqrt((clean * (1 - clean) + 1 / len(unlabelled)) / len(unlabelled))
    telling = np.flatnonzero((count >= 3) & (low > 2 * high))
    best = telling[np.argsort(-(low - high)[telling], kind="stable")[:MAX_TERMS]]
    return np.sort(found[best])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.08) -> ToxicityModel:
    """Minimise the non-negative risk estimate of a linear model over telling terms, with the
    logistic loss and Adam steps. Where the estimated risk on non-toxic text falls below zero,
    the step goes up its gradient instead. Without toxic examples everything scores low."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -3.0)
    vocabulary = _telling_terms(toxic, unlabelled, prior)

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
        for i, row in enumerate(rows):
            out[i, :-1] = np.isin(vocabulary, row, assume_unique=True)
        out[:, -1] = 1
        return out

    p, u = matrix(toxic), matrix(unlabelled)
    w = np.append(np.full(len(vocabulary), 1.0), -1.0).astype(np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        on_p, on_u = p @ w, u @ w
        # risk and slope of calling text toxic, on each set
        false_alarm = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        on_p, on_u = 1 / (1 + np.exp(-np.clip(on_p, -30, 30))), 1 / (1 + np.exp(-np.clip(on_u, -30, 30)))
        slope = u.T @ on_u / len(u) - prior * (p.T @ on_p) / len(p)
        gradient = slope - prior * (p.T @ (1 - on_p)) / len(p) if false_alarm >= 0 else -slope
        gradient = gradient + 1e-5 * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(vocabulary, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fit on at most ``max_toxic`` confirmed toxic documents and ``max_unlabelled`` of all documents
    that may be learned from, labelled or not; the class prior is the share of toxic documents
    among the training labels."""
    known = training_labels(labels, "toxic")
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    any_text = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.lit(0).alias("label"))
    rows = sample(known.where("label = 1"), max_toxic).unionByName(sample(any_text, max_unlabelled))

    def featured(batches):
        import pyarrow as pa

        for batch in batches:
            found = _text_terms(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t.tobytes() for t in found], pa.binary())], names=["label", "terms"])

    collected = texts_of(docs, rows).mapInArrow(featured, "label int, terms binary").collect()  # bounded by the sample sizes
    by_label = {v: [np.frombuffer(r["terms"], np.uint64) for r in collected if r["label"] == v] for v in (0, 1)}
    return fit(by_label[1], by_label[0], min(float(prior), 0.9))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for toxicity.

    ``labels`` (doc_id, toxic 0/1 or null) is learned from except for the held-out third of ids.
    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on). Null and
    empty texts get the low score of a text without toxic terms; repeated rows score alike.
    """
    return score_documents(docs, train(docs, labels).score, threshold)
