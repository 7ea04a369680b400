"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Vectors are rounded down to steps of 1/64, and each different rounded vector counts once. Sums and
products of whole numbers are exact, so the covariance does not depend on how rows are dealt to
tasks. Its eigenvectors are first found in single precision, which is cheap for wide vectors, then
corrected with matrix products in higher precision (Ogita and Aishima, 2018). That correction
cannot tell apart eigenvectors whose eigenvalues nearly agree; each such cluster is solved again by
itself (Ogita and Aishima, 2019).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.groups import slices
from tablelab.llm.scratch import Scratch

STEPS_PER_UNIT = 64
COMPONENTS = 16
# Larger entries count as this many steps, so that sums of a whole batch fit 64 bits.
LARGEST_STEP = 2**48
BATCH_ROWS = 4096
REFINEMENTS = 12


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` different vectors. ``directions`` has one column for each
    component, ``variances`` falls, and ``identity_error`` is the largest absolute entry of the
    whitened vectors' covariance minus the identity."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers nearest to the mean."""
        return np.array([round(s / self.count) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """The mean minus ``centre``, taken from whole numbers and so without cancellation."""
        return np.array([(s - self.count * int(c)) / self.count for s, c in zip(self.sums, self.centre)])

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (count * x - sum)^2, exact; None where it exceeds 64 bits."""
        n, left = self.count, np.array([s - self.count * int(c) for s, c in zip(self.sums, self.centre)], object)
        near = steps - self.centre
        if (n * (np.abs(near).max(initial=0) + 1.0)) ** 2 * max(1, steps.shape[1]) < 2**62:
            return ((n * near - left.astype(np.int64)) ** 2).sum(1).tolist()
        exact = ((n * near.astype(object) - left) ** 2).sum(1)
        return [int(d) if d < 2**63 else None for d in exact]

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        return ((steps - self.centre) - self.rest) @ self.directions / np.sqrt(self.variances)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix."""
    a = matrix.astype(np.longdouble)
    size, scale = len(a), float(np.abs(matrix).max(initial=0)) or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    eye, norm, last = np.eye(size), np.linalg.norm(a.astype(float)), np.inf
    for _ in range(REFINEMENTS):
        gram = eye - x.T @ x
        inner = x.T @ (a @ x)
        value = np.diag(inner) / (1 - np.diag(gram))
        blur = 2 * (np.linalg.norm((inner - np.diag(value)).astype(float)) + norm * np.linalg.norm(gram.astype(float)))
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > blur
        step = np.where(apart, (inner + value[None, :] * gram) / np.where(apart, gap, 1), gram / 2)
        x = x + x @ step
        order = np.argsort(-value, kind="stable")
        x, value = x[:, order], value[order]
        for cluster in np.split(np.arange(size), np.flatnonzero(-np.diff(value) > blur) + 1):
            if len(cluster) > 1:
                part = x[:, cluster]
                inside = part.T @ (a @ part - value[cluster].mean() * part)
                spread = float(np.abs(inside).max()) or 1.0
                x[:, cluster] = part @ np.linalg.eigh((inside + inside.T).astype(float) / spread)[1][:, ::-1]
        change = float(np.abs(step).max(initial=0))
        if change < 1e-17 or (change < 1e-14 and change >= last):
            break
        last = change
    for _ in range(2):  # close eigenvalues magnify rounding; take out what is left between columns
        x = x + x @ (eye - x.T @ x) / 2
    value = (x * (a @ x)).sum(0)
    order = np.argsort(-value, kind="stable")
    return (value[order] * scale).astype(float), x[:, order].astype(float)


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _per_task(batches: Iterator[pa.RecordBatch], measure: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sum of ``measure`` over the vectors of a task, one row for each entry."""
    total = None
    for batch in slices(batches, BATCH_ROWS):
        found = measure(_matrix(batch.column(0)))
        total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """``measure`` of all vectors, flat. What reaches the driver has the size of one result."""
    sums = vectors.select("steps").mapInArrow(lambda b: _per_task(b, measure), f"at long, total {kind}")
    wide = "decimal(38,0)" if kind == "long" else kind
    return [r["total"] for r in sums.groupBy("at").agg(F.sum(F.col("total").cast(wide)).alias("total")).orderBy("at").collect()]


def _steps(embedding: Column) -> Column:
    """Entries in whole steps; null for vectors that are null or hold null or non-finite entries."""
    entries = embedding.cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bound = F.lit(float(LARGEST_STEP))
    return F.when(sound, F.transform(entries, lambda c: F.floor(F.greatest(-bound, F.least(bound, c * float(STEPS_PER_UNIT)))).cast("long")))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn a whitening from ``steps``, whole-number vectors of one length. None without vectors.

    Only components with a variance above rounding are kept, so there may be fewer than asked for.
    """
    store = Scratch(vectors)
    different = store.save(vectors.select("steps").distinct(), "different-vectors")
    count = different.count()
    if not count:
        return None
    sums = [int(s) for s in _summed(different, lambda x: x.sum(0), "long")]
    size = len(sums)
    start = Whitening(count, sums, np.eye(size), np.ones(size), np.ones(size), 0.0)
    centre, rest = start.centre, start.rest.astype(np.longdouble)

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - centre).astype(float)
        return near.T @ near

    covariance = np.array(_summed(different, products, "double"), np.longdouble).reshape(size, size) / count - np.outer(rest, rest)
    variances, directions = refined_eigenvectors(covariance)
    used = min(components, int((variances > variances.max(initial=0) * size * 1e-15).sum()))
    explained = variances[:used] / float(np.trace(covariance)) if used else np.zeros(0)
    fitted = Whitening(count, sums, directions[:, :used], variances[:used], explained, 0.0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        z = fitted.whiten(x)
        return z.T @ z

    # Whitened vectors have mean zero already.
    found = np.array(_summed(different, whitened_products, "double")).reshape(used, used) / count if used else np.zeros((0, 0))
    store.drop(different)
    return Whitening(count, sums, fitted.directions, fitted.variances, explained, float(np.abs(found - np.eye(used)).max(initial=0)))


def in_steps(vectors: DataFrame) -> DataFrame:
    """(vec_id, steps) of the usable vectors: those of the most frequent length (the shorter of
    two equally frequent ones) without null or non-finite entries."""
    rounded = vectors.select("vec_id", _steps(F.col("embedding")).alias("steps")).where("steps is not null and size(steps) > 0")
    length = rounded.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rounded.where(F.size("steps") == (length["length"] if length else 0))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Whiten ``embedding``, an array of numbers; also returns what was learned.

    The result has ``vec_id``, ``deviation`` (the exact squared distance from the mean, in steps
    times the number of different vectors; null beyond 64 bits) and ``whitened``, one number for
    each component. Vectors that are null, empty, of an unusual length, or have null or non-finite
    entries have no row. Repeated rows stay; a ``vec_id`` may be null. Vectors that are all equal
    have no components, and an empty table gives an empty result.
    """
    usable = in_steps(vectors)
    fitted = fit_whitening(usable, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_ROWS):
            steps = _matrix(batch.column(1))
            ends = np.arange(len(steps) + 1, dtype=np.int32) * fitted.directions.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(fitted.whiten(steps).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fitted.deviations(steps), pa.int64()), whitened], names=["vec_id", "deviation", "whitened"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>"), fitted
