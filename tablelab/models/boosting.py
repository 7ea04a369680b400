"""Gradient-boosted trees on any number of rows.

Feature values are sorted into bins once and kept, packed, with each row's score so far. Every level
of a tree takes one pass: tasks add up the histograms of their rows, and large ones
are joined by tasks too, so that little reaches the driver. The first tree counts in full, later ones by the learning rate.

There are hundreds of these passes, most of them short. So the packed rows are an RDD, whose jobs need
no query plan, in no more partitions than there are full blocks of rows.

With classes, each class has its own trees, which tell it from all others (logistic loss). They grow
together, so they share the passes.
"""

from __future__ import annotations

import base64
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.models.growing import Bins, Growth, best_splits, find_bins, gathered, histograms, matrix
from tablelab.models.stages import _JsonStage, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_ROWS = 16_384  # few enough for a block's arrays to stay in the cache
NODES_AT_ONCE = 256  # whose split one task chooses
ROUNDS_CHAINED = 7  # scores build on those of the round before; after so many, anew on the first, as plans would grow long

DRIVER_CELLS = 16_384  # histograms with no more cells in all tasks together are added up without a shuffle

# A packed block of rows: its number, bins, bin numbers, labels and scores.
PACKED = "block long, dense binary, numbers binary, label binary, score binary"
Block = tuple[int, bytes, bytes, bytes, bytes]


class GrownTree:
    """Nodes of one tree. ``left`` is the first of two children; a leaf is its own child."""

    def __init__(self, value: float = 0.0):
        self.feature, self.cut, self.left, self.value, self.depth = [0], [255], [0], [value], 0

    def split(self, node: int, feature: int, cut: int, values: Sequence[float]) -> int:
        child = len(self.left)
        self.feature[node], self.cut[node], self.left[node] = feature, cut, child
        self.feature += [0, 0]
        self.cut += [255, 255]
        self.left += [child, child + 1]
        self.value += values
        return child

    def arrays(self) -> tuple[np.ndarray, ...]:
        return np.array(self.feature, np.intp), np.array(self.cut, np.uint8), np.array(self.left, np.intp), np.array(self.value), self.depth


def walk(dense: np.ndarray, tree: tuple) -> np.ndarray:
    """The last node that each row of bins reaches."""
    feature, cut, left, _, depth = tree
    if not depth:
        return np.zeros(len(dense), np.intp)
    start, flat = np.arange(len(dense)) * dense.shape[1], dense.ravel()
    node = left[0] + (dense[:, feature[0]] > cut[0])
    for _ in range(depth - 1):
        node = left.take(node) + (flat.take(start + feature.take(node)) > cut.take(node))
    return node


def pack(rows: DataFrame, bins: Bins, outputs: int) -> RDD[Block]:
    """Bins, labels and zero scores of ``rows`` (x, label), spread evenly over the cluster."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for held in gathered(batches):
            dense = np.concatenate([bins.of(matrix(b.column("x"), len(bins.borders))) for b in held])
            label = np.concatenate([b.column("label").to_numpy(zero_copy_only=False) for b in held])
            for i in range(0, len(label), PACKED_ROWS):
                part, y = dense[i : i + PACKED_ROWS], label[i : i + PACKED_ROWS]
                yield pa.RecordBatch.from_pydict({"block": [block], "dense": [part.tobytes()], "numbers": [bins.numbers(part).tobytes()],
                                                  "label": [y.tobytes()], "score": [bytes(8 * outputs * len(y))]})
                block += 1

    parts = min(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // PACKED_ROWS + 1)
    return rows.mapInArrow(blocks, PACKED).repartition(parts).rdd.map(tuple)


def unpacked(blocks: Iterator[Block], width: int, outputs: int) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block with its bins, labels and scores."""
    for block in blocks:
        yield block, np.frombuffer(block[1], np.uint8).reshape(-1, width), np.frombuffer(block[3]), np.frombuffer(block[4]).reshape(outputs, -1)


def with_trees(packed: RDD[Block], grown: Sequence[tuple[float, list[tuple]]], width: int) -> RDD[Block]:
    """Scores with those of (weight, a tree for each output) added."""

    def add(blocks: Iterator[Block]) -> Iterator[Block]:
        for block, dense, _, score in unpacked(blocks, width, len(grown[0][1])):
            score = score.copy()
            for weight, trees in grown:
                for k, tree in enumerate(trees):
                    score[k] += weight * tree[3][walk(dense, tree)]
            yield *block[:4], score.tobytes()

    return packed.mapPartitions(add)


def wanted(classes: int, output: int, label: np.ndarray, score: np.ndarray, first: bool) -> np.ndarray:
    """What the next tree of an output should predict."""
    if not classes:
        return label - score
    sign = np.where(label == output, 1.0, -1.0)
    return sign if first else 4 * sign / (1 + np.exp(np.minimum(2 * sign * score, 700)))


@dataclass
class Boosting:
    """Settings of boosted trees to be fitted. ``subsample`` is the share of rows drawn for each
    round; ``classes`` is 0 for regression."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_samples_leaf: int = 1
    min_info_gain: float = 0.0
    subsample: float = 1.0
    max_bins: int = 32
    classes: int = 0
    seed: int = 42

    def grow(self, packed: RDD[Block], bins: Bins, turn: int) -> list[tuple]:
        """One more tree for each output."""
        width, outputs = len(bins.borders), max(self.classes, 1)
        classes, subsample, seed = self.classes, self.subsample, self.seed
        how = Growth(1, self.max_depth, self.min_samples_leaf, self.min_info_gain, width, False, 0, False, self.seed)
        trees, growing = [GrownTree() for _ in range(outputs)], {k: [0] for k in range(outputs)}
        for level in range(self.max_depth):
            so_far, nodes = [t.arrays() for t in trees], growing

            def add(blocks: Iterator[Block]) -> Iterator[tuple[tuple[int, int], tuple[int, bytes]]]:
                total = {k: np.zeros((2, len(n), bins.size)) for k, n in nodes.items()}
                for block, dense, label, score in unpacked(blocks, width, outputs):
                    numbers = np.frombuffer(block[2], np.min_scalar_type(bins.none)).reshape(len(label), -1)
                    drawn = np.ones(len(label), bool)
                    if subsample < 1:
                        drawn = np.random.default_rng([seed, block[0], turn]).random(len(label)) < subsample
                    for k, own in nodes.items():
                        place = np.full(len(so_far[k][0]), -1)
                        place[own] = np.arange(len(own))
                        at = place[walk(dense, so_far[k])]
                        use = drawn & (at >= 0)
                        y = wanted(classes, k, label, score[k], turn == 0)
                        x = numbers
                        if not use.all():
                            x, at, y = numbers[use], at[use], y[use]
                        total[k] += histograms(x, at, len(own), bins.size, [np.ones(len(y)), y])
                task = TaskContext.get().partitionId()
                for k, sums in total.items():
                    for i in range(0, sums.shape[1], NODES_AT_ONCE):
                        yield (k, i), (task, sums[:, i : i + NODES_AT_ONCE].tobytes())

            def choose(part: tuple[tuple[int, int], Iterable[tuple[int, bytes]]]) -> list[tuple]:
                """(output, node, split, rows, total, rows and total below the split) of some nodes."""
                (k, first), found = part
                own = nodes[k][first : first + NODES_AT_ONCE]
                sums = sum(np.frombuffer(s) for _, s in sorted(found)).reshape(2, len(own), bins.size)
                split, _ = best_splits(sums, bins, how, np.random.default_rng(0))
                lower = [sums[:, i, -1] - sums[:, i, s] if bins.flag[s] else sums[:, i, bins.start[s] : s + 1].sum(1) for i, s in enumerate(split)]
                return [(k, node, int(s), *map(float, sums[:, i, -1]), *map(float, lower[i])) for i, (node, s) in enumerate(zip(own, split))]

            sums = packed.mapPartitions(add)
            cells = sum(map(len, nodes.values())) * bins.size * packed.getNumPartitions()
            if cells <= DRIVER_CELLS:
                parts: dict[tuple[int, int], list[tuple[int, bytes]]] = {}
                for key, found in sums.collect():
                    parts.setdefault(key, []).append(found)
                chosen = [row for part in parts.items() for row in choose(part)]
            else:
                chosen = sums.groupByKey(sum(-(-len(own) // NODES_AT_ONCE) for own in nodes.values())).flatMap(choose).collect()
            growing = {}
            for k, node, split, rows, total, lower_rows, lower_total in sorted(chosen):
                tree = trees[k]
                if level == 0 and rows:
                    tree.value[0] = total / rows
                if split < 0:
                    continue
                sides = ((lower_rows, lower_total), (rows - lower_rows, total - lower_total))
                child = tree.split(node, int(bins.feature[split]), int(bins.cut[split]), [t / n for n, t in sides])
                tree.depth = level + 1
                growing.setdefault(k, []).extend(child + i for i, (n, _) in enumerate(sides) if n >= 2 * self.min_samples_leaf)
            growing = {k: own for k, own in growing.items() if own}
            if not growing:
                break
        return [t.arrays() for t in trees]

    def fit(self, train: DataFrame, label: str = "label", output: str = "prediction") -> BoostedTrees:
        """Trees on the ``features`` vector that predict ``label``."""
        rows = train.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("label"))
        first = rows.first()
        width = len(first["x"])
        bins = Bins(find_bins(rows, width, self.max_bins))
        start = pack(rows, bins, max(self.classes, 1)).persist(StorageLevel.MEMORY_AND_DISK)
        packed, rounds = start, []
        for turn in range(self.n_estimators):
            before = packed
            if turn:
                chained = turn % ROUNDS_CHAINED
                packed = with_trees(packed if chained else start, rounds[-1:] if chained else rounds, width).persist(StorageLevel.MEMORY_AND_DISK)
            rounds.append((self.learning_rate if turn else 1.0, self.grow(packed, bins, turn)))
            if before is not start:
                before.unpersist()
        for blocks in (packed, start):
            blocks.unpersist()
        stored = [[weight, [encoded(t) for t in trees]] for weight, trees in rounds]
        return stage(BoostedTrees, {"borders": [b.tolist() for b in bins.borders], "classes": self.classes, "rounds": stored, "output": output})


# ---- the fitted model -----------------------------------------------------------------------

def encoded(tree: tuple) -> str:
    feature, cut, left, value, depth = tree
    return base64.b64encode(zlib.compress(np.array([len(left), depth]).tobytes() + value.tobytes() + feature.astype(np.int32).tobytes()
                                          + left.astype(np.int32).tobytes() + cut.tobytes())).decode()


def decoded(text: str) -> tuple:
    data = zlib.decompress(base64.b64decode(text))
    n, depth = np.frombuffer(data, np.int64, 2)
    return (np.frombuffer(data, np.int32, n, 16 + 8 * n).astype(np.intp), np.frombuffer(data, np.uint8, n, 16 + 16 * n), np.frombuffer(data, np.int32, n, 16 + 12 * n).astype(np.intp),
            np.frombuffer(data, np.float64, n, 16), int(depth))


class BoostedTrees(_JsonStage):
    """Adds the boosted prediction: a number, or a vector with the probability that each class has
    against all others.

    State: {"borders": bins of each feature, "classes": int, "rounds": [[weight, trees]...], "output": column}.
    """

    def _scores(self) -> tuple[Bins, list, int]:
        state = self.state
        return Bins(state["borders"]), [(w, [decoded(t) for t in trees]) for w, trees in state["rounds"]], state["classes"]

    def _transform(self, df: DataFrame) -> DataFrame:
        bins, rounds, classes = self._scores()

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                dense = bins.of(matrix(batch, len(bins.borders)))
                score = np.zeros((len(dense), max(classes, 1)))
                for weight, trees in rounds:
                    for k, tree in enumerate(trees):
                        score[:, k] += weight * tree[3][walk(dense, tree)]
                yield pa.array((1 / (1 + np.exp(-2 * np.clip(score, -300, 300)))).tolist(), pa.list_(pa.float64())) if classes else pa.array(score[:, 0])

        found = F.arrow_udf(predict, "array<double>" if classes else "double")(vector_to_array("features"))
        return df.withColumn(self.state["output"], array_to_vector(found) if classes else found)

    def errors_by_round(self, rows: DataFrame) -> list[float]:
        """Mean squared error on ``rows`` (features, label) after each round of a regression."""
        bins, rounds, _ = self._scores()

        def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(len(rounds)), 0
            for batch in batches:
                dense = bins.of(matrix(batch.column("x"), len(bins.borders)))
                rest = batch.column("label").to_numpy(zero_copy_only=False).copy()
                count += len(rest)
                for i, (weight, (tree,)) in enumerate(rounds):
                    rest -= weight * tree[3][walk(dense, tree)]
                    total[i] += rest @ rest
            yield pa.RecordBatch.from_pydict({"round": pa.array(range(len(rounds)), pa.int32()), "error": total, "rows": pa.array([count] * len(rounds), pa.int64())})

        inputs = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"))
        found = inputs.mapInArrow(errors, "round int, error double, rows long").groupBy("round").agg((F.sum("error") / F.sum("rows")).alias("mse"))
        return [r["mse"] for r in found.orderBy("round").collect()]
