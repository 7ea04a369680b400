"""Regression and classification trees, single or as bagged forests, of any depth and on any number
of rows.

Feature values are sorted into bins once. While a node has more rows than one task should hold, its
split comes from histograms that all tasks add up. The rows of smaller nodes are sent to one task
each, which grows that branch to its end. So a deep tree takes a few passes over the rows instead of
one for every level.

A node goes right if the bin of its feature is above the node's own. Branches are stored level by
level: the children of the n-th node that splits are nodes 2n + 1 and 2n + 2.
"""

from __future__ import annotations

import json
import math
import sys
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BRANCH_ROWS = 300_000  # a node with more rows is split by all tasks together
BLOCK_ROWS = 65_536
VALUES_KEPT = 2_000  # distinct values of a feature that a task reports; of more, as many quantiles
HISTOGRAM_CELLS = 2_000_000  # computed at once
LEAF = 65_535


# ---- bins -----------------------------------------------------------------------------------

def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def gathered(batches: Iterator) -> Iterator[list]:
    """Batches in lists of at least ``BLOCK_ROWS`` rows, except for the last."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield held
            held = []
    if held:
        yield held


def cut_points(values: np.ndarray, counts: np.ndarray, max_bins: int) -> list[float]:
    """Borders between sorted distinct values: all of them if they make at most ``max_bins`` bins,
    else those that divide the rows most evenly."""
    middle = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return middle.tolist()
    stride, seen, chosen = counts.sum() / max_bins, np.cumsum(counts), []
    target = stride
    for i in range(1, len(values)):
        if abs(seen[i - 1] - target) < abs(seen[i] - target):
            chosen.append(float(middle[i - 1]))
            target += stride
    return chosen


def find_bins(rows: DataFrame, width: int, max_bins: int) -> list[list[float]]:
    """Bin borders of each feature from the values of all ``rows`` (x)."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0), np.zeros(0)) for _ in range(width)]
        for batch in batches:
            x = matrix(batch.column("x"), width)
            for f in range(width):
                v, c = np.unique(x[:, f][~np.isnan(x[:, f])], return_counts=True)
                v, at = np.unique(np.r_[found[f][0], v], return_inverse=True)
                c = np.bincount(at, np.r_[found[f][1], c], len(v))
                if len(v) > 4 * VALUES_KEPT:
                    v, c = thinned(v, c)
                found[f] = v, c
        found = [thinned(v, c) for v, c in found]
        yield pa.RecordBatch.from_pydict({"f": pa.array(np.repeat(np.arange(width), [len(v) for v, _ in found]), pa.int32()),
                                          "v": np.concatenate([v for v, _ in found]), "c": np.concatenate([c for _, c in found])})

    def thinned(v: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(v) <= VALUES_KEPT:
            return v, c
        group = np.minimum((np.cumsum(c) - c) * VALUES_KEPT // c.sum(), VALUES_KEPT - 1).astype(int)
        last = np.r_[group[1:] != group[:-1], True]
        return v[last], np.bincount(group, c)[group[last]]

    values = rows.select("x").mapInArrow(summary, "f int, v double, c double").groupBy("f", "v").agg(F.sum("c").alias("c")).toPandas()
    by_feature = {f: g.sort_values("v") for f, g in values.groupby("f")}
    return [cut_points(by_feature[f]["v"].to_numpy(), by_feature[f]["c"].to_numpy(), max_bins) if f in by_feature else [] for f in range(width)]


class Bins:
    """Numbers for the bins of all features together. A feature with two bins, such as an indicator,
    only has a number for its upper one, which rows in the lower one leave out."""

    def __init__(self, borders: Sequence[Sequence[float]]):
        self.borders = [np.array(b, float) for b in borders]
        feature, upper, cut, flag, start = [], [], [], [], []
        for f, b in enumerate(borders):
            if len(b) == 1:
                start.append(len(feature))
                feature, upper, cut, flag = feature + [f], upper + [1], cut + [0], flag + [True]
            elif len(b):
                start += [len(feature)] * (len(b) + 1)
                own = list(range(len(b) + 1))
                feature, upper, cut, flag = feature + [f] * len(own), upper + own, cut + own, flag + [False] * len(own)
        self.none = len(feature)  # fills the place of left-out numbers
        self.size = self.none + 1
        self.feature = np.array([*feature, len(borders)])
        self.upper, self.cut = np.array([*upper, 0], np.uint8), np.array([*cut, 0], np.uint8)
        self.flag, self.start = np.array([*flag, True]), np.array([*start, self.none])
        self.wide = [(i, i + len(borders[f]) + 1) for i, (f, g) in enumerate(zip(feature, flag)) if not g and start[i] == i]
        self.usable = np.array([*(g or c < len(borders[f]) for f, c, g in zip(feature, cut, flag)), False])

    def of(self, x: np.ndarray) -> np.ndarray:
        """The bin of every value; one that is not a number lies in the highest."""
        out = np.zeros(x.shape, np.uint8)
        for f, b in enumerate(self.borders):
            if len(b):
                out[:, f] = np.searchsorted(b, x[:, f])
        return out

    def numbers(self, bins: np.ndarray) -> np.ndarray:
        """The numbers of each row's bins."""
        wide = [f for f, b in enumerate(self.borders) if len(b) > 1]
        flags = [f for f, b in enumerate(self.borders) if len(b) == 1]
        first = np.searchsorted(self.feature[:-1], np.arange(len(self.borders)))
        row, at = np.nonzero(bins[:, flags])
        count = np.bincount(row, minlength=len(bins))
        out = np.full((len(bins), len(wide) + int(count.max(initial=0))), self.none, np.min_scalar_type(self.none))
        out[:, : len(wide)] = bins[:, wide] + first[wide]
        out[row, len(wide) + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)] = first[flags][at] if flags else 0
        return out

    def back(self, numbers: np.ndarray) -> np.ndarray:
        """Bins of every feature from their numbers."""
        out = np.zeros((len(numbers), len(self.borders) + 1), np.uint8)
        for column in numbers.T:
            out[np.arange(len(numbers)), self.feature[column]] = self.upper[column]
        return out


# ---- splits ---------------------------------------------------------------------------------

@dataclass
class Growth:
    """How trees grow. ``classes`` is 0 for regression; ``features`` are drawn for every split."""

    trees: int
    depth: int
    min_leaf: int
    min_gain: float
    features: int
    bootstrap: bool
    classes: int
    inner_values: bool
    seed: int

    @property
    def value_type(self) -> type:
        """Of stored values. A forest has many, and their mean needs no more than single precision."""
        return np.float64 if self.trees == 1 else np.float32


def targets(label: np.ndarray, weight: np.ndarray, classes: int) -> list[np.ndarray]:
    """Weights, and what they multiply: the label, or an indicator for each class."""
    return [weight, *([weight * (label == k) for k in range(classes)] if classes else [weight * label])]


def histograms(numbers: np.ndarray, node: np.ndarray, nodes: int, size: int, sums: Sequence[np.ndarray]) -> np.ndarray:
    """Sums for each node and bin number; the unused last number gets the sums of the whole node."""
    out = np.zeros((len(sums), nodes * size))
    base = node.astype(np.int64) * size
    for column in numbers.T:
        at = base + column
        for k, s in enumerate(sums):
            out[k] += np.bincount(at, s, nodes * size)
    out = out.reshape(len(sums), nodes, size)
    for k, s in enumerate(sums):
        out[k, :, -1] = np.bincount(node, s, nodes)
    return out


def squares(sums: np.ndarray) -> np.ndarray:
    """Squared sums over their weights, added up."""
    out = np.square(sums[1])
    for s in sums[2:]:
        out += s * s
    out /= sums[0]
    return out


def best_splits(hist: np.ndarray, bins: Bins, how: Growth, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The bin number to split each node at, or -1, and how much that lowers the squared error (for
    classes, the Gini impurity times the rows)."""
    whole = hist[:, :, -1:]
    left = whole - hist  # right for features with two bins
    for first, end in bins.wide:
        np.cumsum(hist[:, :, first:end], axis=2, out=left[:, :, first:end])
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        before = squares(whole)
        gain = squares(left)
        gain += squares(right)
        gain -= before
    allowed = bins.usable & (left[0] >= how.min_leaf) & (right[0] >= how.min_leaf)
    width = len(bins.borders)
    if how.features < width:
        drawn = rng.random((hist.shape[1], width)).argsort(1).argsort(1) < how.features
        allowed &= np.c_[drawn, np.zeros(len(drawn), bool)][:, bins.feature]
    gain = np.where(allowed, gain, -np.inf)
    best = gain.argmax(1)
    gain = gain[np.arange(len(best)), best]
    # Less than rounding can make of no gain at all doesn't count.
    fine = (gain > 1e-11 * before[:, 0]) & (gain >= how.min_gain * whole[0, :, 0]) & (gain > 0)
    return np.where(fine, best, -1), np.where(fine, gain, 0.0)


def grow_branch(numbers: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int, bins: Bins, how: Growth, rng: np.random.Generator) -> tuple[bytes, np.ndarray]:
    """All nodes below and including one node that has these rows, and each feature's total gain."""
    sums, dense = targets(label, weight.astype(float), how.classes), bins.back(numbers)
    node, nodes, levels, gains = np.zeros(len(label), np.int64), 1, [], np.zeros(len(bins.borders) + 1)
    at_once = max(1, HISTOGRAM_CELLS // (bins.size * len(sums)))
    while nodes:
        totals = np.stack([np.bincount(node, s, nodes) for s in sums])
        split, gain = np.full(nodes, -1), np.zeros(nodes)
        if depth > 0:
            for low in range(0, nodes, at_once):
                part = slice(None) if nodes <= at_once else np.flatnonzero((node >= low) & (node < low + at_once))
                count = min(at_once, nodes - low)
                found = histograms(numbers[part], node[part] - low, count, bins.size, [s[part] for s in sums])
                split[low : low + count], gain[low : low + count] = best_splits(found, bins, how, rng)
        inner = split >= 0
        gains += np.bincount(bins.feature[split[inner]], gain[inner], len(gains))
        levels.append((np.where(inner, bins.feature[split], LEAF), np.where(inner, bins.cut[split], 0), (totals[1:] / totals[0]).T))
        keep = np.flatnonzero(inner[node])
        at = split[node[keep]]
        right = dense[keep, bins.feature[at]] > bins.cut[at]
        node = 2 * (np.cumsum(inner) - 1)[node[keep]] + right
        numbers, dense, sums = numbers[keep], dense[keep], [s[keep] for s in sums]
        nodes, depth = 2 * int(inner.sum()), depth - 1
    return packed(*(np.concatenate(parts) for parts in zip(*levels)), how), gains[:-1]


# ---- stored nodes ---------------------------------------------------------------------------

def packed(feature: np.ndarray, cut: np.ndarray, value: np.ndarray, how: Growth) -> bytes:
    inner = feature != LEAF
    kept = value if how.inner_values else value[~inner]
    return zlib.compress(np.int64(len(feature)).tobytes() + feature.astype(np.uint16).tobytes() + cut[inner].astype(np.uint8).tobytes()
                         + kept.astype(how.value_type).tobytes(), 1)


@dataclass
class Top:
    """The part of a tree above its branches. A node without children is the root of the branch that
    has its number."""

    feature: list[int]
    cut: list[int]
    left: list[int]
    value: list[list[float]]

    def route(self, bins: np.ndarray) -> np.ndarray:
        """The top's last node for each row."""
        feature, cut, left = (np.array(v) for v in (self.feature, self.cut, self.left))
        node = np.zeros(len(bins), np.int64)
        moving = np.arange(len(bins)) if left[0] else np.zeros(0, np.int64)
        while len(moving):
            at = node[moving]
            at = left[at] + (bins[moving, feature[at]] > cut[at])
            node[moving] = at
            moving = moving[left[at] > 0]
        return node


@dataclass
class Tree:
    """Nodes of a whole tree. ``left`` is the first of two children; a leaf is its own child."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, bins: np.ndarray, depths: Sequence[int] = (LEAF,)) -> list[np.ndarray]:
        """Each row's value in this tree, cut off at each of the ascending ``depths``."""
        node, moving, depth, out = np.zeros(len(bins), np.int64), np.arange(len(bins)), 0, []
        for wanted in depths:
            while depth < wanted and len(moving):
                at = node[moving]
                child = self.left[at] + (bins[moving, self.feature[at]] > self.cut[at])
                node[moving] = child
                moving, depth = moving[child != at], depth + 1
            out.append(self.value[node])
        return out


def unpacked(top: Top, branches: dict[int, bytes], how: Growth) -> Tree:
    start, width = len(top.left), max(how.classes, 1)
    parts = [(np.array(top.feature), np.array(top.cut, np.uint8), np.array(top.left), np.array(top.value, how.value_type))]
    roots = []
    for data in map(zlib.decompress, branches.values()):
        n = int(np.frombuffer(data, np.int64, 1)[0])
        feature = np.frombuffer(data, np.uint16, n, 8)
        inner = feature != LEAF
        splits = int(inner.sum())
        cut, value, left = np.full(n, 255, np.uint8), np.zeros((n, width), how.value_type), np.arange(start, start + n)
        cut[inner] = np.frombuffer(data, np.uint8, splits, 8 + 2 * n)
        value[slice(None) if how.inner_values else ~inner] = np.frombuffer(data[8 + 2 * n + splits :], how.value_type).reshape(-1, width)
        left[inner] = start + 1 + 2 * np.arange(splits)
        parts.append((np.where(inner, feature, 0), cut, left, value))
        roots.append(start)
        start += n
    tree = Tree(*(np.concatenate(p) for p in zip(*parts)))
    nodes = np.array(list(branches))
    for values in (tree.feature, tree.cut, tree.value):
        values[nodes] = values[roots]
    tree.left[nodes] = np.where(tree.left[roots] == roots, nodes, tree.left[roots])
    return tree


# ---- fitting --------------------------------------------------------------------------------

def pack_blocks(rows: DataFrame, bins: Bins) -> DataFrame:
    """Bin numbers and labels of ``rows`` (x, label) in blocks with an id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, held in enumerate(gathered(batches)):
            numbers = bins.numbers(np.concatenate([bins.of(matrix(b.column("x"), len(bins.borders))) for b in held]))
            label = np.concatenate([b.column("label").to_numpy(zero_copy_only=False) for b in held])
            block = (TaskContext.get().partitionId() << 32) + i
            yield pa.RecordBatch.from_pydict({"block": [block], "x": [numbers.tobytes()], "label": [label.tobytes()]})

    return rows.mapInArrow(pack, "block long, x binary, label binary")


def from_block(x: bytes, label: bytes, bins: Bins) -> tuple[np.ndarray, np.ndarray]:
    y = np.frombuffer(label)
    return np.frombuffer(x, np.min_scalar_type(bins.none)).reshape(len(y), -1), y


def bootstrap_weights(how: Growth, block: int, tree: int, rows: int) -> np.ndarray:
    """How often each row of a block is in the tree's sample."""
    if not how.bootstrap:
        return np.ones(rows, np.uint8)
    return np.random.default_rng([how.seed, block, tree]).poisson(1.0, rows).astype(np.uint8)


def grow_tops(blocks: DataFrame, bins: Bins, how: Growth, rows: int) -> tuple[list[Top], dict[tuple[int, int], bytes], np.ndarray, dict[tuple[int, int], int]]:
    """Split nodes with more than ``BRANCH_ROWS`` rows level by level. Returns the tops, the branches
    that are already complete, gains for each tree and feature, and the depth left to the others."""
    nothing = [0.0] * max(how.classes, 1)
    tops = [Top([0], [0], [0], [nothing]) for _ in range(how.trees)]
    done: dict[tuple[int, int], bytes] = {}
    gains = np.zeros((how.trees, len(bins.borders) + 1))
    left = {(t, 0): how.depth for t in range(how.trees)}
    large = {t: [0] for t in range(how.trees)} if rows > BRANCH_ROWS else {}
    level = 0
    while large:
        state = blocks.sparkSession.sparkContext.broadcast(([t.__dict__ for t in tops], large))

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tops, large = [Top(**t) for t in state.value[0]], state.value[1]
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, x, label in zip(batch["block"], batch["x"], batch["label"]):
                    numbers, y = from_block(x, label, bins)
                    dense = bins.back(numbers)
                    for tree, nodes in large.items():
                        weight = bootstrap_weights(how, block, tree, len(y))
                        place = np.full(len(tops[tree].left), -1)
                        place[nodes] = np.arange(len(nodes))
                        at = place[tops[tree].route(dense)]
                        use = np.flatnonzero((at >= 0) & (weight > 0))
                        found = histograms(numbers[use], at[use], len(nodes), bins.size, targets(y[use], weight[use].astype(float), how.classes))
                        total[tree] = total[tree] + found if tree in total else found
            yield pd.DataFrame({"tree": list(total), "sums": [v.tobytes() for v in total.values()]})

        def choose(pdf: pd.DataFrame) -> pd.DataFrame:
            tree = int(pdf["tree"].iloc[0])
            hist = sum(np.frombuffer(s) for s in pdf["sums"]).reshape(-1, len(large[tree]), bins.size)
            split, gain = best_splits(hist, bins, how, np.random.default_rng([how.seed, tree, level]))
            used = hist[0][np.arange(len(split)), split]
            weight = np.where(bins.flag[split], hist[0, :, -1] - used, [hist[0, i, bins.start[s] : s + 1].sum() for i, s in enumerate(split)])
            values = (hist[1:, :, -1] / hist[0, :, -1]).T
            return pd.DataFrame({"tree": tree, "node": large[tree], "split": split, "gain": gain, "rows": hist[0, :, -1], "below": weight, "value": values.tolist()})

        sums = blocks.mapInPandas(add, "tree int, sums binary")
        found = sums.groupBy("tree").applyInPandas(choose, "tree int, node int, split int, gain double, rows double, below double, value array<double>")
        following: dict[int, list[int]] = {}
        for r in found.orderBy("tree", "node").collect():
            tree, node, split = r["tree"], r["node"], r["split"]
            top, depth = tops[tree], left.pop((tree, node))
            if split < 0 or depth == 0:
                done[tree, node] = packed(np.array([LEAF]), np.zeros(1), np.array([r["value"]]), how)
                continue
            gains[tree, bins.feature[split]] += r["gain"]
            top.feature[node], top.cut[node], top.left[node] = int(bins.feature[split]), int(bins.cut[split]), len(top.left)
            top.value[node] = list(r["value"])
            for share in (r["below"], r["rows"] - r["below"]):
                child = len(top.left)
                for values, v in ((top.feature, 0), (top.cut, 0), (top.left, 0), (top.value, nothing)):
                    values.append(v)
                left[tree, child] = depth - 1
                if share > BRANCH_ROWS:
                    following.setdefault(tree, []).append(child)
        large, level = following, level + 1
        state.unpersist()
    return tops, done, gains, left


def fit_trees(train: DataFrame, how: Growth, width: int, max_bins: int, label: str, output: str) -> TreesModel:
    spark = train.sparkSession
    rows = train.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("label"))
    spread = rows.agg(F.count("label").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).first()
    bins = Bins(find_bins(rows, width, max(2, min(max_bins, spread["n"]))))
    blocks = pack_blocks(rows, bins).persist()
    tops, done, gains, left = grow_tops(blocks, bins, how, spread["n"])
    shared = spark.sparkContext.broadcast(([t.__dict__ for t in tops], left))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tops, left = [Top(**t) for t in shared.value[0]], shared.value[1]
        for batch in batches:
            for block, x, y in zip(batch["block"], batch["x"], batch["label"]):
                numbers, y = from_block(x, y, bins)
                dense = bins.back(numbers)
                for tree, top in enumerate(tops):
                    weight = bootstrap_weights(how, block, tree, len(y))
                    node, use = top.route(dense), np.flatnonzero(weight)
                    use = use[np.argsort(node[use], kind="stable")]
                    own, first = np.unique(node[use], return_index=True)
                    pieces = [(n, i) for n, i in zip(own.tolist(), np.split(use, first[1:])) if (tree, n) in left]
                    if pieces:
                        yield pd.DataFrame({"tree": tree, "branch": [n for n, _ in pieces], "block": block, "x": [numbers[i].tobytes() for _, i in pieces],
                                            "label": [y[i].tobytes() for _, i in pieces], "weight": [weight[i].tobytes() for _, i in pieces]})

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree, branch = int(pdf["tree"].iloc[0]), int(pdf["branch"].iloc[0])
        pdf = pdf.sort_values("block")
        parts = [from_block(x, y, bins) for x, y in zip(pdf["x"], pdf["label"])]
        numbers = np.full((sum(len(y) for _, y in parts), max(x.shape[1] for x, _ in parts)), bins.none, parts[0][0].dtype)
        start = 0
        for x, _ in parts:
            numbers[start : start + len(x), : x.shape[1]] = x
            start += len(x)
        weight = np.frombuffer(b"".join(pdf["weight"]), np.uint8)
        rng = np.random.default_rng([how.seed, tree, branch, 1])
        nodes, gain = grow_branch(numbers, np.concatenate([y for _, y in parts]), weight, shared.value[1][tree, branch], bins, how, rng)
        return pd.DataFrame({"tree": [tree], "branch": [branch], "nodes": [nodes], "gains": [gain.tolist()]})

    schema = "tree int, branch int, nodes binary, gains array<double>"
    pieces = blocks.mapInPandas(send, "tree int, branch int, block long, x binary, label binary, weight binary")
    tasks = min(len(left), 4 * spark.sparkContext.defaultParallelism) or 1
    grown = pieces.repartition(tasks, "tree", "branch").groupBy("tree", "branch").applyInPandas(grow, schema)
    if done:
        grown = grown.unionByName(spark.createDataFrame([(t, n, bytearray(v), []) for (t, n), v in done.items()], schema))
    path = scratch_path(spark, "trees")
    grown.write.parquet(path)
    blocks.unpersist()
    for r in spark.read.parquet(path).select("tree", F.posexplode("gains").alias("f", "gain")).groupBy("tree", "f").agg(F.sum("gain").alias("gain")).collect():
        gains[r["tree"], r["f"]] += r["gain"]
    gains = gains[:, :width]
    total = gains.sum(1, keepdims=True)
    shares = np.divide(gains, total, out=np.zeros_like(gains), where=total > 0).sum(0)
    state = {"borders": [b.tolist() for b in bins.borders], "how": how.__dict__, "tops": [t.__dict__ for t in tops],
             "importances": (shares / (shares.sum() or 1.0)).tolist(), "range": [spread["low"], spread["high"]]}
    return TreesModel(path, state, output)


# ---- the fitted model -----------------------------------------------------------------------

class TreesModel(Transformer, MLWritable, MLReadable):
    """Fitted trees: ``path`` holds the branches, ``state`` everything else. Adds the mean of the
    trees as ``output``: a number, or for classes a vector with the share of each."""

    def __init__(self, path: str, state: dict, output: str = "prediction"):
        super().__init__()
        self.path, self.state, self.output = path, state, output
        self.how = Growth(**state["how"])
        self._shared = None

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.state["importances"])

    def shared_trees(self, spark: SparkSession):
        """Broadcast (top, packed branches) of each tree. One whose sample was empty is left out."""
        if self._shared is None:
            found: list[dict[int, bytes]] = [{} for _ in self.state["tops"]]
            for r in spark.read.parquet(self.path).select("tree", "branch", "nodes").collect():
                found[r["tree"]][r["branch"]] = bytes(r["nodes"])
            self._shared = spark.sparkContext.broadcast([(t, b) for t, b in zip(self.state["tops"], found) if b])
        return self._shared

    def _transform(self, df: DataFrame) -> DataFrame:
        shared, how, bins, (low, high) = self.shared_trees(df.sparkSession), self.how, Bins(self.state["borders"]), self.state["range"]

        def scores(batches: list[pa.Array]) -> Iterator[pa.Array]:
            x = np.concatenate([bins.of(matrix(b, len(bins.borders))) for b in batches])
            total = np.zeros((len(x), max(how.classes, 1)))
            for top, branches in shared.value:
                total += unpacked(Top(**top), branches, how).predict(x)[0]
            total /= len(shared.value)
            # Stored values are rounded, which must not take them out of the range of the labels.
            result = total if how.classes else np.clip(total[:, 0], low, high)
            for part in np.split(result, np.cumsum([len(b) for b in batches])[:-1]):
                yield pa.array(part.tolist() if how.classes else part, pa.list_(pa.float64()) if how.classes else pa.float64())

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for held in gathered(batches):
                yield from scores(held)

        found = F.arrow_udf(predict, "array<double>" if how.classes else "double")(vector_to_array("features"))
        return df.withColumn(self.output, array_to_vector(found) if how.classes else found)

    def write(self) -> MLWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreesReader()


class _TreesWriter(MLWriter):
    def __init__(self, model: TreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        DefaultParamsWriter.saveMetadata(self.model, path, spark)
        spark.read.parquet(self.model.path).write.parquet(f"{path}/branches")
        state = json.dumps({"state": self.model.state, "output": self.model.output})
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.parquet(f"{path}/state")


class _TreesReader(MLReader):
    def load(self, path: str) -> TreesModel:
        DefaultParamsReader.loadMetadata(path, self.sparkSession)
        saved = json.loads(self.sparkSession.read.parquet(f"{path}/state").first()["state"])
        return TreesModel(f"{path}/branches", saved["state"], saved["output"])


@dataclass
class Trees:
    """Settings of trees to be fitted. ``max_features`` is all, sqrt or log2; ``classes`` is 0 for
    regression. ``inner_values`` keeps the values of nodes that split, to score shallower trees."""

    n_estimators: int = 100
    max_depth: int = 30
    min_samples_leaf: int = 1
    min_info_gain: float = 0.0
    max_features: str = "all"
    max_bins: int = 32
    bootstrap: bool = True
    classes: int = 0
    inner_values: bool = False
    seed: int = 42

    def fit(self, train: DataFrame, label: str = "label", output: str = "prediction") -> TreesModel:
        """Trees on the ``features`` vector that predict ``label``."""
        width = len(train.select("features").first()["features"])
        features = {"all": width, "sqrt": math.ceil(math.sqrt(width)), "log2": max(1, math.ceil(math.log2(width)))}[self.max_features]
        how = Growth(self.n_estimators, self.max_depth, self.min_samples_leaf, self.min_info_gain, features, self.bootstrap, self.classes, self.inner_values, self.seed)
        return fit_trees(train, how, width, self.max_bins, label, output)
