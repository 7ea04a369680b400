"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are laid on a grid over their leading principal dimensions, as wide as the largest
distance two linked vectors can have, and sorted by grid cell. Intervals of that order are
joined recursively: two intervals whose boxes lie further apart than that distance are skipped,
others are halved until small, then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.components import connected_components
from tablelab.llm.groups import sorted_groups
from tablelab.llm.scratch import Scratch

SIMILARITY = 0.98
GRID_DIMENSIONS = 4
BLOCK_ROWS = 1024
LEAF_ROWS = 128
BASIS_SAMPLE = 5_000


def _unit(rows: list[list[float]]) -> np.ndarray:
    x = np.array(rows, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_directions(groups: list[np.ndarray], count: int = GRID_DIMENSIONS) -> np.ndarray:
    """The directions in which vectors of one group spread most. Any orthonormal directions give
    right results; these let the most blocks be skipped."""
    centred = np.concatenate([g - g.mean(0) for g in groups])
    _, directions = np.linalg.eigh(centred.T @ centred)
    return directions[:, ::-1][:, :count]


def _blocks(batches: Iterator[pa.RecordBatch], bases: dict[int, np.ndarray], width: float) -> Iterator[pa.RecordBatch]:
    """Number the blocks of sorted vectors; a block holds one label and one vector length."""
    part, number, held, last = TaskContext.get().partitionId(), 0, 0, None
    for batch in batches:
        keys = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
        blocks = []
        for key in keys:
            if key != last or held == BLOCK_ROWS:
                number, held, last = number + 1, 0, key
            held += 1
            blocks.append(part << 32 | number)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], names=[*batch.schema.names, "block"])


def _projected(batches: Iterator[pa.RecordBatch], bases: dict[int, np.ndarray], width: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, sizes = batch.column(3).to_pylist(), batch.column(2).to_numpy()
        place = np.zeros((batch.num_rows, GRID_DIMENSIONS))
        for size in np.unique(sizes):
            if size in bases:
                at = np.flatnonzero(sizes == size)
                found = _unit([vectors[i] for i in at]) @ bases[size]
                place[at, : found.shape[1]] = found
        cells = np.floor(place / width).astype(np.int32)
        extra = [pa.array(list(place), pa.list_(pa.float64())), pa.array(list(cells), pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "place", "cell"])


def _compare(unit: np.ndarray, place: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float, width: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs between the intervals ``a`` and ``b`` of row numbers, or inside one."""
    pa_, pb = place[a], place[b]
    if (np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)) > width).any():
        return
    if max(len(a), len(b)) > LEAF_ROWS:
        halves = [x if len(x) <= LEAF_ROWS else None for x in (a, b)]
        left = [a] if halves[0] is not None else np.array_split(a, 2)
        right = [b] if halves[1] is not None else np.array_split(b, 2)
        same = a is b
        if same:
            right = left
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                if not same or i <= j:
                    yield from _compare(unit, place, x, y, similarity, width)
        return
    i, j = np.nonzero(unit[a] @ unit[b].T >= similarity)
    i, j = a[i], b[j]
    ahead = i < j if a is b else np.ones(len(i), bool)
    yield i[ahead], j[ahead]


def _roots(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row number linked to each, directly or through others."""
    root = np.arange(count)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _join(batches: Iterator[pa.RecordBatch], similarity: float, width: float) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["left", "right"]):
        group = group.sort_by("vec_id")
        ids, copies, block = (group[c].to_numpy() for c in ("vec_id", "copies", "block"))
        unit, place = _unit(group["embedding"].to_pylist()), np.array(group["place"].to_pylist())
        # grid order inside each block, so that halves are compact
        order = np.lexsort(np.array(group["cell"].to_pylist()).T[::-1])
        left, right = group["left"][0].as_py(), group["right"][0].as_py()
        a = order[block[order] == left]
        b = a if left == right else order[block[order] == right]
        pairs = list(_compare(unit, place, a, b, similarity, width))
        i, j = (np.concatenate([p[k] for p in pairs]) if pairs else np.empty(0, np.int64) for k in (0, 1))
        links = np.bincount(i, weights=copies[j], minlength=len(ids)) + np.bincount(j, weights=copies[i], minlength=len(ids))
        hit = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit].astype(np.int64)), pa.array(ids[_roots(len(ids), i, j)][hit])], names=["vec_id", "links", "root"])


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    ``vectors`` has a unique long ``vec_id``, ``embedding`` (an array of numbers) and an integer
    ``label``. Returns (vec_id, n_links, component_id, kept): how many others a vector is linked
    to, the smallest id reachable through links, and whether that is its own. A null label, and
    a vector that is null, zero, of another length, or has null or non-finite components, links
    with nothing. Equal vectors are compared once, however many there are.
    """
    store = Scratch(vectors)
    width = float(np.sqrt(2 - 2 * similarity)) + 1e-9
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
    source = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("embedding"))
    marked = source.withColumn("valid", F.coalesce(F.expr(f"label IS NOT NULL AND {finite}"), F.lit(False)))
    keys = [F.xxhash64("label", "embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding", "label").alias("key_b")]
    keyed = marked.select("vec_id", "valid", "label", F.size("embedding").alias("size"), "embedding", *keys)
    classes = store.save(
        keyed.where("valid").groupBy("key_a", "key_b").agg(F.min_by(F.struct("label", "size", "embedding"), "vec_id").alias("v"), F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors"
    )
    reps = classes.select(F.col("rep").alias("vec_id"), "v.label", "v.size", "v.embedding", "copies")
    sampled: dict[int, dict[int, list]] = {}
    for r in reps.select("label", "size", "embedding").orderBy(F.xxhash64("vec_id")).limit(BASIS_SAMPLE).collect():
        sampled.setdefault(r["size"], {}).setdefault(r["label"], []).append(r["embedding"])
    bases = {size: principal_directions([_unit(g) for g in groups.values()]) for size, groups in sampled.items()}

    columns = "vec_id long, label int, size int, embedding array<double>, copies long, place array<double>, cell array<int>"
    gridded = reps.mapInArrow(lambda b: _projected(b, bases, width), columns)
    order = ["label", "size", "cell", "vec_id"]
    blocks = store.save(gridded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _blocks(b, bases, width), columns + ", block long"), "blocks")

    bounds = [f(F.col("place")[d]).alias(f"{n}{d}") for d in range(GRID_DIMENSIONS) for n, f in (("low", F.min), ("high", F.max))]
    boxes = blocks.groupBy("block", "label", "size").agg(*bounds)
    cells = f"sequence(cast(floor(low0 / {width}) AS int), cast(floor(high0 / {width}) AS int) + %d)"
    near = " AND ".join(f"a.low{d} <= b.high{d} + {width} AND b.low{d} <= a.high{d} + {width}" for d in range(GRID_DIMENSIONS))
    a = boxes.withColumn("column", F.explode(F.expr(cells % 1))).alias("a")
    b = boxes.withColumn("column", F.explode(F.expr(cells % 1))).alias("b")
    pairs = a.join(b, ["label", "size", "column"]).where(f"a.block <= b.block AND {near}").select(F.col("a.block").alias("left"), F.col("b.block").alias("right")).distinct()
    pairs = store.save(pairs, "pairs")
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    together = blocks.join(sides, "block").repartition("left", "right").sortWithinPartitions("left", "right")
    found = store.save(together.mapInArrow(lambda b: _join(b, similarity, width), "vec_id long, links long, root long"), "linked")

    groups = connected_components(found.where("root < vec_id").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    per_rep = (
        classes.select("key_a", "key_b", "rep", "copies")
        .join(found.groupBy(F.col("vec_id").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component"))
    )
    valid = keyed.select("vec_id", *(F.when(F.col("valid"), F.col(k)).alias(k) for k in ("key_a", "key_b")))
    return (
        valid.join(per_rep, ["key_a", "key_b"], "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
