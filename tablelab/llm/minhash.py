"""Near-duplicate documents by HyperMinHash sketches.

Every document is reduced to registers that keep, per bucket, the leading zeros and the first
bits after them of the smallest shingle hash. Bands of registers propose groups of similar
documents. Inside a group the registers estimate each pair's Jaccard similarity, corrected for
registers that agree by accident, and pairs that come near the threshold are confirmed on
their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.components import connected_components
from tablelab.llm.groups import slices, sorted_groups
from tablelab.llm.scratch import Scratch
from tablelab.llm.words import TextBatch, chunks, mix

SIMILARITY = 0.8
SHINGLE_WORDS = 5

# Four hash functions of 64 buckets each; bands of six registers. Two sets with a similarity of
# 0.8 share none of the 42 bands about once in 300,000 pairs.
HASHES, BUCKETS, BAND = 4, 64, 6
REGISTERS = HASHES * BUCKETS
BANDS = REGISTERS // BAND
_VALUE_BITS, _MANTISSA_BITS = 58, 10

# Documents of one group that are compared with each other in one task: about this many
# shingles, where a document counts for at least 1,000. Larger groups are split into blocks.
BLOCK_SHINGLES = 1_000_000
_LEAST_WEIGHT = 1_000

_RANDOM = np.random.default_rng(58)
_SEED = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64)
_BAND_KEY = _RANDOM.integers(1, 2**63, (BANDS, BAND), dtype=np.uint64) | np.uint64(1)
_REFILL = np.stack([_RANDOM.permutation(BUCKETS) for _ in range(BUCKETS)])


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set. An empty bucket borrows from another one, in an order fixed
    per bucket, so registers of two sets agree about as often as their Jaccard similarity."""
    count = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets) if count else np.empty(0, np.uint64)
    doc = np.repeat(np.arange(count), size)
    unset = np.uint64(2**64 - 1)
    low = np.full((HASHES, count, BUCKETS), unset)
    for h in range(HASHES):
        hashed = mix(flat ^ _SEED[h])
        slot = doc * BUCKETS + (hashed >> np.uint64(_VALUE_BITS)).astype(np.int64)
        np.minimum.at(low[h].reshape(-1), slot, hashed & np.uint64(2**_VALUE_BITS - 1))
    low = low.transpose(1, 0, 2)
    holes = (low == unset) & (size > 0)[:, None, None]
    at_doc, at_hash, at_bucket = np.nonzero(holes)
    for part in np.array_split(np.arange(len(at_doc)), len(at_doc) // 100_000 + 1):
        d, h, order = at_doc[part], at_hash[part], _REFILL[at_bucket[part]]
        filled = ~holes[d[:, None], h[:, None], order]
        low[d, h, at_bucket[part]] = low[d, h, order[np.arange(len(part)), filled.argmax(1)]]
    mantissa, exponent = np.frexp(low.astype(np.float64))
    zeros = np.clip(_VALUE_BITS - exponent, 0, _VALUE_BITS)
    bits = np.clip((mantissa * 2 - 1) * 2**_MANTISSA_BITS, 0, 2**_MANTISSA_BITS - 1)
    out = (zeros.astype(np.uint32) << _MANTISSA_BITS | bits.astype(np.uint32)).astype(np.uint16)
    return out.transpose(0, 2, 1).reshape(count, REGISTERS)


def band_keys(regs: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and row; equal bands have equal keys."""
    bands = regs[:, : BANDS * BAND].reshape(-1, BANDS, BAND).astype(np.uint64)
    return mix((bands * _BAND_KEY).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimated_jaccard(regs: np.ndarray, sizes: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Share of equal registers, less those expected to be equal by accident at these sizes."""
    edge = 2.0 ** -np.arange(_VALUE_BITS + 1)

    def zeros_share(n: np.ndarray) -> np.ndarray:
        above = (1 - edge) ** np.maximum(n / BUCKETS, 1)[..., None]
        return np.diff(above, axis=-1)

    accident = (zeros_share(sizes) * zeros_share(np.array(size))).sum(-1) / 2**_MANTISSA_BITS
    same = (regs == other).mean(1)
    return (same - accident) / (1 - accident)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for part in chunks(texts):
            sets = TextBatch(texts[part], lower=True).shingle_sets(words)
            keys = band_keys(registers(sets))
            # the order-free digest of a set: two sums of differently mixed hashes
            digest = [np.array([mix(s).sum(dtype=np.uint64), mix(s ^ _SEED[0]).sum(dtype=np.uint64)], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(part.start, part.stop - part.start),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digest, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.reshape(-1)),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )


def _linked(sets: list[np.ndarray], regs: np.ndarray, known: np.ndarray, threshold: float) -> np.ndarray:
    """For each set the index of the first member of its component, where sets with a Jaccard
    similarity of at least ``threshold`` are linked, and so are those with the same ``known``
    number. Walks each component and compares a reached set only with those not reached yet."""
    size = np.array([len(s) for s in sets], np.int64)
    distinct, code = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.cumsum(size) - size
    marked = np.zeros(len(distinct), bool)
    percent = round(threshold * 100)
    root = np.full(len(sets), -1)
    rest = np.arange(len(sets))
    while len(rest):
        queue, first = [rest[0]], rest[0]
        root[first], rest = first, rest[1:]
        while queue and len(rest):
            x = queue.pop()
            mates = rest[known[rest] == known[x]]
            root[mates] = first
            queue.extend(mates)
            rest = rest[root[rest] < 0]
            near = rest[(size[rest] * 100 >= percent * size[x]) & (size[x] * 100 >= percent * size[rest])]
            if size[x] >= REGISTERS and len(near):
                margin = 5 * np.sqrt(threshold * (1 - threshold) / REGISTERS)
                near = near[(size[near] < REGISTERS) | (estimated_jaccard(regs[near], size[near], regs[x], size[x]) >= threshold - margin)]
            if not len(near):
                continue
            own = code[begin[x] : begin[x] + size[x]]
            marked[own] = True
            total = np.cumsum(size[near]) - size[near]
            inside = np.arange(size[near].sum()) - np.repeat(total - begin[near], size[near])
            common = np.add.reduceat(marked[code[inside]].astype(np.int64), total)
            marked[own] = False
            hit = near[common * 100 >= percent * (size[x] + size[near] - common)]
            root[hit] = first
            queue.extend(hit)
            rest = rest[root[rest] < 0]
    return root


def _confirm(batches: Iterator[pa.RecordBatch], words: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["cluster", "left", "right"]):
        group = group.sort_by("doc_id")
        ids, known, texts = group["doc_id"].to_numpy(), group["known"].to_numpy(), group["text"].to_pylist()
        parts = [TextBatch(texts[part], lower=True).shingle_sets(words) for part in chunks(texts)]
        # counted anew: registers are quicker to make than to store and shuffle for every document
        sets, regs = [s for part in parts for s in part], np.concatenate([registers(part) for part in parts])
        root = ids[_linked(sets, regs, known, threshold)]
        linked = root != ids
        whole = group["blocks"][0].as_py() == 1
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked]), pa.array(np.full(linked.sum(), whole))], names=["a", "b", "whole"])


_WEIGHT = f"sum(greatest(n_shingles, {_LEAST_WEIGHT}))"


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES).cast("int")


def _dealt(members: DataFrame, turn: int) -> DataFrame:
    """Deal the members of each cluster into blocks, in another way each turn."""
    blocks = members.groupBy("cluster").agg(_blocks(F.expr(_WEIGHT)).alias("blocks"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(turn)), "blocks").cast("int")
    return members.join(blocks, "cluster").withColumn("left", place).withColumn("right", place).withColumn("known", F.col("doc_id"))


def _link_blocks(large: DataFrame, links: DataFrame, compare: Callable[[DataFrame], DataFrame], store: Scratch) -> DataFrame:
    """Components of clusters that take several blocks, given the ``links`` inside each block.

    The first documents of what was linked are dealt into new blocks and compared again, as long
    as that at least halves them. By then one component has most of a group of near copies.
    Whatever is still outside the largest component of its cluster is compared with all blocks,
    so no link is lost, and members of the largest one are not compared with each other.
    """
    heads, new, count = large, links, large.count()
    while True:
        heads = store.save(heads.join(new.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"), "heads")
        before, count = count, heads.count()
        if count * 2 > before:
            break
        new = compare(_dealt(heads, count)).select("a", "b")
        links = links.union(new)

    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    members = large.join(found, "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")).drop("component")
    sizes = members.groupBy("cluster", "known").agg(F.expr(_WEIGHT).alias("weight"))
    outline = (
        sizes.groupBy("cluster")
        .agg(F.max(F.struct("weight", "known")).alias("top"), F.sum("weight").alias("weight"))
        .select("cluster", F.col("top.known").alias("largest"), _blocks(F.col("weight") - F.col("top.weight")).alias("outer"), _blocks(F.col("top.weight")).alias("inner"))
        .where("outer > 0")
    )
    place = "pmod(xxhash64(doc_id), if(known = largest, inner, outer)) + if(known = largest, outer, 0)"
    placed = (
        members.join(outline, "cluster")
        .withColumn("block", F.expr(place).cast("int"))
        .withColumn("other", F.explode(F.expr("filter(sequence(0, if(known = largest, outer, outer + inner) - 1), i -> i <> block)")))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other"), "blocks": F.col("outer") + F.col("inner")})
    )
    return connected_components(links.union(compare(placed).select("a", "b")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least
    ``similarity``, directly or through others.

    ``docs`` needs a unique long ``doc_id`` and ``text``. Returns (doc_id, n_shingles,
    component_id, kept): the size of the shingle set, the smallest doc_id of the group, and
    whether the document is that one. ASCII capitals are lower-cased first. A text with fewer
    words than a shingle has its whole word sequence as one shingle; null texts and texts
    without words have none and are alone. A table without rows gives none.

    Documents with equal sets are represented by their smallest id from the start, so thousands
    of copies cost as much as one.
    """
    store = Scratch(docs)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = source.mapInArrow(lambda b: _signatures(b, shingle_words), "doc_id long, n_shingles long, digest binary, bands array<long>")
    sketches = store.save(sketched, "sketches")
    classes = store.save(sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("rep")), "classes")
    reps = sketches.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")

    banded = reps.select("doc_id", F.explode("bands").alias("band")).repartition("band")
    shared = banded.select("doc_id", F.expr("min(doc_id) OVER (PARTITION BY band)").alias("first"))
    clusters = connected_components(shared.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))

    def compare(placed: DataFrame) -> DataFrame:
        texts = placed.select("doc_id", "known", "blocks", "cluster", "left", "right").join(source, "doc_id")
        together = texts.repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right")
        return store.save(together.mapInArrow(lambda b: _confirm(b, shingle_words, similarity), "a long, b long, whole boolean"), "confirmed")

    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(reps.select("doc_id", "n_shingles"), "doc_id")
    dealt = _dealt(members, 0)
    links = compare(dealt)
    joined = links.where("whole").select(F.col("a").alias("node"), F.col("b").alias("component"))
    large = store.save(dealt.where("blocks > 1").select(members.columns), "large")
    if not large.isEmpty():
        joined = joined.union(_link_blocks(large, links.where("NOT whole").select("a", "b"), compare, store))

    of_class = classes.join(joined, classes["rep"] == joined["node"], "left").select("digest", F.coalesce("component", "rep").alias("found"))
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(of_class, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the near copies: of each group the document with the smallest id stays.
    Documents with a null id stay, whatever their text."""
    copies = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words, similarity).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
