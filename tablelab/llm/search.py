"""Ranked word search over all documents with bit-sliced Bloom signatures.

Each document gets a Bloom filter of its terms and of how often they occur ("at least 2 times" is
an entry of its own). Documents of similar size form blocks, and a block stores its filters by
bit: one bitmap over its documents for every bit position. For a query term, the bitmaps of its
positions are combined, which tells for all documents of the block at once which may hold it.
Filters err on one side only, so weighted sums of these bitmaps are upper bounds of the scores. A
document is scored from its text, kept compressed beside the bitmaps, unless its bound shows that it
can't be among the best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.groups import slices
from tablelab.llm.running import running_start
from tablelab.llm.scratch import Scratch
from tablelab.llm.words import TextBatch, mix, utf8

RESULTS = 20
# Occurrence counts that have an entry of their own in a filter.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 16])
BITS_PER_ENTRY = 12
HASHES = 3
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 1 << 20
# Items are searched in groups of about this many terms, so that what every task holds is bounded.
TERMS_AT_ONCE = 200_000
# Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_INDEX = "doc_ids array<long>, sizes array<long>, texts array<binary>, width int, slices binary, held array<int>, held_by array<int>"


@dataclass(frozen=True)
class Items:
    """A bounded group of search items: sorted hashes of their terms, and for each item the
    places of its terms among them with how often it repeats each."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        batch = TextBatch(texts, lower=True, gaps=BETWEEN_TERMS)
        terms, place = np.unique(batch.word_hashes(), return_inverse=True)
        own = [np.unique(place[a:b], return_counts=True) for a, b in zip(batch.first[:-1], batch.first[1:])]
        return cls(ids, terms, [p for p, _ in own], [r for _, r in own])


@dataclass(frozen=True)
class Ranking:
    """Items with what their scores depend on: term weights and the size of the corpus."""

    items: Items
    weights: np.ndarray
    documents: int
    all_terms: int

    def share(self, count: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of a term of weight one add to the score of a document."""
        norm = 75 + 25 * sizes * self.documents // self.all_terms
        return 1_000_000_000 * count // (1000 * count + 12 * norm)

    def scores(self, shares: np.ndarray) -> Iterator[np.ndarray]:
        """For each item the weighted sum of its terms' rows of ``shares``."""
        for place, repeat in zip(self.items.places, self.items.repeats):
            yield (self.weights[place] * repeat) @ shares[place]


def _positions(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits of a filter that stand for "at least ``LEVELS[level]`` times this term"."""
    entry = mix(terms ^ mix(np.array([level + 1], np.uint64)))
    return np.stack([(mix(entry + np.uint64(k)) % np.uint64(width)).astype(np.int64) for k in range(HASHES)])


def _counted(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and (text, term, occurrences) for all its different terms."""
    batch = TextBatch(texts, lower=True, gaps=BETWEEN_TERMS)
    hashed, sizes = batch.word_hashes(), np.diff(batch.first)
    doc = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((hashed, doc))
    doc, hashed = doc[order], hashed[order]
    new = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (hashed[1:] != hashed[:-1]))[: len(doc)])
    return sizes, doc[new], hashed[new], np.diff(np.append(new, len(doc)))


def _indexed(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with their sliced filters, and in how many of a block's documents each
    of the given terms occurs."""
    for batch in slices(batches, BLOCK_DOCUMENTS):
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        length = np.array([len(t or "") for t in texts])
        order = np.argsort(length, kind="stable")
        # A block closes before its texts pass the limit or its longest is many times its shortest.
        begin = 0
        while begin < len(order):
            inside = (np.cumsum(length[order[begin:]]) <= BLOCK_BYTES) & (length[order[begin:]] <= 4 * length[order[begin]] + 1000)
            end = begin + max(1, int(inside.argmin()) if not inside.all() else len(inside))
            chosen, begin = order[begin:end], end
            sizes, doc, term, count = _counted([texts[i] for i in chosen])
            if not len(doc):
                continue
            entries = np.bincount(doc, weights=np.searchsorted(LEVELS, count, side="right"))
            width = BITS_PER_ENTRY * int(entries.max())
            bits = np.zeros((width, -(-len(chosen) // 8) * 8), bool)
            for level, least in enumerate(LEVELS):
                often = count >= least
                bits[_positions(term[often], level, width), doc[often]] = True
            place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            held, held_by = np.unique(place[terms[place] == term], return_counts=True)
            row = [[ids[i] for i in chosen]], [sizes.tolist()], [[zlib.compress(utf8(texts[i]), 1) for i in chosen]], [width], [np.packbits(bits, axis=1).tobytes()], [held.tolist()], [held_by.tolist()]
            kinds = pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], names=["doc_ids", "sizes", "texts", "width", "slices", "held", "held_by"])


def _bounds(ranking: Ranking, sizes: np.ndarray, width: int, sliced: bytes) -> Iterator[np.ndarray]:
    """For each item the upper bounds of its scores in a block."""
    bitmaps = np.frombuffer(sliced, np.uint8).reshape(width, -1)
    reached = np.zeros((len(ranking.items.terms), len(sizes)), np.int8)
    maybe = None
    for level in range(len(LEVELS)):
        found = np.bitwise_and.reduce(bitmaps[_positions(ranking.items.terms, level, width)], axis=0)
        maybe = found if maybe is None else maybe & found
        reached += np.unpackbits(maybe, axis=1, count=len(sizes)).view(np.int8)
    most = np.append(LEVELS[1:] - 1, 10**9)  # the highest count that reaches no further level
    shares = np.stack([np.zeros(len(sizes), np.int64)] + [ranking.share(m, sizes) for m in most[:-1]] + [np.full(len(sizes), 1_000_000)])
    yield from ranking.scores(shares[reached, np.arange(len(sizes))])


def _highest_bounds(batches: Iterator[pa.RecordBatch], ranking: Ranking, results: int) -> Iterator[pa.RecordBatch]:
    """The highest score bounds of each item among the documents of a task."""
    best = [np.empty(0, np.int64)] * len(ranking.items.ids)
    for batch in batches:
        for sizes, width, sliced in zip(*(batch[c].to_pylist() for c in ("sizes", "width", "slices"))):
            for i, bound in enumerate(_bounds(ranking, np.array(sizes), width, sliced)):
                best[i] = np.sort(np.append(best[i], bound[bound > 0]))[-results:]
    item = np.repeat(np.arange(len(best)), [len(b) for b in best]).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.concatenate([np.empty(0, np.int64), *best]))], names=["item", "score"])


def _scored(batches: Iterator[pa.RecordBatch], ranking: Ranking, least: np.ndarray, results: int) -> Iterator[pa.RecordBatch]:
    """Exact scores of all documents whose bound reaches their item's ``least``; of these the best
    of each task."""
    terms = ranking.items.terms
    best: list[list[tuple[int, int]]] = [[] for _ in ranking.items.ids]
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = np.array(batch["sizes"][row].as_py())
            wanted = [np.flatnonzero((b >= low) & (b > 0)) for b, low in zip(_bounds(ranking, sizes, batch["width"][row].as_py(), batch["slices"][row].as_py()), least)]
            chosen = np.unique(np.concatenate(wanted))
            if not len(chosen):
                continue
            ids, texts = batch["doc_ids"][row].values, batch["texts"][row].values
            _, doc, term, count = _counted([zlib.decompress(texts[i].as_py()).decode("utf-8", "surrogatepass") for i in chosen.tolist()])
            place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            hit = terms[place] == term
            counts = np.zeros((len(terms), len(chosen)), np.int64)
            counts[place[hit], doc[hit]] = count[hit]
            for i, (score, docs) in enumerate(zip(ranking.scores(ranking.share(counts, sizes[chosen])), wanted)):
                found = [(-int(score[at]), ids[d].as_py()) for d, at in zip(docs.tolist(), np.searchsorted(chosen, docs)) if score[at] > 0]
                if found:
                    best[i] = sorted(best[i] + found, key=_by_score)[:results]
    rows = [(i, d, -s) for i, found in enumerate(best) for s, d in found]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.int64()))], names=["item", "doc_id", "score"])


def _by_score(found: tuple[int, int | None]) -> tuple[int, bool, int]:
    """Highest score first, then the smallest id; a null id comes last."""
    return found[0], found[1] is None, found[1] or 0


def _search(docs: DataFrame, items: Items, results: int) -> DataFrame:
    """(item, doc_id, score, rank), where item is a position in ``items``."""
    store = Scratch(docs)
    index = store.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _indexed(b, items.terms), _INDEX), "signatures")
    totals = index.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms"), F.size(F.filter("sizes", lambda n: n > 0)).alias("docs")).agg(F.sum("docs"), F.sum("terms")).first()
    documents, all_terms = totals[0] or 0, totals[1] or 1
    holding = np.zeros(len(items.terms), np.int64)
    for r in index.select(F.explode(F.arrays_zip("held", "held_by")).alias("h")).groupBy("h.held").agg(F.sum("h.held_by").alias("n")).collect():
        holding[r["held"]] = r["n"]
    ranking = Ranking(items, np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64), documents, all_terms)

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())

    def lowest(found: DataFrame) -> np.ndarray:
        """The last score of each item that has ``results`` of them, else 0."""
        least = np.zeros(len(items.ids), np.int64)
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))).where(F.col("rank") <= results)
        for r in ranked.where(F.col("rank") == results).collect():
            least[r["item"]] = r["score"]
        return least

    def scored(least: np.ndarray) -> DataFrame:
        return index.mapInArrow(lambda b: _scored(b, ranking, least, results), "item int, doc_id long, score long")

    # The documents with the highest bounds give scores that the last result must at least reach.
    bounds = index.select("sizes", "width", "slices").mapInArrow(lambda b: _highest_bounds(b, ranking, results), "item int, score long")
    reached = lowest(scored(lowest(bounds)))
    best = scored(reached).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    out = store.save(best, "results")
    store.drop(index)
    return out


def rank_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents for every item: (item_id, rank, doc_id, score).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns do
    no harm. Terms are compared without regard to ASCII letter case. Rare terms weigh more, repeats
    of a term add less and less, and long documents need more of them. Equal scores rank by
    ``doc_id``, null last. Repeated rows of ``docs`` are documents of their own; repeated rows of
    ``items`` count once. Items without terms, and null texts, find nothing. Terms are compared by
    64-bit hashes.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", F.col("text")).where("text is not null").distinct()
    # Items are dealt into parts by running text length, so that each part reaches the driver in bounded size.
    started = running_start(asked.withColumn("_all", F.lit(0)), "_all", F.length("text") + 1, ["item_id", "text"], asked.count())
    grouped = started.select("item_id", "text", F.floor(F.col("start_in_group") / (4 * TERMS_AT_ONCE)).alias("part"))
    kind = items.schema["item_id"].dataType.simpleString()
    out = None
    for part in [r["part"] for r in grouped.select("part").distinct().orderBy("part").collect()]:
        rows = grouped.where(F.col("part") == part).orderBy("item_id", "text").collect()
        found = _search(docs, Items.of([r["item_id"] for r in rows], [r["text"] for r in rows]), results)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {kind}")
        named = found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = named if out is None else out.unionByName(named)
    return out if out is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
