"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing is planned on the histogram of lengths, which has at most one entry per length however
many documents there are. Each document then finds its place by joining the plan on its length
and its rank among the documents of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.groups import slices, sorted_groups
from tablelab.llm.running import running_start
from tablelab.llm.scratch import Scratch
from tablelab.llm.vocabulary import load_encoding, tokenizer_file

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

Slot = tuple[int, int, int, int, int, int]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Slot]:
    """Pack ``histogram[length]`` items of each length into sequences of ``capacity`` by best
    fit, longest first: an item goes where it leaves the least room.

    Sequences that are filled alike are handled as one group. Returns slots (length, rank_from,
    rank_to, sequence_from, copies, offset): items of that length with a rank in the range go,
    ``copies`` to a sequence, to the sequences from ``sequence_from`` on, beginning at ``offset``.
    """
    room: list[int] = []  # distinct free lengths, ascending
    groups: dict[int, list[tuple[int, tuple]]] = {}  # free length -> (sequences, items in each)

    def put(free: int, count: int, items: tuple) -> None:
        if free not in groups:
            groups[free] = []
            insort(room, free)
        groups[free].append((count, items))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(room, length)
            if at < len(room):
                free = room[at]
                count, items = groups[free].pop()
                if not groups[free]:
                    del groups[free], room[at]
            else:
                free, items = capacity, ()
                count = -(-left // (capacity // length))
            copies = free // length
            full = min(count, left // copies)
            rest = min(left - full * copies, copies - 1) if full < count else 0
            if full:
                put(free - copies * length, full, (*items, (length, copies, capacity - free)))
            if rest:
                put(free - rest * length, 1, (*items, (length, rest, capacity - free)))
            if count - full - (rest > 0):
                put(free, count - full - (rest > 0), items)
            left -= full * copies + rest

    slots, sequence, rank = [], 0, dict.fromkeys(histogram, 0)
    for free in room:
        for count, items in groups[free]:
            for length, copies, offset in items:
                slots.append((length, rank[length], rank[length] + count * copies, sequence, copies, offset))
                rank[length] += count * copies
            sequence += count
    return slots


def _pieces(batches: Iterator[pa.RecordBatch], rank_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(rank_file, special=True)
    for batch in slices(batches):
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.array([*encoding.encode(text or "", allowed_special="all"), SEPARATOR_ID], "<u4")
            begin, number = 0, 0
            end = (len(ids) - 1) % capacity + 1
            while begin < len(ids):
                raw = ids[begin:end].tobytes()
                rows.append((doc_id, number, begin, end - begin, zlib.crc32(raw), raw))
                begin, end, number = end, end + capacity, number + 1
        columns = list(zip(*rows)) or [[]] * 6
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def pack_documents(docs: DataFrame, rank_file: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Place every document in a training sequence of at most ``capacity`` tokens.

    ``docs`` needs a long ``doc_id`` and ``text``; repeated rows are packed each. A document is its token ids followed by
    one separator (id 0); a null or empty text is the separator alone. Only documents longer than
    a sequence are cut, into full sequences and one shorter first piece. ``rank_file`` is by
    default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset in the
    sequence, gapless from 0; with ``with_ids`` also the ids as such bytes. No documents give no
    rows; other columns of ``docs`` are ignored.
    """
    file = rank_file or tokenizer_file("byte_bpe_50k.tiktoken")
    store = Scratch(docs)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _pieces(b, file, capacity), schema)
    pieces = store.save(cut if with_ids else cut.drop("ids"), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = docs.sparkSession.createDataFrame(
        plan_sequences(histogram, capacity), "length long, rank_from long, rank_to long, sequence_from long, copies long, place long"
    )
    # rows that tie on these keys are equal throughout, so their order does not matter
    ranked = running_start(pieces, "length", F.lit(1), ["doc_id", "piece", "ids_crc32"], sum(histogram.values()))
    return (
        ranked.withColumnRenamed("start_in_group", "rank")
        .join(F.broadcast(slots), "length")  # the plan's size depends on ``capacity``, not on the documents
        .where("rank >= rank_from AND rank < rank_to")
        .withColumn("k", F.expr("rank - rank_from"))
        .withColumn("sequence_id", F.expr("sequence_from + k DIV copies"))
        .withColumn("offset", F.expr("place + k % copies * length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["sequence_id"]):
        group = group.sort_by("offset")
        ids = np.frombuffer(b"".join(group["ids"].to_pylist()), "<u4").astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                group["sequence_id"].slice(0, 1).combine_chunks(),
                pa.array([ids]),
                pa.array([group["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([group["offset"].to_pylist()], pa.list_(pa.int64())),
            ],
            names=["sequence_id", "ids", "doc_ids", "offsets"],
        )


def training_sequences(docs: DataFrame, rank_file: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids, and the doc_ids in it with the offset
    at which each begins. Takes the same input as ``pack_documents``."""
    packed = pack_documents(docs, rank_file, capacity).select("sequence_id", "offset", "doc_id", "ids")
    ordered = packed.repartition("sequence_id").sortWithinPartitions("sequence_id")
    return ordered.mapInArrow(_assemble, "sequence_id long, ids array<int>, doc_ids array<long>, offsets array<long>")
