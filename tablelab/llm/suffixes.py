"""Remove every byte string of a given length that occurs more than once, wherever it stands.

Sorting all suffixes of a corpus brings equal strings together, but would move every byte's
surroundings through the cluster. So each window of ``LENGTH`` bytes is first tied to an anchor,
the lowest hash among the short runs in its front part. Equal windows have equal anchors at the
same distance, and neighbouring windows mostly share one. Only anchors whose surroundings occur
again take part in the suffix sort.

The sort compares suffixes by hashes of their prefixes: a binary search finds how far two of them
agree, so a comparison takes eight steps instead of up to 200, and a mergesort needs few of them.
Neighbours that agree over the whole length are confirmed byte by byte.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.groups import slices
from tablelab.llm.scratch import Scratch
from tablelab.llm.skew import join_on_counted
from tablelab.llm.words import ByteBatch, chunks, utf8

LENGTH = 200
# An anchor lies within the first SPREAD bytes of its windows, so they all hold the CORE bytes from it on.
SPREAD = 160
GRAM = 24
CORE = LENGTH - SPREAD + 1
# Anchors with more different surroundings than this are too many to be sorted in one task. Their
# windows are split by distance to the anchor, which leaves more bytes that all windows of a part
# hold, until few enough share them. A part of width one holds equal windows only.
SORTED_AT_ONCE = 1000
WIDTHS = (40, 10, 3, 1)

_RUN = "core long, whole long, key long, anchor int, before int, after int"
_PIECE = "times long, key long, anchor int, before int, after int, piece binary"


def window_runs(batch: ByteBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first and last window, and the anchor."""
    lowest = batch.gram_hashes(GRAM) & np.uint64(0xFFFFFFFF00000000)
    lowest |= np.arange(len(lowest), dtype=np.uint64)  # of equal hashes the first one counts
    width = 1
    while width < SPREAD:
        step = min(width, SPREAD - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    room = np.repeat(batch.bounds[1:] - 1, np.diff(batch.bounds))[: len(lowest)]
    window = np.flatnonzero(np.arange(len(lowest)) + LENGTH <= room)
    anchor = (lowest[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(window) > 1))[: len(window)])
    return window[new], window[np.append(new[1:], len(window)) - 1] if len(new) else window, anchor[new]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for part in chunks(texts):
            held = ByteBatch([utf8(t) for t in texts[part]])
            first, last, anchor = window_runs(held)
            doc = np.searchsorted(held.bounds, first, side="right") - 1
            core, whole = held.hashes(anchor, anchor + CORE), held.hashes(first, last + LENGTH)
            columns = [core.view(np.int64), whole.view(np.int64), keys[part][doc], *(x.astype(np.int32) for x in (anchor - held.bounds[doc], anchor - first, anchor - last))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["core", "whole", "key", "anchor", "before", "after"])


def sort_suffixes(batch: ByteBatch, suffix: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sort the suffixes of each group by their first ``LENGTH`` bytes. ``group`` must not fall."""
    suffix = suffix.copy()
    place = np.arange(len(suffix))
    begin = np.searchsorted(group, group, side="left")
    end = np.searchsorted(group, group, side="right")
    width = 1
    while width < (end - begin).max(initial=0):
        run = (place - begin) // width
        other = begin + (run ^ 1) * width
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        start = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:  # each suffix looks for its place in the neighbouring run
            middle = (low[open_] + high[open_]) // 2
            a, b = suffix[middle], suffix[open_]
            same = batch.agreement(a, b, LENGTH)
            equal = same == LENGTH
            behind = np.where(equal, run[open_] % 2 == 1, batch.data[a + np.minimum(same, LENGTH - 1)] < batch.data[b + np.minimum(same, LENGTH - 1)])
            low[open_[behind]], high[open_[~behind]] = middle[behind] + 1, middle[~behind]
        merged = np.empty_like(suffix)
        merged[begin + run // 2 * 2 * width + (place - begin - run * width) + low - start] = suffix
        suffix, width = merged, 2 * width
    return suffix


def repeated_suffixes(batch: ByteBatch, suffix: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Those suffixes whose first ``LENGTH`` bytes another suffix of their group has too."""
    ordered = sort_suffixes(batch, suffix, group)
    near = np.flatnonzero(np.diff(group) == 0)
    near = near[batch.agreement(ordered[near], ordered[near + 1], LENGTH) == LENGTH]
    for part in np.array_split(near, len(near) // 10_000 + 1):
        across = np.arange(LENGTH)
        if (batch.data[ordered[part][:, None] + across] != batch.data[ordered[part + 1][:, None] + across]).any():
            # Different bytes with equal hashes: count the strings themselves.
            found = [(g, batch.data[s : s + LENGTH].tobytes()) for g, s in zip(group.tolist(), suffix.tolist())]
            times = Counter(found)
            return suffix[[times[f] > 1 for f in found]]
    return np.unique(ordered[np.concatenate([near, near + 1])])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each wanted run of windows covers."""
    for batch in slices(batches):
        for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
            raw, (core, fulls, times, anchor, before, after) = utf8(text.as_py()), wanted.values.flatten()
            cut = [raw[a - b : a - c + LENGTH] for a, b, c in zip(anchor.to_pylist(), before.to_pylist(), after.to_pylist())]
            columns = core, fulls, times, pa.array([key.as_py()] * len(cut), pa.int64()), anchor, before, after, pa.array(cut, pa.binary())
            yield pa.RecordBatch.from_arrays(list(columns), names=["core", "fulls", "times", "key", "anchor", "before", "after", "piece"])


def _split(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Runs cut where the distance to the anchor passes a multiple of ``width``."""
    for batch in slices(batches, 1000):
        pieces, held = batch["piece"].to_pylist(), ByteBatch(batch["piece"].to_pylist())
        inverse = ByteBatch([])
        inverse.data = ~held.data  # other bytes, so other keys: a second, independent hash
        first, last = batch["before"].to_numpy().astype(np.int64), batch["after"].to_numpy().astype(np.int64)
        parts = first // width - last // width + 1
        row = np.repeat(np.arange(len(parts)), parts)
        low = (last[row] // width + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * width
        before, after, anchor = np.minimum(first[row], low + width - 1), np.maximum(last[row], low), held.bounds[row] + first[row]
        core, whole = held.hashes(anchor - low, anchor - low - width + 1 + LENGTH), inverse.hashes(anchor - before, anchor - after + LENGTH)
        cut = [pieces[r][a : a + n] for r, a, n in zip(row, first[row] - before, before - after + LENGTH)]
        columns = core.view(np.int64), whole.view(np.int64), batch["times"].to_numpy()[row], batch["key"].to_numpy()[row], batch["anchor"].to_numpy()[row], before.astype(np.int32), after.astype(np.int32)
        yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), pa.array(cut, pa.binary())], names=["core", "whole", "times", "key", "anchor", "before", "after", "piece"])


def _windows(batch: pa.RecordBatch) -> tuple[ByteBatch, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the pieces: their bytes, the row and the start of each, and its distance to the anchor."""
    held = ByteBatch(batch["piece"].to_pylist())
    before, count = batch["before"].to_numpy(), (batch["before"].to_numpy() - batch["after"].to_numpy() + 1).astype(np.int64)
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return held, row, held.bounds[row] + inside, before[row] - inside


def _sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the repeated windows in pieces that come sorted by ``core``."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks().to_batches()[0]
        held, row, start, distance = _windows(rows)
        core = rows["core"].to_numpy()
        number = np.cumsum(np.append(0, np.diff(core) != 0))[row] * LENGTH + distance
        order = np.argsort(number, kind="stable")
        found = repeated_suffixes(held, start[order], number[order])
        return _as_spans(rows, np.searchsorted(held.bounds, found, side="right") - 1, found, held)

    rest: pa.Table | None = None
    for batch in slices(batches, 2000):
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        core = rows["core"].to_numpy()
        cut = int(np.flatnonzero(core != core[-1]).max(initial=-1)) + 1
        if cut:
            yield spans(rows.slice(0, cut))
        rest = rows.slice(cut)
    if rest is not None and rest.num_rows:
        yield spans(rest)


def _as_spans(rows: pa.RecordBatch, row: np.ndarray, start: np.ndarray, held: ByteBatch) -> pa.RecordBatch:
    """Neighbouring windows of one piece joined to spans of their document."""
    new = np.flatnonzero(np.append(True, (np.diff(start) > 1) | (np.diff(row) != 0))[: len(start)])
    last = np.append(new[1:], len(start))[: len(new)] - 1
    offset = (rows["anchor"].to_numpy() - rows["before"].to_numpy())[row[new]] - held.bounds[row[new]]
    columns = rows["key"].to_numpy()[row[new]], (start[new] + offset).astype(np.int32), (start[last] + offset + LENGTH).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "begin", "end"])


def _without(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes of ``text`` outside all spans, how many are removed, and in how many runs."""
    raw, kept, at, runs = utf8(text), [], 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
        if begin > at or not runs:
            kept.append(raw[at:begin])
            runs += 1
        at = max(at, end)
    kept.append(raw[at:])
    left = b"".join(kept)
    return left, len(raw) - len(left), runs


_KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])


def _compared(runs: DataFrame, total: int, store: Scratch) -> tuple[DataFrame, DataFrame]:
    """The spans of runs that occur again as a whole; and one each of the different runs around
    equal anchors, where any of them may still repeat in part."""
    place = [c for c in ("key", "anchor", "before", "after", "piece") if c in runs.columns]
    wholes = store.save(runs.groupBy("core", "whole").agg(F.sum("times").alias("times"), F.count("*").alias("n"), F.min(F.struct(*place)).alias("one")), "whole-runs")
    again = join_on_counted(runs.drop("times"), wholes.where("times > 1").select("core", "whole", "n"), ["core", "whole"], total)
    partly = wholes.groupBy("core").agg(F.count("*").alias("n"), F.min("times").alias("least")).where("n > 1 AND least = 1").drop("least")
    different = join_on_counted(wholes.drop("n", "whole"), partly, ["core"], total).select("core", F.col("n").alias("fulls"), "times", "one.*")
    return store.save(again.selectExpr("key", "anchor - before AS begin", f"anchor - after + {LENGTH} AS end"), "spans"), different


def repeated_spans(docs: DataFrame, store: Scratch) -> DataFrame:
    """(key, begin, end): byte spans that together cover every repeated string of ``LENGTH`` bytes.

    ``docs`` has ``key``, a long that tells documents apart, and ``text``.
    """
    runs = store.save(docs.select("key", "text").mapInArrow(_runs, _RUN), "runs")
    total = max(1, runs.count())
    cores = store.save(runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"), "cores")
    shared = store.save(join_on_counted(runs, cores, ["core"], total).drop("n").withColumn("times", F.lit(1).cast("long")), "shared-runs")
    store.drop(runs, cores)
    spans, different = _compared(shared, total, store)
    by_document = different.groupBy("key").agg(F.collect_list(F.struct("core", "fulls", "times", "anchor", "before", "after")).alias("wanted"))  # bounded by the length of the text
    pieces = store.save(docs.select("key", "text").join(by_document, "key").mapInArrow(_pieces, "core long, fulls long, " + _PIECE), "pieces")
    for width in (*WIDTHS, 0):
        few = pieces.where(F.col("fulls") <= SORTED_AT_ONCE).repartition("core").sortWithinPartitions("core")
        spans = spans.unionByName(few.mapInArrow(_sorted_spans, "key long, begin int, end int"))
        many = pieces.where(F.col("fulls") > SORTED_AT_ONCE)
        if not width or many.isEmpty():
            return spans
        parts = store.save(many.mapInArrow(lambda b, w=width: _split(b, w), "core long, whole long, " + _PIECE), "parts")
        found, different = _compared(parts, max(1, parts.count()), store)
        spans, pieces = spans.unionByName(found), store.save(different, "pieces")
    return spans


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Take every byte out of ``text`` that is part of a string of ``LENGTH`` bytes found more than
    once, in this document or another; no copy is spared.

    Adds ``kept`` (the remaining UTF-8 bytes, which may begin or end inside a character),
    ``n_removed`` and ``n_spans`` (runs of removed bytes); input columns of these names are
    replaced. Null texts count as empty. Copies of a whole document lose all their bytes, if they
    are long enough; no row is lost. ``doc_id`` may be null or repeated.
    """
    store = Scratch(docs)
    new = ["kept", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c not in new]
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_key"), *others)
    found = store.save(repeated_spans(keyed.select(F.col("_key").alias("key"), "text"), store), "spans")
    spans = found.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("begin", "end")).alias("_spans"))

    @F.arrow_udf(_KEPT)
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = [_without(text.as_py(), found.as_py()) for text, found in zip(texts, spans)]
        return pa.array([dict(zip(new, row)) for row in out], pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    joined = keyed.join(spans, "_key", "left").withColumn("_clean", cleaned.asNondeterministic()("text", "_spans"))
    return joined.select(*others, *(F.col(f"_clean.{c}").alias(c) for c in new))
