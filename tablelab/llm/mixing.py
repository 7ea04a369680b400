"""Mix sources to target weights.

The words of each source form one stream, cut into blocks of fixed length. Output shards get
their number of blocks per source from multinomial draws. The blocks a source owes are numbered
through, and a pseudorandom permutation of the source's block indexes, another one for every
pass over the source, says which block each number stands for. Joining on the index gives the
documents their place in the mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.running import running_start
from tablelab.llm.scratch import Scratch
from tablelab.llm.words import mix

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
MAX_PASSES = 3
SHARD_BLOCKS = 4096
MAX_SHARDS = 10_000
SEED = 17


@dataclass(frozen=True)
class Source:
    """What the mix takes from one source: ``target`` of its ``size`` words, in ``slots`` blocks
    of ``block_words``, of which the source has ``blocks``; the last slot gives ``last_words``."""

    number: int
    name: str | None
    size: int
    target: float
    block_words: int
    blocks: int
    slots: int
    last_words: int


def default_weights(count: int) -> list[float]:
    """Weights 1, 2, 3, repeating."""
    return [float(i % 3 + 1) for i in range(count)]


def source_targets(sizes: Sequence[int], weights: Sequence[float], passes: int = MAX_PASSES) -> list[float]:
    """Share the total size by weight. A source gives at most ``passes`` times its size; what is
    above that is shared among the others by weight, until none is above."""
    target, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * left / weight >= passes * sizes[i]]
        if not full:
            for i in open_:
                target[i] = weights[i] * left / weight
            break
        share = {i: float(passes * sizes[i]) for i in full}
        for i, words in share.items():
            target[i] = words
        left -= sum(share.values())
        open_ = [i for i in open_ if i not in share]
    return target


def plan_sources(names: Sequence[str | None], sizes: Sequence[int], weights: Sequence[float] | None = None, block_words: int = BLOCK_WORDS) -> list[Source]:
    """Targets and block counts of all sources, ordered by name with null last."""
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    sizes_, names_ = [sizes[i] for i in order], [names[i] for i in order]
    plan = []
    for n, target in enumerate(source_targets(sizes_, weights or default_weights(len(order)))):
        size = sizes_[n]
        length = -(-size // max(1, -(-size // block_words))) or 1  # equal blocks rather than a short last one
        blocks, words = -(-size // length), round(target)
        full, rest = divmod(words, size) if size else (0, 0)
        slots = full * blocks + -(-rest // length)
        plan.append(Source(n, names_[n], size, target, length, blocks, slots, (rest - 1) % length + 1 if rest else length))
    return plan


def draw_shards(slots: Sequence[int], seed: int = SEED) -> pd.DataFrame:
    """Blocks per shard and source: multinomial draws in proportion to what each source still
    owes, so that every source ends on its target. Rows: shard, number, count, first."""
    owed, rng = np.array(slots, np.int64), np.random.default_rng(seed)
    size = max(SHARD_BLOCKS, -(-int(owed.sum()) // MAX_SHARDS))
    first, rows, shard = np.zeros(len(owed), np.int64), [], 0
    while owed.sum():
        count = np.zeros(len(owed), np.int64)
        while want := min(size, int(owed.sum() + count.sum())) - int(count.sum()):
            drawn = np.minimum(rng.multinomial(want, owed / owed.sum()), owed)
            count, owed = count + drawn, owed - drawn
        rows += [(shard, i, int(count[i]), int(first[i])) for i in np.flatnonzero(count)]
        first, shard = first + count, shard + 1
    return pd.DataFrame(rows, columns=["shard", "number", "count", "first"], dtype="int64")


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A keyed permutation of 0..size-1 applied to each index: a four-round Feistel network on
    the next even number of bits, applied again while the value is outside the range."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, size, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        left, right, m = value[todo] >> half[todo], value[todo] & mask[todo], mask[todo]
        for r in range(4):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(8) + np.uint64(r + 1)) & m)
        value[todo] = left << half[todo] | right
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


@F.pandas_udf(T.LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


@dataclass(frozen=True)
class Mix:
    """``documents``: doc_id, source, size, source_size, target. ``passages``: shard, slot, pass,
    doc_id, first_word, n_words - each run of words the mix takes."""

    documents: DataFrame
    passages: DataFrame


def _one_version(rows: DataFrame) -> DataFrame:
    """Of rows that share a ``doc_id``, one, the same in every run."""
    return rows.withColumn("_n", F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY _version)")).where("_n = 1").drop("_n")


def mix_sources(docs: DataFrame, weights: Sequence[float] | None = None, block_words: int = BLOCK_WORDS) -> Mix:
    """Plan a mix of the sources of ``docs`` (needs ``doc_id``, ``text``, ``source``)
    that is as large as the corpus.

    ``weights`` go by source name with null last, by default 1, 2, 3 repeating. No source, and no
    document, is taken more than three times. Null and empty texts have no words and get no
    passage; a null source is a source of its own; rows that repeat a ``doc_id`` are one document. The plan depends only on the rows, so reruns
    agree. Reads one row per source to the driver: sources are a configured list, not data.
    """
    store = Scratch(docs)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    counted = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text", "source").alias("_version"))
    sized = store.save(_one_version(counted).drop("_version"), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    plan = plan_sources([r["source"] for r in found], [r["size"] for r in found], weights, block_words)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(s.name, s.number, s.size, s.target, s.block_words, s.blocks, s.slots, s.last_words) for s in plan],
        "name string, number long, source_size long, target double, block_words long, blocks long, slots long, last_words long",
    )
    numbered = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))  # one row per source

    streamed = running_start(numbered.where("size > 0").select("doc_id", "number", "size", "block_words"), "number", F.col("size"), ["doc_id"], sum(r["rows"] for r in found))
    pieces = (
        streamed.withColumnRenamed("start_in_group", "start")
        .withColumn("block", F.explode(F.expr("sequence(start DIV block_words, (start + size - 1) DIV block_words)")))
        .withColumn("first_word", F.greatest(F.lit(0), F.expr("block * block_words - start")))
        .withColumn("place", F.expr("start + first_word - block * block_words"))
        .withColumn("n_words", F.expr("least(size - first_word, block_words - place)"))
        .select("number", "block", "doc_id", "first_word", "place", "n_words")
    )
    drawn = spark.createDataFrame(draw_shards([s.slots for s in plan]), "shard long, number long, count long, first long")
    slots = (
        drawn.repartition("shard", "number")
        .withColumn("slot", F.explode(F.expr("sequence(first, first + count - 1)")))
        .join(F.broadcast(sources.select("number", "blocks", "slots", "last_words", "block_words")), "number")
        .withColumn("pass", F.expr("slot DIV blocks"))
        .withColumn("block", _permuted(F.expr("slot % blocks"), "blocks", F.expr("number * 64 + pass")))
        .withColumn("limit", F.expr("if(slot = slots - 1, last_words, block_words)"))
        .select("shard", "slot", "pass", "number", "block", "limit")
    )
    passages = (
        slots.join(pieces, ["number", "block"])
        .withColumn("n_words", F.expr("least(n_words, limit - place)"))
        .where("n_words > 0")
        .select("shard", "slot", "pass", "doc_id", "first_word", "n_words")
    )
    return Mix(numbered.select("doc_id", "source", "size", "source_size", "target"), passages)


def words_taken(mixed: Mix) -> DataFrame:
    """Per document the words the mix takes, repeats counted, beside its source's target."""
    taken = mixed.passages.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return mixed.documents.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


@F.pandas_udf(T.StringType())
def _cut(text: pd.Series, first_word: pd.Series, n_words: pd.Series, size: pd.Series) -> pd.Series:
    import re

    word, out = re.compile(WORD), []
    for t, first, n, all_words in zip(text, first_word, n_words, size):
        if n == all_words:
            out.append(t)
            continue
        spans = [m.span() for m in word.finditer(t)]
        out.append(t[spans[first][0] : spans[first + n - 1][1]])
    return pd.Series(out)


def mixed_documents(docs: DataFrame, weights: Sequence[float] | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Words that a pass takes from a document without a gap stay one text, so a document taken
    whole three times is three whole rows. ``n_chars``, where ``docs`` has it, is counted anew,
    and ``doc_id`` names the document the text comes from. Documents without words are left out.
    """
    mixed = mix_sources(docs, weights, block_words)
    order = "PARTITION BY doc_id, pass ORDER BY first_word"
    runs = (
        mixed.passages.withColumn("gap", F.expr(f"first_word <> lag(first_word + n_words, 1, 0L) OVER ({order})"))
        .withColumn("run", F.expr(f"sum(cast(gap AS int)) OVER ({order})"))
        .groupBy("doc_id", "pass", "run")
        .agg(F.min("first_word").alias("_first"), F.sum("n_words").alias("_words"))
        .join(mixed.documents.select("doc_id", F.col("size").alias("_size")), "doc_id")
        .select("doc_id", "_first", "_words", "_size")
    )
    versions = _one_version(docs.withColumn("_version", F.xxhash64("text", "source")))
    taken = versions.join(runs, "doc_id")
    out = taken.withColumn("text", _cut("text", "_first", "_words", "_size"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
