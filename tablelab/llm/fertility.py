"""Quality rules from tokeniser fertility.

A public subword vocabulary was fitted to ordinary text, so it says how ordinary a text is:
prose gives many characters per token, almost no byte-fallback tokens and a varied token
distribution. Symbol noise, capitals and repeated words fall out of those bands. The bands
differ per language, because one vocabulary covers languages unequally.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.vocabulary import load_encoding, tokenizer_file
from tablelab.llm.words import TextBatch, chunks

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


# A short text has fewer chances to vary. Prose keeps to this share of the entropy that as many
# different tokens would have, and its characters per token scatter by this much over the square
# root of the number of tokens.
ENTROPY_SHARE = 0.8
SCATTER = 2.5


@dataclass(frozen=True)
class Band:
    """Accepted range of each measure for one language, as long texts have it."""

    chars_per_token: tuple[float, float]
    max_byte_share: float
    min_entropy: float


# Ranges that prose of each language keeps to under the multilingual byte-level vocabulary; the last
# one serves other and unknown languages, whose scripts may be covered by bytes alone.
BANDS: Mapping[str, Band] = {
    "en": Band((2.0, 8.0), 0.1, 5.3),
    "de": Band((2.05, 8.0), 0.1, 5.3),
    "fr": Band((1.9, 8.0), 0.1, 5.3),
    "es": Band((1.87, 8.0), 0.1, 5.3),
    "": Band((0.3, 10.0), 1.0, 3.0),
}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, n_byte_tokens long, token_entropy double"
)


@lru_cache(maxsize=2)
def _fragments(rank_file: str) -> np.ndarray:
    """Which token ids are single bytes or pieces of a character rather than characters."""
    encoding = load_encoding(rank_file)
    out = np.zeros(encoding.n_vocab, bool)
    for token, i in encoding._mergeable_ranks.items():
        try:
            token.decode("utf-8")
        except UnicodeDecodeError:
            out[i] = True
    return out


def _token_measures(text: str | None, rank_file: str) -> tuple[int, int, float]:
    """Tokens, byte-fallback tokens, and entropy in bits of the token distribution."""
    ids = np.array(load_encoding(rank_file).encode_ordinary(text or ""), np.int64)
    if not len(ids):
        return 0, 0, 0.0
    count = np.bincount(ids)
    share = count[count > 0] / len(ids)
    return len(ids), int(_fragments(rank_file)[ids].sum()), float(-(share * np.log2(share)).sum())


def _repeats(batch: TextBatch, word_hash: np.ndarray) -> np.ndarray:
    """Per text the number of words inside a word window that occurs again in the same text."""
    hashed, at = batch.windows(REPEAT_WINDOW, word_hash)
    doc = batch.doc_of(batch.start[at]) if len(at) else at
    order = np.lexsort((hashed, doc))
    same = (hashed[order][1:] == hashed[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(word_hash), bool)
    for j in range(REPEAT_WINDOW):
        covered[at[again] + j] = True
    return np.bincount(batch.doc_of(batch.start)[covered], minlength=len(batch))


def _repeated_lines(batch: TextBatch) -> np.ndarray:
    """Per text the number of lines with a word that equal an earlier line."""
    end = np.flatnonzero(batch.data == 10)
    start = np.concatenate(([0], end[:-1] + 1))
    filled = np.searchsorted(batch.start, end) > np.searchsorted(batch.start, start)
    start, end = start[filled], end[filled]
    doc, hashed = batch.doc_of(start), batch.hashes(start, end)
    order = np.lexsort((hashed, doc))
    same = (hashed[order][1:] == hashed[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    return np.bincount(doc[order][1:][same], minlength=len(batch))


def measure(texts: list[str | None], rank_file: str) -> dict[str, np.ndarray]:
    """The measures of each text; null and empty texts have zeros."""
    batch = TextBatch(texts)
    n = len(batch)
    words = np.diff(batch.first)
    glyph = np.concatenate(([0], np.cumsum((batch.data & 0xC0) != 0x80)))
    symbol = np.concatenate(([0], np.cumsum(_SYMBOLS[batch.data])))
    hashed = batch.word_hashes()
    out = {
        "n_words": words,
        "word_chars": np.bincount(batch.doc_of(batch.start), weights=glyph[batch.end] - glyph[batch.start], minlength=n).astype(np.int64),
        "n_symbols": symbol[batch.bounds[1:]] - symbol[batch.bounds[:-1]],
        "n_dup_lines": _repeated_lines(batch),
        "n_repeat_words": _repeats(batch, hashed),
    }
    tokens = [_token_measures(t, rank_file) for t in texts]
    for i, name in enumerate(("n_tokens", "n_byte_tokens", "token_entropy")):
        out[name] = np.array([t[i] for t in tokens], np.float64 if i == 2 else np.int64)
    return out


def _in_band(lang: Column, q: Column, bands: Mapping[str, Band]) -> Column:
    per_token = q["word_chars"] / q["n_tokens"]
    byte_share = q["n_byte_tokens"] / q["n_tokens"]

    def ok(band: Band) -> Column:
        low, high = band.chars_per_token
        varied = q["token_entropy"] >= F.least(F.lit(band.min_entropy), ENTROPY_SHARE * F.log2(q["n_tokens"]))
        return per_token.between(low - SCATTER / F.sqrt(q["n_tokens"]), F.lit(high)) & (byte_share <= band.max_byte_share) & varied

    verdict = F.when(F.lit(False), F.lit(False))
    for name, band in bands.items():
        if name:
            verdict = verdict.when(lang == name, ok(band))
    return F.coalesce(verdict.otherwise(ok(bands[""])), F.lit(False))


def quality_rules(docs: DataFrame, rank_file: str | None = None, bands: Mapping[str, Band] = BANDS, column: str = "quality") -> DataFrame:
    """Measure every whole text and decide which documents to keep.

    Adds to ``docs`` (needs ``text`` and ``lang``) one struct ``column`` with the
    measures, ``base_failed`` (fewer than 50 words, or more than half of the words inside a
    repeated three-word window) and ``kept`` (not failed and inside the bands of its
    language). ``rank_file`` is a byte-level vocabulary, by default
    ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    Null and empty texts have zero measures and are not kept; an unknown or null language uses
    the widest bands; repeated rows are judged each on its own; other columns stay as they are,
    but an input column named ``column`` is replaced.
    """
    file = rank_file or tokenizer_file("byte_bpe_multi_50k.tiktoken")

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measure([], file)]
        for begin in range(0, len(texts), 256):
            values = texts.slice(begin, 256).to_pylist()
            parts += [measure(values[part], file) for part in chunks(values)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[name] for p in parts])) for name in parts[0]], names=list(parts[0]))

    q = F.col(column)
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])
    return (
        docs.withColumn(column, measured.asNondeterministic()(F.col("text")))
        .withColumn(column, q.withField("base_failed", failed))
        .withColumn(column, q.withField("kept", ~q["base_failed"] & _in_band(F.col("lang"), q, bands)))
    )
