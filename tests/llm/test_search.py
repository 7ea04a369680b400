"""Ranked search against scores computed term by term."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablelab.llm import search
from tablelab.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, results=20):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, count = sum(sum(c.values()) for _, c in held), len(held)
    df = Counter(w for _, c in held for w in c)
    out = {}
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * count // total
            s = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text) if c[w])
            if s > 0:
                scores.append((-s, doc))
        out[item] = [(d, -s) for s, d in sorted(scores)[:results]]
    return out


@pytest.mark.parametrize("at_once", [search.TERMS_AT_ONCE, 60])
def test_results_match_direct_scores(spark, monkeypatch, at_once):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(400)] + ["Été", "naïve", "ÉTÉ", "Wort", "WORT", "x-y", "a_b", "数据", "3.14"]

    def text(n):
        return " ".join(rng.choice(words, n, p=np.r_[np.linspace(5, 1, 400), np.full(9, 6.0)] / np.r_[np.linspace(5, 1, 400), np.full(9, 6.0)].sum()))

    docs = [(i, text(int(rng.integers(1, 300)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(300)] + [(2000, None), (2001, ""), (2002, " .,- "), (2003, text(30_000)), (2004, "w1 " * 5000)]
    items = [(i, text(int(rng.integers(1, 40)))) for i in range(25)] + [(30, docs[5][1]), (31, "unknown words"), (32, None), (33, ""), (34, "w1 w1 w1")]
    got: dict = {i: [] for i, _ in items}
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    for r in sorted(rank_documents(frame, spark.createDataFrame(items + items[:3], "item_id int, text string")).collect(), key=lambda r: r["rank"]):
        got[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(got[r["item_id"]])
    assert got == ranked(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_bounds_hold_and_are_close():
    rng = np.random.default_rng(6)
    texts = [" ".join(f"v{k}" for k in rng.zipf(1.3, int(rng.integers(50, 200))) % 20_000) for _ in range(1000)]
    items = search.Items.of([0, 1], [texts[3], "v1 v1 v77 v4000"])
    ranking = search.Ranking(items, rng.integers(100, 9000, len(items.terms)), 1000, 125_000)
    close = []
    for block in search._indexed(iter([pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": texts})]), items.terms):
        sizes, own = np.array(block["sizes"][0].as_py()), [zlib.decompress(t).decode() for t in block["texts"][0].as_py()]
        counts = np.array([[Counter(terms(t))[w] for t in own] for w in sorted({w for t in (texts[3], "v1 v1 v77 v4000") for w in terms(t)}, key=lambda w: int(np.searchsorted(items.terms, search.Items.of([0], [w]).terms[0])))])
        for bound, exact in zip(search._bounds(ranking, sizes, block["width"][0].as_py(), block["slices"][0].as_py()), ranking.scores(ranking.share(counts, sizes))):
            assert (bound >= exact).all()
            close += (bound <= 1.1 * exact + 1).tolist()
    assert len(close) == 2000 and np.mean(close) > 0.8
