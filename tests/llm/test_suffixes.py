"""Removal of repeated byte strings against a count of all of them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tablelab.llm import suffixes
from tablelab.llm.suffixes import LENGTH, remove_repeated_strings, repeated_suffixes, sort_suffixes
from tablelab.llm.words import ByteBatch


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    times = Counter(r[i : i + LENGTH] for r in raw for i in range(len(r) - LENGTH + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, np.int8)
        for i in range(len(r) - LENGTH + 1):
            if times[r[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = 1
        out.append((bytes(b for b, g in zip(r, gone) if not g), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum())))
    return out


@pytest.mark.parametrize("at_once", [suffixes.SORTED_AT_ONCE, 5])
def test_every_repeated_string_goes(spark, monkeypatch, at_once):
    monkeypatch.setattr(suffixes, "SORTED_AT_ONCE", at_once)
    rng = np.random.default_rng(9)

    def text(n, letters="abcdefgh é"):
        return "".join(rng.choice(list(letters), n))

    shared = [text(n) for n in (150, 198, 199, 200, 201, 230, 260, 400, 900)]
    texts = [text(int(rng.integers(0, 500))) + shared[i % 9] + text(int(rng.integers(0, 300))) for i in range(90)]
    texts += [text(3) + shared[6] + text(3) for _ in range(40)]  # chance letters next to a common passage repeat as well
    texts += [text(30) + shared[7][: 210 + 9 * i] + text(20) + shared[7][100 + 5 * i :] for i in range(12)]
    texts += [texts[3], texts[3], "a" * 700, "ab" * 300, "x" * 200, "y" * 201, shared[8] * 3, None, "", "short", text(199)]
    frame = spark.createDataFrame([(i if i % 7 else None, i, t, "k") for i, t in enumerate(texts)], "doc_id long, row int, text string, kept string").repartition(4)
    got = {r["row"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeated_strings(frame).collect()}
    want = expected(texts)
    assert sum(n > 0 for _, n, _ in want) > 100
    assert [got[i] for i in range(len(texts))] == want


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(10)
    batch = ByteBatch([bytes(rng.integers(97, 99, 3000, np.uint8)) + b"z" * 300 + b"ab" * 400])
    start, group = rng.permutation(len(batch.data) - LENGTH)[:1500], np.sort(rng.integers(0, 9, 1500))
    found = sort_suffixes(batch, start, group)
    raw = batch.data.tobytes()
    for g in range(9):
        mine = found[group == g]
        assert sorted(mine) == sorted(start[group == g])
        assert [raw[i : i + LENGTH] for i in mine] == sorted(raw[i : i + LENGTH] for i in mine)


def test_equal_hashes_of_different_bytes_are_noticed(monkeypatch):
    batch = ByteBatch([b"a" * 250 + b"b" * 250 + b"a" * 250])
    monkeypatch.setattr(batch, "agreement", lambda a, b, most: np.full(len(a), most))
    assert repeated_suffixes(batch, np.array([0, 250, 500]), np.zeros(3, int)).tolist() == [0, 500]


def test_an_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
