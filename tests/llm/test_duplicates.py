"""Near-duplicate texts, vectors and passages against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tablelab.llm import minhash
from tablelab.llm.components import connected_components
from tablelab.llm.minhash import drop_near_duplicates, near_duplicates
from tablelab.llm.passages import remove_repeated_passages
from tablelab.llm.vectors import near_vectors

DOCS = "doc_id long, text string"


def groups(ids, linked):
    """The smallest id reachable from each id through linked pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(rng, words, share):
    out = list(words)
    for i in np.flatnonzero(rng.random(len(out)) < share):
        out[i] = f"x{rng.integers(10**6)}"
    return out


@pytest.mark.parametrize("block_shingles", [minhash.BLOCK_SHINGLES, 3_000])
def test_groups_match_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block_shingles)
    rng = np.random.default_rng(3)
    texts: list[str | None] = []
    for size in (8, 12, 60, 300):
        for _ in range(3):
            base = [f"w{n}" for n in rng.integers(0, 400, size)]
            texts += [" ".join(edited(rng, base, s)) for s in (0, 0, 0.01, 0.03, 0.05, 0.08)]
    texts += [" ".join(edited(rng, base, 0.02)) for _ in range(40)]
    texts += [None, "", "  \n", "one two", "One  TWO", "one two three"]
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert {i: r["component_id"] for i, r in got.items()} == groups(range(len(texts)), pairs)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_other_columns_stay_and_empty_tables_work(spark):
    rows = [(2, "a b c d e f", "x"), (1, "a b c d e f", "y"), (3, None, None), (None, "a b c d e f", "z"), (None, None, "n")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS + ", digest string")).collect()
    assert {(r["doc_id"], r["digest"]) for r in kept} == {(1, "y"), (3, None), (None, "z"), (None, "n")}
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 40)] + [(5, 5), (1, 2), (2, 3), (3, 1)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups(set(got), [(a, b) for a, b in links if a != b])
    assert set(got) == {x for a, b in links if a != b for x in (a, b)}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + rng.normal(size=16) * rng.choice([0, 0.02, 0.06, 0.3])).tolist(), int(i % 40 % 3)) for i in range(400)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, rows[0][1], None), (504, [1.0, None], 1), (505, [1.0, 2.0], 1)]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    close = (x @ x.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    assert close.sum() > 100
    assert [got[i]["n_links"] for i in range(400)] == close.sum(1).tolist()
    want = groups(range(400), list(zip(*np.nonzero(close))))
    assert {i: got[i]["component_id"] for i in range(400)} == want
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(500, 506))


def test_repeated_passages_go_and_clean_text_stays(spark):
    rng = np.random.default_rng(7)

    def text(n):
        return " ".join(f"w{k}" for k in rng.integers(0, 3000, n))

    shared, phrase = text(90), text(15)
    docs = {i: f"{text(120)} {phrase} {text(60)}" for i in range(12)}
    for i in (4, 6, 9):
        docs[i] = f"{text(50 + i)}\n{shared.upper() if i == 9 else shared}\n{text(70)}"
    docs |= {20: docs[0], 21: None, 22: ""}
    rows = [(i, t, 5) for i, t in docs.items()]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS + ", removed_words int")).collect()}
    assert {i for i, r in got.items() if r["removed_words"]} == {6, 9, 20}
    assert all(got[i]["text"] == docs[i] for i in docs if i not in (6, 9, 20))
    assert all(got[i]["removed_words"] == 90 for i in (6, 9))
    for i in (6, 9):  # nothing but words of the passage is gone
        left = got[i]["text"].lower().split()
        assert left[: 50 + i] == docs[i].lower().split()[: 50 + i] and left[-70:] == docs[i].lower().split()[-70:]


def test_every_repeated_passage_goes_to_its_exact_ends(spark):
    rng = np.random.default_rng(8)

    def text(n):
        return " ".join(f"w{k}" for k in rng.integers(0, 100_000, n))

    rows, want = [], {}
    for i in range(600):
        size = [51, 30, 29][i % 3]
        shared, before, after = text(size), text(int(rng.integers(0, 60))), text(int(rng.integers(0, 60)))
        rows += [(i, f"{text(40)} {shared} {text(40)}"), (1000 + i, f"{before} {shared} {after}")]
        want[1000 + i] = f"{before} {shared} {after}".split() if size < 30 else f"{before} {after}".split()
    got = {r["doc_id"]: r["text"].split() for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).where("doc_id >= 1000").collect()}
    assert got == want
