"""Word positions, quality measures and bands against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelab.llm.fertility import measure, quality_rules
from tablelab.llm.vocabulary import tokenizer_file
from tablelab.llm.words import TextBatch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = st.text(st.sampled_from("ab \n\t#é漢"), max_size=60)


def measured(text: str | None) -> tuple[int, ...]:
    words, text = WORD.findall(text or ""), text or ""
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if again[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | TEXT, max_size=5))
def test_measures_match_plain_python(texts):
    got = measure(texts, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(texts))] == [measured(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=2, max_size=5))
def test_shingle_sets_overlap_as_word_tuples_do(texts):
    sets = [set(s.tolist()) for s in TextBatch(texts).shingle_sets(3)]
    plain = []
    for t in texts:
        w = WORD.findall(t)
        plain.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    assert [len(s) for s in sets] == [len(p) for p in plain]
    assert len(sets[0] & sets[1]) == len(plain[0] & plain[1])


def test_prose_is_kept_and_noise_is_not(spark):
    # made up for this test
    prose = (
        "Rain had fallen since early morning, and the river now stood a hand's width below the old stone bridge. Two farmers moved their "
        "sheep to higher ground while the baker's daughter counted sandbags behind the school. Nobody spoke of leaving. By noon the wind "
        "turned north, clouds broke over the valley, and somebody found a dry bench and began to play the accordion."
    )
    rows = [(1, prose, "en"), (2, "spam " * 80, "en"), (3, " ".join(f"w{i}###$$$" for i in range(90)), "en"), (4, "too short", "en"), (5, None, None), (6, "", "de")]
    out = {r["doc_id"]: r["quality"] for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, q in out.items() if q["kept"]] == [1]
    assert out[2]["base_failed"] and out[5]["base_failed"] and not out[3]["base_failed"]


def test_no_rows(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


@pytest.mark.parametrize("size", [200_000])
def test_one_very_long_word(size):
    assert measure(["a" * size], tokenizer_file("byte_bpe_multi_50k.tiktoken"))["word_chars"][0] == size
