"""Repeating stretches of texts against a search of every period."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from crease.llm.periodic_runs import run_digests, runs_in, with_runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def search(words):
    """Runs found by trying every period: start, length, period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        x = 0
        while x + q < len(words):
            start = x
            while x + q < len(words) and words[x] == words[x + q]:
                x += 1
            length = x - start + q
            own = words[start : start + length]
            if length >= max(6, 4 * q) and all(own[d:] != own[:-d] for d in range(1, q)):
                found.append((start, length, q))
            x += x == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


stretches = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=11), st.integers(1, 60))
texts = st.lists(st.lists(stretches, max_size=5).map(lambda parts: [w for unit, n in parts for w in (unit * 60)[:n]]), max_size=5)


@settings(max_examples=400, deadline=None)
@given(texts)
def test_every_run_is_found_once(docs):
    first = np.cumsum([0] + [len(d) for d in docs])
    words = np.array([w for d in docs for w in d], dtype=np.uint64) + np.uint64(1 << 40)
    found = [tuple(map(int, r)) for r in runs_in(words, first)]
    assert found == [(k, *run) for k, d in enumerate(docs) for run in search(d)]


TEXTS = [
    None, "", " \n\t ", "one", "a a a a a a", "a a a a a", "x a b\na  b a\tb a b y", "a b a b a b a b" + " c d e" * 9 + "\x0b", "É é É é É é É é\x1c z",
    " ".join(f"w{k % 700}" for k in range(4000)), "tail " + "long text " * 20_000, "a a a a a a", "z" * 3000,
]


def test_texts(spark):
    docs = spark.createDataFrame([(k % 9, t, "x", k) for k, t in enumerate(TEXTS)], "id int, text string, runs string, place int")
    found = with_runs(docs)
    assert found.columns == ["id", "place", "runs", "collapsed"]
    for row in found.collect():
        words = WORD.findall(TEXTS[row.place] or "")
        runs = search(words) if len(words) < 10_000 else [(1, 40_000, 2)]
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == collapse(words, runs)
    assert with_runs(docs.filter("false")).count() == 0


def test_longest_run_of_a_text(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d d d d d d d d"), (2, "none")], "id int, text string")
    one, two = run_digests(docs, "id").orderBy("id").collect()
    assert tuple(one)[:6] == (1, 3, 6, 8, 2, 4000)  # two runs of eight words: the first counts
    assert tuple(two)[:6] == (2, 0, None, None, None, None) and len(two.runs_sha256) == len(two.collapsed_sha256) == 64
