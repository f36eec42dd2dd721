"""Languages of small texts: held-out accuracy, and a defined result for odd rows."""

from __future__ import annotations

import random

from crease.llm.language_id import UNKNOWN, identify, language_profiles

SYLLABLES = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["sch", "ung", "ei", "nö"], "cc": ["жи", "ра", "ве", "то"]}


def invented(lang, seed):
    """A made-up text of one language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))).capitalize() for _ in range(40))


def test_held_out_texts(spark):
    rows = [(k, lang, invented(lang, f"{lang}{k}")) for lang in SYLLABLES for k in range(20)]
    docs = spark.createDataFrame(rows, "k int, lang string, text string")
    found = identify(docs.filter("k >= 10"), language_profiles(docs.filter("k < 10"))).collect()
    assert len(found) == 30 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)


def test_profile_counts_all_texts(spark):
    """The edge of a word counts as a letter; equally frequent runs are ordered by number."""
    texts = spark.createDataFrame([("x", "ab AB"), ("x", None), ("x", "a"), (None, "zz zz zz zz")], "lang string, text string")
    a, b, pairs, singles = 1, 2, 1 << 21, (1 << 21) + (1 << 14)
    thrice = [pairs + a, singles + a]  # " a" and "a"
    twice = [(a << 7) | b, (a << 14) | (b << 7), pairs + (a << 7 | b), singles + b]  # " ab", "ab ", "ab" and "b"
    once = [a << 7]  # " a "
    found = language_profiles(texts).orderBy("place").collect()
    assert [(r.run, r.place) for r in found] == [(run, k) for k, run in enumerate(thrice + twice + once)]
    assert [r.run for r in language_profiles(texts, size=2).orderBy("place").collect()] == thrice


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "q", 5.0), (1, "", "q", 5.0), (2, " 12 -- \n", "q", 5.0), (3, "漢字", "q", 5.0), (None, "kalo mi", "q", 5.0), (4, "ka lo " * 50_000, "q", 5.0)],
        "id int, text string, rest string, score double",
    )
    profiles = language_profiles(spark.createDataFrame([("aa", invented("aa", 1)), ("bb", invented("bb", 1))], "lang string, text string"))
    found = identify(docs, profiles)
    assert found.columns == ["id", "rest", "lang_pred", "score"]
    rows = [(r.id, r.lang_pred, r.score > 0) for r in found.collect()]
    assert rows == [(1, UNKNOWN, False), (1, UNKNOWN, False), (2, UNKNOWN, False), (3, "aa", False), (None, "aa", True), (4, "aa", True)]
    assert identify(docs.filter("false"), profiles).count() == 0
    assert {r.lang_pred for r in identify(docs, profiles.filter("false")).collect()} == {UNKNOWN}
