"""Squad carry-over between nested ranges agrees with a plain Python count.

The season list has a gap (2010), one range has no squad at all, and one
range shares nobody with the range before it.
"""

from __future__ import annotations

from crease.operators import squads as S

SEASONS = [2008, 2009, 2011, 2012]
SQUADS = {
    (2008, 2008): ["a", "b", "c"],
    (2008, 2009): ["a", "b", "d"],
    (2008, 2011): ["e", "f", "g"],
    (2009, 2009): ["a"],
    (2009, 2011): ["a", "h"],
    (2011, 2012): ["x"],
}


def model():
    rows = set()
    for (lo, hi), players in SQUADS.items():
        earlier = [s for s in SEASONS if lo <= s < hi]
        if not earlier:
            continue
        prev_hi = max(earlier)
        before = set(SQUADS.get((lo, prev_hi), []))
        rows.add((lo, hi, prev_hi, len(players), len(before & set(players))))
    return rows


def test_squad_stability_matches_model(spark):
    squads = spark.createDataFrame(
        [(lo, hi, slot + 1, p) for (lo, hi), ps in SQUADS.items() for slot, p in enumerate(ps)],
        "lo int, hi int, slot int, player string",
    )
    seasons = spark.createDataFrame([(SEASONS,)], "seasons array<int>")
    got = {tuple(r) for r in S.squad_stability(squads, seasons).collect()}
    assert got == model()
    assert (2011, 2012, 2011, 1, 0) in got
