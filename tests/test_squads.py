"""Greedy squad selection agrees with a plain Python model of the six stages.

Candidates are random small integers, so ties at every pool boundary are
common; names break every tie.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crease.config import SquadRules, Stage
from crease.operators import squads as S

COLUMNS = ("batting", "bowling", "fielding")


def model_squad(cands, rules=SquadRules()):
    """The stages as a reader of the rules would run them by hand."""
    def ordered(rows, field, ascending):
        return sorted(rows, key=lambda c: ((c[field] if ascending else -c[field]), c["player"]))

    pools = {
        "batting": ordered(cands, "batting", False)[: rules.pool_size],
        "bowling": ordered(cands, "bowling", False)[: rules.pool_size],
        "all": cands,
    }
    chosen = []
    for stage in rules.stages:
        pool = ordered(pools[stage.pool], stage.order_by, stage.ascending)
        picks = [c for c in pool if c["player"] not in {p["player"] for p in chosen}][: stage.take]
        chosen.extend(picks)
    return [c["player"] for c in chosen]


def make_candidates(rng, n, lo, hi):
    rows = []
    for i in range(n):
        b, w, f = rng.randint(0, 5), rng.randint(0, 5), rng.randint(0, 5)
        rows.append(
            {
                "lo": lo, "hi": hi, "player": f"P{i:03d}", "batting": b, "bowling": w, "fielding": f,
                "batting_bowling": b + w, "batting_fielding": b + f, "bowling_fielding": w + f,
                "strike_rate": float(rng.choice([100.0, 120.5, 90.25, 100.0])),
                "economy": float(rng.choice([7.5, 8.0, 100.0, 6.25])),
            }
        )
    return rows


def frame(spark, rows):
    schema = (
        "lo int, hi int, player string, batting bigint, bowling bigint, fielding bigint, batting_bowling bigint, "
        "batting_fielding bigint, bowling_fielding bigint, strike_rate double, economy double"
    )
    cols = ["lo", "hi", "player", "batting", "bowling", "fielding", "batting_bowling", "batting_fielding",
            "bowling_fielding", "strike_rate", "economy"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_greedy_matches_model_on_many_ranges(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for k, n in enumerate([3, 8, 11, 16, 25, 40]):
        cands = make_candidates(rng, n, 2000 + k, 2000 + k + 1)
        rows.extend(cands)
        expected[(2000 + k, 2000 + k + 1)] = model_squad(cands)
    got = {}
    for r in S.all_range_squads(frame(spark, rows)).orderBy("lo", "hi", "slot").collect():
        got.setdefault((r["lo"], r["hi"]), []).append(r["player"])
    assert got == expected


def test_no_repeats_and_short_squads(spark):
    rng = random.Random(3)
    rows = make_candidates(rng, 5, 2010, 2010)
    out = S.all_range_squads(frame(spark, rows)).collect()
    players = [r["player"] for r in out]
    assert len(players) == len(set(players)) == 5
    assert sorted(r["slot"] for r in out) == [1, 2, 3, 4, 5]


def test_sheet_labels_and_substitutes(spark):
    rng = random.Random(5)
    rows = make_candidates(rng, 30, 2011, 2012)
    sheet = S.squad_sheet(S.all_range_squads(frame(spark, rows))).collect()
    for r in sheet:
        assert r["role"] == ("Batsman" if r["slot"] <= 6 else "Bowler")
        assert r["bowling"] != 0
        assert r["economy"] != 100.0
    labels = {r["slot"]: r["role"] for r in S.squad_sheet(S.all_range_squads(frame(spark, rows)), keeper_slot=6).collect()}
    assert (labels[5], labels[6], labels[7]) == ("Batsman", "Wicket-Keeper", "Bowler")


def test_alternatives_skip_batting_stage_picks(spark):
    rng = random.Random(11)
    rows = make_candidates(rng, 20, 2015, 2016)
    squad = [r["player"] for r in S.all_range_squads(frame(spark, rows)).orderBy("slot").collect()]
    alts = [r["player"] for r in S.pick_unselected(frame(spark, rows)).orderBy("rank").collect()]
    assert alts[0] == squad[5]
    assert not set(alts) & set(squad[:5])


def test_a_stage_can_take_the_lowest_of_all(spark):
    rules = SquadRules(stages=(Stage("batting", "batting", False, 2), Stage("all", "economy", True, 3), Stage("all", "economy", False, 1)))
    rows = make_candidates(random.Random(13), 40, 2015, 2016)
    squad = S.all_range_squads(frame(spark, rows), rules).orderBy("slot").collect()
    assert [r["player"] for r in squad] == model_squad(rows, rules)
