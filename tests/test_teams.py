"""Team analyses on small match feeds the tests build themselves."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from crease.operators import matches as M
from crease.operators import teams as T
from crease.sources.feeds import MATCH_FEED_SCHEMA

T0 = datetime.datetime(2020, 1, 1)


def feed(spark, rows):
    """rows: (id, season, team1, team2, winner, minutes after T0, date text)."""
    full = []
    for mid, season, a, b, winner, minutes, date in rows:
        full.append(
            (mid, season, "Town", date, a, b, a, "bat", "normal" if winner else "no result", 0, winner, 0, 0,
             None, "Ground", "U1", "U2", None, T0 + datetime.timedelta(minutes=minutes))
        )
    return spark.createDataFrame(full, MATCH_FEED_SCHEMA)


def test_latest_message_wins_and_repeats_collapse(spark):
    rows = [
        (1, 2010, "Alpha", "Beta", "Alpha", 0, "2010-04-01"),
        (1, 2010, "Alpha", "Beta", "Alpha", 0, "2010-04-01"),
        (1, 2010, "Alpha", "Beta", "Beta", 90, "2010-04-01"),
        (2, 2010, "Beta", "Alpha", "", 5, "02/04/10"),
        (3, 2010, "Gamma", "Alpha", None, 6, "TBC"),
    ]
    matches = M.current_matches(feed(spark, rows)).orderBy("id").collect()
    assert [m["winner"] for m in matches] == ["Beta", None, None]
    assert matches[1]["match_date"] == datetime.date(2010, 4, 2)
    assert matches[2]["match_date"] is None


def test_standings_break_ties_by_name(spark):
    rows = [
        (1, 2011, "Beta", "Alpha", "Beta", 0, "2011-04-01"),
        (2, 2011, "Alpha", "Beta", "Alpha", 1, "2011-04-02"),
        (3, 2011, "Gamma", "Alpha", "Gamma", 2, "2011-04-03"),
        (4, 2011, "Gamma", "Beta", None, 3, "2011-04-04"),
    ]
    out = T.standings(M.current_matches(feed(spark, rows))).orderBy("position").collect()
    assert [(r["team"], r["wins"], r["position"]) for r in out] == [("Alpha", 1, 1), ("Beta", 1, 2), ("Gamma", 1, 3)]


def test_eligibility_needs_four_seasons(spark):
    rows = []
    for k, season in enumerate([2010, 2011, 2012, 2013]):
        rows.append((10 + k, season, "Alpha", "Beta", "Alpha", k, f"{season}-04-01"))
    for k, season in enumerate([2010, 2011, 2012]):
        rows.append((20 + k, season, "Beta", "Alpha", "Beta", 10 + k, f"{season}-04-02"))
    matches = M.current_matches(feed(spark, rows))
    eligible = {r["team"]: r["win_seasons"] for r in T.eligible_teams(matches).collect()}
    assert eligible == {"Alpha": 4}
    cons = T.team_consistency(matches)
    assert {r["team"] for r in cons.collect()} == {"Alpha"}
    one = cons.where((F.col("lo") == 2011) & (F.col("hi") == 2011)).first()
    assert one["consistency"] == 100.0


def test_head_to_head_both_directions_sum_to_100(spark):
    rows = [
        (1, 2012, "Alpha", "Beta", "Alpha", 0, "2012-04-01"),
        (2, 2012, "Beta", "Alpha", "Alpha", 1, "2012-04-02"),
        (3, 2012, "Beta", "Alpha", "Beta", 2, "2012-04-03"),
        (4, 2012, "Gamma", "Alpha", None, 3, "2012-04-04"),
    ]
    out = {(r["team"], r["opponent"]): r for r in T.head_to_head(M.current_matches(feed(spark, rows))).collect()}
    assert set(out) == {("Alpha", "Beta"), ("Beta", "Alpha")}
    assert out[("Alpha", "Beta")]["win_percent"] == pytest.approx(200 / 3)
    assert out[("Alpha", "Beta")]["win_percent"] + out[("Beta", "Alpha")]["win_percent"] == pytest.approx(100)
    text = {r["team"]: r["text"] for r in T.formatted_metrics(T.head_to_head(M.current_matches(feed(spark, rows)))).collect()}
    assert text == {"Alpha": "66.67%", "Beta": "33.33%"}


def test_reversed_bounds_mean_the_same_range(spark):
    rows = [(i, 2005 + i, "Alpha", "Beta", "Alpha", i, "2010-04-01") for i in range(8)]
    matches = M.current_matches(feed(spark, rows))
    a = sorted(r["id"] for r in M.in_seasons(matches, 2011, 2008).collect())
    b = sorted(r["id"] for r in M.in_seasons(matches, 2008, 2011).collect())
    assert a == b == [3, 4, 5, 6]
