"""The clean request log: names, bounds and re-submissions. All requests are made up."""

from __future__ import annotations

from crease.operators.documents import answer_demand
from crease.operators.request_log import clean_requests, known_names
from made_up import T0, deliveries, feed, requests

TEAMS, PLAYER, SEASON, SQUAD = "/TeamVsTeamWinPercentage", "/PlayerPerformance", "/overallStandings", "/DreamTeam"


def test_clean_log(spark):
    names = known_names(
        feed(spark, dict(id=1, team1="Alpha", team2="alpha "), dict(id=1, team1="Beta", team2="Alpha", hour=1)),
        deliveries(spark, dict(batsman="Ann", bowler="Bob"), dict(match_id=7, batsman="Stranger", bowler=None)),
    )
    asked = requests(
        spark, (1, 0, TEAMS, None, None, "ALPHA", "alpha "), (2, 5, TEAMS, None, None, " alpha", "alpha "), (3, 3595, SQUAD, 2020, 2010, None, None),
        (4, 3604, SQUAD, 2010, 2020, "x", None), (5, 3605, SQUAD, 2010, 2020, None, None), (6, 3616, SQUAD, 2010, 2020, None, None),
        (8, 50, PLAYER, None, None, "ann ", "average"), (7, 50, PLAYER, None, None, "Ann", "Average"), (9, 60, PLAYER, None, None, "Stranger", None),
        (10, 0, SEASON, 2020, None, "ann", None),
    )
    found = {r["request_id"]: r for r in clean_requests(asked, names).collect()}
    assert len(found) == 10
    assert [(found[k]["name1"], found[k]["name2"]) for k in (1, 2, 7, 8, 9, 10)] == [
        ("Alpha", "alpha "), ("Alpha", "alpha "), ("Ann", "Average"), ("Ann", "Average"), ("Stranger", None), ("ann", None)]
    assert [k for k, r in sorted(found.items()) if not r["known"]] == [9]
    assert [k for k, r in sorted(found.items()) if r["resubmitted"]] == [2, 5, 8]  # 5 came ten seconds after 3, in the next span
    assert {(r["season_lo"], r["season_hi"]) for k, r in found.items() if k in (3, 4, 5, 6)} == {(2010, 2020)}
    assert found[3]["received_at"] > T0

    published = spark.createDataFrame([("Dream_Team_2010_2020", "{}"), ("Player_Performance_Ann", "{}")], "name string, document string")
    demand = {r["name"]: (r["requests"], r["published"]) for r in answer_demand(clean_requests(asked, names), published).collect()}
    assert demand == {
        "Team_Vs_Team_Win_Percentage_Alpha_VS_alpha ": (1, False), "Dream_Team_2010_2020": (3, True), "Player_Performance_Ann": (1, True),
        "Player_Performance_Stranger": (1, False), "Overall_Standings_2020": (1, False)}
