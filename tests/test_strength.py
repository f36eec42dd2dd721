"""Team strength against the exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from crease.operators.strength import team_strength


def solved(matches):
    teams = sorted({t for m in matches for t in m[:2]})
    place, n = {t: k for k, t in enumerate(teams)}, len(teams)
    beat = np.zeros((n, n))
    for a, b, winner in matches:
        if winner in (a, b) and a != b:
            beat[place[winner], place[b if winner == a else a]] += 1
    lost = beat.sum(axis=0)
    flow = np.where(lost > 0, beat / np.maximum(lost, 1), 1 / n)
    return dict(zip(teams, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n)))), dict(zip(teams, lost)), dict(zip(teams, beat.sum(axis=1)))


@pytest.mark.parametrize("matches", [
    [("A", "B", "A"), ("B", "C", "B"), ("C", "A", "C"), ("A", "B", "A"), ("A", "C", "A"), ("D", "A", None), ("D", "E", ""), ("A", "A", "A")],
    [("A", "B", "A"), *[(f"X{k}", "B", f"X{k}") for k in range(6)]],
    [("A", "B", None)],
])
def test_exact_solution(spark, matches):
    strength, lost, won = solved(matches)
    found = {r["team"]: r for r in team_strength(spark.createDataFrame(matches, "team1 string, team2 string, winner string")).collect()}
    assert set(found) == set(strength)
    for team, row in found.items():
        assert row["strength"] == pytest.approx(strength[team], rel=1e-6) and (row["wins"], row["defeats"]) == (won[team], lost[team])


def test_no_matches(spark):
    assert team_strength(spark.createDataFrame([], "team1 string, team2 string, winner string")).count() == 0
