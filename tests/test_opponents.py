"""Opponent-adjusted ratings against the exact solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from crease.operators.opponents import opponent_adjusted
from crease.plans.players import load_balls
from made_up import deliveries


def solved(balls, penalty=100.0):
    """Adjusted runs per ball by role and player, from the dense equations."""
    balls = [b for b in balls if None not in b[:2]]
    players = sorted({("batting", b[0]) for b in balls} | {("bowling", b[1]) for b in balls})
    place, mean = {p: k for k, p in enumerate(players)}, np.mean([b[2] for b in balls])
    shown = np.zeros((len(balls), len(players)))
    for k, (batsman, bowler, _) in enumerate(balls):
        shown[k, place["batting", batsman]] = shown[k, place["bowling", bowler]] = 1
    runs = np.array([b[2] for b in balls]) - mean
    return dict(zip(players, mean + np.linalg.solve(shown.T @ shown + penalty * np.eye(len(players)), shown.T @ runs)))


def rated(spark, balls):
    rows = [dict(match_id=k, batsman=a, bowler=b, batsman_runs=r) for k, (a, b, r) in enumerate(balls)]
    return {(r["role"], r["player"]): r for r in opponent_adjusted(deliveries(spark, *rows)).collect()}


def test_exact_solution(spark):
    draw = np.random.default_rng(3)
    balls = [(f"P{draw.integers(6)}", f"P{draw.integers(4, 9)}", int(draw.choice([0, 1, 2, 4, 6]))) for _ in range(400)]
    balls += [("", "P5", 6), ("Solo", "Only", 4), (None, "P5", 6), ("P1", None, 6)]
    found, expected = rated(spark, balls), solved(balls)
    assert set(found) == set(expected)
    for player, row in found.items():
        assert row["adjusted"] == pytest.approx(expected[player], rel=1e-4)
    assert (found["batting", "Solo"]["balls"], found["batting", "Solo"]["plain"]) == (1, 4.0)


def test_easy_opponents_count_less(spark):
    """Easy and Hard score alike, but Easy faced the bowler from whom everyone scores."""
    balls = [("Easy", "Weak", 4)] * 60 + [("Hard", "Strong", 4)] * 60 + [("Rest", "Weak", 6)] * 200 + [("Rest", "Strong", 0)] * 200
    found = rated(spark, balls)
    assert found["batting", "Easy"]["plain"] == found["batting", "Hard"]["plain"]
    assert found["batting", "Easy"]["adjusted"] < found["batting", "Hard"]["adjusted"]


def test_without_differences_or_balls(spark):
    assert {r["adjusted"] for r in rated(spark, [("Ann", "Bob", 0), ("Abe", "Bob", 0)]).values()} == {0.0}
    assert opponent_adjusted(deliveries(spark)).count() == 0


def test_steps_do_not_move_the_meetings(spark, small_dir, monkeypatch):
    """Each step moves rows by player only, however many meetings there are."""
    plans = []
    balls = load_balls(spark, small_dir)
    checkpoint = type(balls).checkpoint

    def noted(frame, *args, **kwargs):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return checkpoint(frame, *args, **kwargs)

    monkeypatch.setattr(type(balls), "checkpoint", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        opponent_adjusted(balls)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = plans[1:]
    moves = [line for plan in steps for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not [line for line in moves if "opponent" in line]
