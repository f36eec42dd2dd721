"""Forecasts: sides can be swapped, the predicted season is never learned from, and a dominant side is favoured."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crease.operators.balls import clean_balls
from crease.operators.forecasts import predict_chases, predict_winners
from crease.operators.matches import current_matches
from made_up import deliveries, feed


def season(first, year, winner):
    """Three teams meet each other twice; A mostly wins."""
    pairs = [("A", "B"), ("C", "A"), ("B", "C"), ("B", "A"), ("A", "C"), ("C", "B")]
    return [dict(id=first + k, season=year, team1=a, team2=b, toss_winner=b, winner=winner(a, b, k)) for k, (a, b) in enumerate(pairs)]


def forecast(spark, messages, balls):
    matches = current_matches(feed(spark, *messages))
    found = predict_winners(matches, clean_balls(deliveries(spark, *balls), matches)).collect()
    return {r["id"]: r["p_team1"] for r in found}


def test_forecasts(spark):
    strong = lambda a, b, k: "A" if "A" in (a, b) else a
    past = [m for n in range(4) for m in season(10 * n, 2018 + n, strong)]
    balls = [dict(match_id=0, batsman_runs=6), dict(match_id=0, inning=2, batting_team="B", bowling_team="A")]
    now = season(100, 2022, strong)
    found = forecast(spark, past + now + [dict(id=200, team1="A", team2="New", winner=None, toss_winner="A")], balls)
    assert len(found) == 7 and found[100] > 0.6 and found[101] < 0.4 and found[200] > 0.5
    swapped = [dict(m, team1=m["team2"], team2=m["team1"], winner="C") for m in now]
    turned = forecast(spark, past + swapped + [dict(id=200, team1="New", team2="A", toss_winner="A")], balls + [dict(match_id=102, batsman_runs=6)])
    assert all(turned[k] == pytest.approx(1 - p, abs=1e-9) for k, p in found.items())


def test_after_rows_were_observed(spark):
    """A session that has counted rows as they were written can't be sent to tasks, and needn't be."""
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    past = [m for n in range(2) for m in season(10 * n, 2018 + n, lambda a, b, k: a)]
    assert all(0 < p < 1 for p in forecast(spark, past + season(100, 2022, lambda a, b, k: a), [{}]).values())


def test_without_a_past(spark):
    assert set(forecast(spark, season(1, 2022, lambda a, b, k: a), [{}]).values()) == {0.5}


def chase(match, target, per_over, overs=20):
    """An innings of ``target`` - 1 runs and a chase with the same runs in every over."""
    return [dict(match_id=match, batsman_runs=target - 1)] + [
        dict(match_id=match, inning=2, batting_team="B", bowling_team="A", over=k + 1, batsman_runs=per_over) for k in range(overs)
    ]


def rated(spark, played, year=2022):
    """Chances by match and over; ``played`` maps a match to its season and balls."""
    matches = current_matches(feed(spark, *[dict(id=k, season=season) for k, (season, _) in played.items()]))
    balls = clean_balls(deliveries(spark, *[b for _, own in played.values() for b in own]), matches)
    return {(r["match_id"], r["over"]): (r["needed"], r["p_success"]) for r in predict_chases(matches, balls, year).collect()}


def test_chases(spark):
    past = {k: (2020 + k % 2, chase(k, 100 + 7 * (k % 20), 4 + k % 7)) for k in range(60)}
    now = {100: (2022, chase(100, 120, 10)), 101: (2022, chase(101, 200, 4)), 102: (2022, [dict(match_id=102)]), 103: (2022, chase(103, 120, 10, overs=5))}
    found = rated(spark, past | now)
    assert len(found) == 45 and all(0 <= p <= 1 for _, p in found.values())
    assert found[100, 12] == (0, 1.0) and found[100, 11][0] == 10
    assert found[100, 8][1] > 0.5 > found[101, 8][1] and found[101, 19][1] < 0.1
    # what comes later in the match or in its season changes nothing
    assert all(found[103, k] == found[100, k] for k in range(1, 6))
    alone = rated(spark, past | {103: now[103]})
    assert all(alone[103, k][1] == pytest.approx(found[103, k][1], abs=1e-9) for k in range(1, 6))


def test_chases_without_a_past(spark):
    assert {p for _, p in rated(spark, {1: (2022, chase(1, 300, 4))}).values()} == {0.5}
    lost = rated(spark, {1: (2021, chase(1, 300, 4)), 2: (2022, chase(2, 300, 4))})
    assert {p for _, p in lost.values()} == {1 / 22}
