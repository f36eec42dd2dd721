"""Ball histograms and fielding credits against values worked out by hand.

The balls are made up for the test: one is repeated, one belongs to no match.
"""

from __future__ import annotations

import pytest

from crease.operators import balls as B
from crease.sources.feeds import DELIVERIES_SCHEMA


@pytest.fixture(scope="module")
def balls(spark):
    def ball(number, runs, total, match=1, out=None, kind=None, fielder=None):
        return (match, 1, "A", "B", 1, number, "Ann", "Abe", "Bob", 0, total - runs, 0, 0, 0, 0, runs, total - runs, total, out, kind, fielder)

    rows = [
        ball(1, 4, 4), ball(1, 4, 4), ball(2, 5, 5), ball(3, 0, 0, out="Ann", kind="caught", fielder="Cat"),
        ball(4, 0, 1, out="Ann", kind="run out", fielder="Cat"), ball(5, 0, 0, out="Ann", fielder="Cat"),
        ball(6, 6, 6, out="", kind="", fielder=""), ball(6, 6, 6, match=9),
    ]
    matches = spark.createDataFrame([(1, 2020), (2, 2021)], "id long, season int")
    return B.clean_balls(spark.createDataFrame(rows, DELIVERIES_SCHEMA), matches)


def test_batting_leaves_fives_out(balls):
    assert [r.asDict() for r in B.batting_histogram(balls).collect()] == [
        {"season": 2020, "player": "Ann", "r0": 3, "r1": 0, "r2": 0, "r3": 0, "r4": 1, "r6": 1}]


def test_bowling_counts_all_runs_and_no_run_outs(balls):
    assert [r.asDict() for r in B.bowling_histogram(balls).collect()] == [
        {"season": 2020, "player": "Bob", "r0": 2, "r1": 1, "r2": 0, "r3": 0, "r4": 1, "r5": 1, "r6": 1, "wickets": 2}]


def test_fielders_need_a_kind_of_dismissal(balls):
    assert [tuple(r) for r in B.fielding_credits(balls).collect()] == [(2020, "Cat", 2, 2)]
