"""Wide running totals worked out by hand, ties included."""

from __future__ import annotations

from crease.operators import ranges as G
from crease.operators.balls import clean_balls
from crease.operators.matches import current_matches
from crease.operators.ratings import season_table
from made_up import deliveries, feed


def test_positions_follow_the_last_total_and_then_the_name(spark):
    matches = current_matches(feed(spark, dict(id=1, season=2020), dict(id=2, season=2022)))
    four = lambda name: dict(batsman=name, bowler="Bob", batsman_runs=4)
    balls = deliveries(spark, four("Zed"), four("Ann"), dict(match_id=2, batsman="Cy", bowler="Bob", batsman_runs=1), four("Mo") | dict(match_id=2))
    timelines = G.player_timelines(G.facts_from_season_table(season_table(clean_balls(balls, matches))))
    wide = G.cumulative_wide(timelines, 2020, 2022)
    assert wide.columns == ["role", "player", "position", "s2020", "s2021", "s2022"]
    # one four: 50 + 8 and twice the strike rate of 400; one single: 50 + 1 and twice 100
    assert [tuple(r)[1:] for r in wide.where("role = 'batting'").orderBy("position").collect()] == [
        ("Ann", 1, 858, 858, 858), ("Mo", 2, 0, 0, 858), ("Zed", 3, 858, 858, 858), ("Cy", 4, 0, 0, 251)]
    assert [tuple(r)[1:] for r in wide.where("role = 'fielding'").orderBy("position").collect()] == [
        ("Bob", 1, 100, 100, 200), ("Ann", 2, 100, 100, 100), ("Cy", 3, 0, 0, 100), ("Mo", 4, 0, 0, 100), ("Zed", 5, 100, 100, 100)]
