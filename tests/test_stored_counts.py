"""Stored per-season count tables give the same ratings as the lazy plan over the balls.

Queries that derive many views from the ratings build the count tables
once and keep them with checkpoints; their results must not change, and
their plans must no longer read the ball file.
"""

from __future__ import annotations

import pytest

from comparisons import rows_of
from crease.operators import ratings as R
from crease.plans import career, players, refresh


def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_counts_match_lazy_ratings(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    balls = players.load_balls(spark, data_dir)
    stored = players.stored_counts(spark, data_dir)
    assert _rows(R.season_table_from(stored)) == _rows(R.season_table(balls))
    assert _rows(R.career_from(stored)) == _rows(R.career_ratings(balls))


def test_profile_plan_reads_stored_counts_not_balls(spark, small_dir):
    df = career.player_profile(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "deliveries.parquet" not in text
    assert df.count() > 0


def test_both_count_tables_are_made_in_one_job(spark, small_dir, monkeypatch):
    """Two jobs would each search all balls for repeated ones."""
    balls, stored = players.load_balls(spark, small_dir), []
    checkpoint = type(balls).checkpoint
    monkeypatch.setattr(type(balls), "checkpoint", lambda frame, *a, **k: stored.append(frame) or checkpoint(frame, *a, **k))
    counts = R.stored_season_counts(balls)
    assert len(stored) == 1
    assert counts.hist.count() and counts.credits.count()


def test_squad_refresh_counts_the_balls_once(spark, small_dir, monkeypatch):
    """Season and career ratings start from the same count tables."""
    counted, season_counts = [], R.season_counts
    monkeypatch.setattr(R, "season_counts", lambda balls: counted.append(balls) or season_counts(balls))
    assert refresh.offline_squad_refresh(spark, small_dir).count()
    assert len(counted) == 1
