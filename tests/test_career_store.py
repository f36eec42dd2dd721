"""Stored career ratings: updated from new balls alone, each match counting once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crease.operators.balls import clean_balls
from crease.operators.matches import current_matches
from crease.operators.ratings import career_ratings
from crease.sources import career_store
from made_up import deliveries, feed, rows


def test_updates(spark):
    store = f"{tempfile.mkdtemp(prefix='career-')}/store"
    matches = current_matches(feed(spark, dict(id=1, season=2020), dict(id=2, season=2021), dict(id=3, season=2021)))
    old = [dict(match_id=1, ball=k, batsman_runs=4) for k in range(3)] + [dict(match_id=1, ball=4, player_dismissed="Ann", dismissal_kind="caught", fielder="Cat")]
    new = [dict(match_id=2, batsman_runs=6), dict(match_id=2, batsman="Cat", bowler="Dan", batsman_runs=1), dict(match_id=3, player_dismissed="Ann", dismissal_kind="caught", fielder="Cat")]
    clean = lambda balls: clean_balls(deliveries(spark, *balls), matches)
    career_store.add_balls(clean(old), store, "2020")
    # three fours and a dot: 50 + 3 * 8 - 1 = 73, 12 runs off 4 balls are 300.0, adjusted by twice that
    assert ("batting", "Ann", 73, 300.0, 673) in rows(career_store.stored_career_ratings(spark, store))
    for _ in range(2):
        career_store.add_balls(clean(new), store, "2021")
    want = rows(career_ratings(clean(old + new)))
    assert rows(career_store.stored_career_ratings(spark, store)) == want
    assert ("fielding", "Cat", 140, None, 140) in want  # two catches, the first from before Cat ever batted
    career_store.add_balls(clean(new[:2] + old), store, "sent again")
    assert rows(career_store.stored_career_ratings(spark, store)) == want
    career_store.add_balls(clean(new).where("false"), store, "nothing")
    assert rows(career_store.stored_career_ratings(spark, store)) == want


def test_each_ball_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def read(_match):
        reads.add(1)
        return True

    matches = current_matches(feed(spark, dict(id=1, season=2020)))
    clean = clean_balls(deliveries(spark, *[dict(match_id=1, ball=k) for k in range(5)]), matches)
    balls = spark.createDataFrame(clean.collect(), clean.schema)
    career_store.add_balls(balls.where(read("match_id")), tempfile.mkdtemp(prefix="career-") + "/store", "2020")
    assert reads.value == 5


def test_empty_store(spark):
    assert career_store.stored_career_ratings(spark, tempfile.mkdtemp(prefix="career-") + "/none").count() == 0
