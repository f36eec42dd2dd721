"""Rating formulas on hand-worked vectors, with rows the tests build themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import profiles as P
from crease.operators import ratings as R
from crease.operators import teams as T
from crease.functions.scalars import truncated_ratio


def hist(spark, role, **counts):
    names = ["r0", "r1", "r2", "r3", "r4", "r5", "r6", "wickets"]
    row = [counts.get(n, 0) for n in names]
    return spark.createDataFrame([(role, "X", *row)], "role string, player string, " + ", ".join(f"{n} bigint" for n in names))


def test_raw_batting_counts_twos_and_threes_once(spark):
    df = R.score_batting(hist(spark, "batting", r0=54, r1=44, r2=7, r3=0, r4=9, r6=7))
    assert df.first()["raw"] == 203


def test_raw_bowling(spark):
    df = R.score_bowling(hist(spark, "bowling", r0=79, r1=139, r2=14, r3=1, r4=27, r5=0, r6=15, wickets=5))
    assert df.first()["raw"] == 711


def test_strike_rate_rounds_half_up_exactly(spark):
    df = R.score_batting(hist(spark, "batting", r0=28, r1=24, r2=4, r3=0, r4=7, r6=1))
    assert df.first()["strike_rate"] == pytest.approx(103.13, abs=1e-9)


def test_economy_uses_scorebook_overs(spark):
    df = R.score_bowling(hist(spark, "bowling", r1=1, r4=1))
    assert df.first()["economy"] == 25.0


def test_no_balls_give_zero_rates(spark):
    bat = R.score_batting(hist(spark, "batting", r5=3)).first()
    bowl = R.score_bowling(hist(spark, "bowling")).first()
    assert bat["strike_rate"] == 0.0 and bowl["economy"] == 0.0


def test_adjusted_scores(spark):
    df = spark.createDataFrame([(5237, 134.11, 10822, 7.19)], "braw bigint, sr double, wraw bigint, eco double")
    row = df.select(
        R.adjusted_batting(F.col("braw"), F.col("sr")).alias("bat"),
        R.adjusted_bowling(F.col("wraw"), F.col("eco")).alias("bowl"),
    ).first()
    assert row["bat"] == 5505
    assert row["bowl"] == 10102  # single precision economy: 10103 in double precision


def test_adjusted_bowling_floors_at_zero(spark):
    df = spark.createDataFrame([(100, 36.0)], "raw bigint, eco double")
    assert df.select(R.adjusted_bowling(F.col("raw"), F.col("eco")).alias("a")).first()["a"] == 0


def test_fielding_score(spark):
    df = spark.createDataFrame([(23,)], "credits bigint")
    assert df.select(R.fielding_score(F.col("credits")).alias("s")).first()["s"] == 560


def test_relative_rating_truncates_after_multiplying(spark):
    df = spark.createDataFrame([(3446, 3908), (29, 100), (-7, 20), (5, 0)], "score bigint, best bigint")
    values = [r["r"] for r in df.select(truncated_ratio("score", "best").alias("r")).collect()]
    assert values == [88, 29, -35, 0]


def test_consistency_of_six_six_six_seven(spark):
    matches = spark.createDataFrame(
        [(i, s, "A", "B", "A") for s, n in [(2009, 6), (2010, 6), (2011, 6), (2012, 7)] for i in range(s * 100, s * 100 + n)],
        "id bigint, season int, team1 string, team2 string, winner string",
    )
    out = T.team_consistency(matches).where((F.col("lo") == 2009) & (F.col("hi") == 2012)).collect()
    assert len(out) == 1
    assert out[0]["consistency"] == pytest.approx(95.6698729810778, abs=1e-9)


def test_profile_defaults_and_relative_values(spark):
    career = spark.createDataFrame(
        [
            ("batting", "Keeper", 4041, 0.0, 0), ("batting", "Best", 5237, 0.0, 0),
            ("fielding", "Keeper", 2320, None, 2320), ("fielding", "Best", 2480, None, 2480),
            ("bowling", "Other", 900, 7.0, 200),
        ],
        "role string, player string, raw bigint, rate double, adjusted bigint",
    )
    row = P.player_profile(career).where(F.col("player") == "Keeper").first()
    assert (row["batting"], row["bowling"], row["fielding"]) == (77, 2, 93)
